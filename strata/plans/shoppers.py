"""Shopper table layout and access jobs.

* a copy partitioned by state, created only if missing;
* clustering of each state partition by ``customer_id`` so a point lookup
  reads at most one file per partition;
* compaction of small files into files of about a target size;
* a point lookup that gives the same count on the source and the layout;
* a read-only view for restricted readers (rows of other states hidden,
  e-mail addresses masked);
* text standardization.

Readers reach a layout through a stored view named for the table.  A
rewrite writes new files to a new folder, registers them as a new table and
then repoints the view in one catalog operation, so readers see the old
files or the new ones, never a mix.  A layout's partition column is
``state_key``, '=' and the state, as a partition folder can't tell an empty
text from NULL; the view gives the state back, in the source column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import trim_to_null
from strata.operators import catalog
from strata.operators.layout import write_clustered, write_compacted
from strata.session import unique_name, work_dir
from strata.sources.tables import read_table, table_path

SHOPPER_COLUMNS = ["customer_id", "full_name", "email", "state", "city", "signup_ts"]

# States a restricted reader may see when the caller names none.
DEFAULT_VISIBLE_STATES = ["QA", "BD", "JC"]

# Target file size of the compaction job.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper")


def _view_of(physical: str) -> str:
    columns = ", ".join("substring(state_key, 2) AS state" if c == "state" else c for c in SHOPPER_COLUMNS)
    return f"SELECT {columns} FROM {catalog.quote(physical)}"


def register_source(spark: SparkSession, data_dir: str, namespace: str,
                    root: str | None = None) -> str:
    """The shopper Parquet data as a catalog table (no copy), so views can
    be stored over it and follow its changes."""
    catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db" if root else None)
    name = f"{namespace}.shopper"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(name)} USING parquet "
              f"LOCATION '{table_path(data_dir, 'shopper')}'")
    return name


def create_state_layout(spark: SparkSession, source_table: str, name: str, root: str) -> bool:
    """If ``name`` does not exist: copy ``source_table`` into a table
    partitioned by the raw state value (NULL and '' each get their own)
    and expose it as the view ``name``.  Returns whether it was created."""
    if spark.catalog.tableExists(name):
        return False
    physical = f"{name}_g0"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(physical)} USING parquet "
              f"PARTITIONED BY (state_key) LOCATION '{root}/g0' "
              f"AS SELECT customer_id, full_name, email, city, signup_ts, concat('=', state) AS state_key "
              f"FROM {catalog.quote(source_table)}")
    catalog.create_view(spark, name, _view_of(physical))
    return True


def _rewrite(spark: SparkSession, name: str, root: str, label: str, write) -> str:
    """Write the current rows of view ``name`` with ``write(df, path)`` into
    a new folder, register it, and repoint the view."""
    physical = f"{name}_{unique_name(label)}"
    path = f"{root}/{physical.split('.')[-1]}"
    write(spark.table(name).withColumn("state_key", F.concat(F.lit("="), "state")).drop("state"), path)
    spark.sql(f"CREATE TABLE {catalog.quote(physical)} ({_ddl()}) USING parquet "
              f"PARTITIONED BY (state_key) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {catalog.quote(physical)} RECOVER PARTITIONS")
    catalog.switch_view(spark, name, _view_of(physical))
    return physical


def _ddl() -> str:
    return ("customer_id BIGINT, full_name STRING, email STRING, city STRING, "
            "signup_ts TIMESTAMP, state_key STRING")


def cluster_by_id(spark: SparkSession, name: str, root: str, num_partitions: int | None = None) -> str:
    """Rewrite layout ``name`` sorted by customer_id within each state, file
    key ranges not overlapping within a state."""
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _rewrite(spark, name, root, "zorder",
                    lambda df, path: write_clustered(df, path, ["state_key"], ["customer_id"], parts))


def compact(spark: SparkSession, name: str, root: str, target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite layout ``name`` into fewer files of about ``target_bytes``
    per state partition."""
    return _rewrite(spark, name, root, "compact",
                    lambda df, path: write_compacted(df, path, ["state_key"], target_bytes))


def _layout(spark: SparkSession, data_dir: str, namespace: str | None, root: str | None):
    namespace = namespace or unique_name("shop")
    root = root or work_dir(spark, "shopper_layout")
    source = register_source(spark, data_dir, namespace, root)
    name = f"{namespace}.shopper_by_state"
    create_state_layout(spark, source, name, root)
    return source, name, root


def shopper_state_layout(spark: SparkSession, data_dir: str, namespace: str | None = None,
                         root: str | None = None) -> DataFrame:
    """The state-partitioned copy, read back in source column order."""
    _, name, _ = _layout(spark, data_dir, namespace, root)
    return spark.table(name)


def shopper_zorder_by_id(spark: SparkSession, data_dir: str, namespace: str | None = None,
                         root: str | None = None) -> DataFrame:
    """The state layout clustered by customer_id, read back."""
    _, name, root = _layout(spark, data_dir, namespace, root)
    cluster_by_id(spark, name, root)
    return spark.table(name)


def shopper_compact_files(spark: SparkSession, data_dir: str, namespace: str | None = None,
                          root: str | None = None, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """The state layout rewritten into fewer, larger files, read back."""
    _, name, root = _layout(spark, data_dir, namespace, root)
    compact(spark, name, root, target_bytes)
    return spark.table(name)


def most_active_user(spark: SparkSession, data_dir: str) -> int:
    """The user with the most events (ties: smallest id); one row reaches
    the driver."""
    top = (read_table(spark, data_dir, "shop_event").groupBy("user_id").count()
           .orderBy(F.desc("count"), F.asc("user_id")).limit(1).collect())
    return top[0]["user_id"]


def shopper_point_lookup(spark: SparkSession, data_dir: str, customer_id: int | None = None,
                         namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Rows of one customer_id (default: the most active user), counted on
    the source and on the clustered layout; the job stops if they differ.
    A layout that ``namespace`` already holds is read as it is."""
    cid = customer_id if customer_id is not None else most_active_user(spark, data_dir)
    stored = namespace is not None and spark.catalog.tableExists(f"{namespace}.shopper_by_state")
    source, name, root = _layout(spark, data_dir, namespace, root)
    if not stored:
        cluster_by_id(spark, name, root)
    probe = F.col("customer_id") == F.lit(cid)
    hits = (spark.table(source).filter(probe).select(F.lit("source").alias("_from"))
            .unionByName(spark.table(name).filter(probe).select(F.lit("layout").alias("_from"))))
    counts = hits.agg(F.count(F.when(F.col("_from") == "source", 1)).alias("a"),
                      F.count(F.when(F.col("_from") == "layout", 1)).alias("b"))
    return counts.select(F.lit(cid).cast("bigint").alias("customer_id"),
                         F.when(F.col("a") != F.col("b"), F.raise_error(F.lit("layouts disagree")))
                         .otherwise(F.col("a")).alias("row_count"))


def create_masked_view(spark: SparkSession, source_table: str, view: str, states: list[str]) -> None:
    """A stored view of ``source_table`` that shows only rows whose state,
    trimmed and upper-cased, is listed, with e-mail addresses masked."""
    listed = ", ".join(catalog.sql_literal(s) for s in states) or "NULL"
    catalog.create_view(spark, view, f"""
        SELECT customer_id, full_name,
               CASE WHEN email IS NULL THEN NULL
                    WHEN email LIKE '%@%' THEN regexp_replace(email, '(?s)^.*@', '****@')
                    ELSE '****' END AS email,
               state, city, signup_ts
        FROM {catalog.quote(source_table)}
        WHERE upper(trim(state)) IN ({listed})""", replace=True)


def shopper_masked_view(spark: SparkSession, data_dir: str, states: list[str] | None = None,
                        namespace: str | None = None) -> DataFrame:
    """The restricted view; an insert into it is refused."""
    namespace = namespace or unique_name("shop")
    source = register_source(spark, data_dir, namespace, work_dir(spark, "shopper_view"))
    view = f"{namespace}.shopper_restricted"
    create_masked_view(spark, source, view, DEFAULT_VISIBLE_STATES if states is None else states)
    if not catalog.is_read_only(spark, view, (0, "probe", None, "QA", "probe", None)):
        raise RuntimeError(f"{view} accepted an insert")
    return spark.table(view)


def standardize(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id",
        trim_to_null("full_name").alias("full_name"),
        F.lower(trim_to_null("email")).alias("email"),
        F.upper(trim_to_null("state")).alias("state"),
        "city", "signup_ts")


def shopper_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed names, lower-case e-mail, upper-case state codes."""
    return standardize(shoppers(spark, data_dir))


# ------------------------------------------------------- reference SQL

_SHOPPER_UTC = ("customer_id, full_name, email, state, city, "
                "(signup_ts AT TIME ZONE 'UTC') AS signup_ts")

SHOPPER_STATE_LAYOUT_SQL = f"SELECT {_SHOPPER_UTC} FROM shopper"
SHOPPER_ZORDER_BY_ID_SQL = SHOPPER_STATE_LAYOUT_SQL
SHOPPER_COMPACT_FILES_SQL = SHOPPER_STATE_LAYOUT_SQL

SHOPPER_POINT_LOOKUP_SQL = """
WITH top AS (SELECT user_id FROM shop_event GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT (SELECT user_id FROM top) AS customer_id, count(*) AS row_count
FROM shopper WHERE customer_id = (SELECT user_id FROM top)
"""

SHOPPER_MASKED_VIEW_SQL = """
SELECT customer_id, full_name,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0 THEN '****' || regexp_extract(email, '@[^@]*$')
            ELSE '****' END AS email,
       state, city, (signup_ts AT TIME ZONE 'UTC') AS signup_ts
FROM shopper WHERE upper(trim(state)) IN ('QA', 'BD', 'JC')
"""

SHOPPER_STANDARDIZE_SQL = """
SELECT customer_id, nullif(trim(full_name), '') AS full_name, lower(nullif(trim(email), '')) AS email,
       upper(nullif(trim(state), '')) AS state, city, (signup_ts AT TIME ZONE 'UTC') AS signup_ts
FROM shopper
"""
