"""Club member tables in the session catalog: create with a declared key,
insert rows, widen with a salary column, update salaries per id, check the
key, and expose a column-restricted, read-only view.

Input ``member``: ``id`` (declared key, not enforced), ``name``, ``age``,
``salary``.  Tables live in a namespace of their own, at a folder below the
job's root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import catalog
from strata.operators.changes import key_violations
from strata.session import unique_name, work_dir
from strata.sources.tables import read_table, table_path

# Declared columns; NOT NULL and the key are recorded but, on Parquet, not
# enforced -- key_violations checks them.
MEMBER_COLUMNS = "id BIGINT NOT NULL, name STRING, age INT"
WIDE_COLUMNS = "id BIGINT NOT NULL, name STRING, age INT, salary INT"

# New salaries per member id used when the caller gives none.
DEFAULT_SALARIES = {
    130000000001: 41500,
    130000000002: 52300,
    130000000003: 38750,
    130000000004: 61200,
    130000000005: 47900,
}

# Rows appended by the literal insert when the caller gives none.
DEFAULT_NEW_MEMBERS = [(910001, "Orla Finch", 41), (910002, "Tarek Osei", 29)]


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member")


def setup_members(spark: SparkSession, source: DataFrame, namespace: str, root: str) -> str:
    """Create ``namespace.members`` if missing (key ``id`` declared, not
    enforced) and append ``source``'s id, name and age by position.
    Returns the table name."""
    catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    table = f"{namespace}.members"
    catalog.create_table(spark, table, MEMBER_COLUMNS, f"{root}/members", primary_key="id")
    source.select("id", "name", "age").write.insertInto(table)
    return table


def _namespace(spark: SparkSession, namespace: str | None, root: str | None):
    return namespace or unique_name("club"), root or work_dir(spark, "club")


def member_catalog_setup(spark: SparkSession, data_dir: str, namespace: str | None = None,
                         root: str | None = None) -> DataFrame:
    """The members table after creating it and inserting the member rows."""
    namespace, root = _namespace(spark, namespace, root)
    return spark.table(setup_members(spark, members(spark, data_dir), namespace, root))


def member_insert_values(spark: SparkSession, data_dir: str, rows: list | None = None,
                         columns: list[str] | None = None, namespace: str | None = None,
                         root: str | None = None) -> DataFrame:
    """The members table with literal rows appended (by position, or into
    the named columns with the others NULL)."""
    namespace, root = _namespace(spark, namespace, root)
    table = setup_members(spark, members(spark, data_dir), namespace, root)
    catalog.insert_values(spark, table, rows if rows is not None else DEFAULT_NEW_MEMBERS, columns)
    return spark.table(table)


def register_source(spark: SparkSession, data_dir: str, namespace: str,
                    root: str | None = None) -> str:
    """The member Parquet data as a catalog table (no copy)."""
    catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db" if root else None)
    name = f"{namespace}.member"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(name)} USING parquet "
              f"LOCATION '{table_path(data_dir, 'member')}'")
    return name


def member_view_name_age(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """A stored view of members' names and ages over the member table
    itself, so it follows later changes; inserting into it is refused."""
    namespace = namespace or unique_name("club")
    table = register_source(spark, data_dir, namespace, work_dir(spark, "club"))
    view = f"{namespace}.member_name_age"
    catalog.create_view(spark, view, f"SELECT name, age FROM {catalog.quote(table)}")
    if not catalog.is_read_only(spark, view, ("probe", 1)):
        raise RuntimeError(f"{view} accepted an insert")
    return spark.table(view)


def backfill_salary(spark: SparkSession, source_table: str, wide_table: str, root: str) -> str:
    """Create the wider table if missing and copy id, name and age into it
    with salary NULL."""
    catalog.create_table(spark, wide_table, WIDE_COLUMNS, f"{root}/members_with_salary",
                         primary_key="id")
    catalog.insert_select(spark, wide_table,
                          f"SELECT id, name, age, CAST(NULL AS INT) AS salary "
                          f"FROM {catalog.quote(source_table)}")
    return wide_table


def member_salary_backfill(spark: SparkSession, data_dir: str, namespace: str | None = None,
                           root: str | None = None) -> DataFrame:
    namespace, root = _namespace(spark, namespace, root)
    table = setup_members(spark, members(spark, data_dir), namespace, root)
    return spark.table(backfill_salary(spark, table, f"{namespace}.members_with_salary", root))


def set_salaries(df: DataFrame, salaries: dict) -> DataFrame:
    """Rows whose id is in ``salaries`` take that salary; others keep theirs.

    The mapping is a literal map looked up per row, so the update stays one
    projection with no join; a NULL id never matches.
    """
    lookup = F.create_map(*[x for k, v in salaries.items() for x in (F.lit(k), F.lit(v))])
    new = F.element_at(lookup, F.col("id")) if salaries else F.lit(None)
    hit = F.col("id").isin(list(salaries)) if salaries else F.lit(False)
    return df.withColumn("salary", F.when(hit, new).otherwise(F.col("salary")).cast("int"))


def member_salary_case_update(spark: SparkSession, data_dir: str, salaries: dict | None = None,
                              root: str | None = None) -> DataFrame:
    """Each listed id gets its own new salary; the updated table is stored
    and read back."""
    root = root or work_dir(spark, "club")
    updated = set_salaries(members(spark, data_dir).select("id", "name", "age", "salary"),
                           salaries if salaries is not None else DEFAULT_SALARIES)
    updated.write.mode("overwrite").parquet(f"{root}/member_salaries")
    return spark.read.parquet(f"{root}/member_salaries")


def member_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL ids and ids held by more than one member row."""
    return key_violations(members(spark, data_dir), "id")


# ------------------------------------------------------- reference SQL

MEMBER_CATALOG_SETUP_SQL = "SELECT id, name, age FROM member"

MEMBER_INSERT_VALUES_SQL = """
SELECT id, name, age FROM member
UNION ALL SELECT * FROM (VALUES (910001, 'Orla Finch', 41), (910002, 'Tarek Osei', 29)) v(id, name, age)
"""

MEMBER_VIEW_NAME_AGE_SQL = "SELECT name, age FROM member"

MEMBER_SALARY_BACKFILL_SQL = "SELECT id, name, age, CAST(NULL AS INTEGER) AS salary FROM member"

MEMBER_SALARY_CASE_UPDATE_SQL = """
SELECT id, name, age,
       CAST(CASE id WHEN 130000000001 THEN 41500 WHEN 130000000002 THEN 52300
                    WHEN 130000000003 THEN 38750 WHEN 130000000004 THEN 61200
                    WHEN 130000000005 THEN 47900 ELSE salary END AS INTEGER) AS salary
FROM member
"""

MEMBER_KEY_VIOLATIONS_SQL = """
SELECT id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS violation, count(*) AS row_count
FROM member GROUP BY id HAVING id IS NULL OR count(*) > 1
"""
