"""People data: load the CSV export, run it through bronze, silver and gold,
and keep a versioned people table that takes merges, updates, deletes and
appends.

Inputs (under ``data_dir``):

* ``people_line`` -- the export as text lines (``file_name``, ``line_no``,
  ``line``), a header line first in every file.
* ``person_update`` -- a change batch with camel-case names, a date
  ``birthDate`` and an ``updated_at`` time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from strata.functions.columns import (full_name, strict_integer, tier, trim_to_null, utc_date,
                                      utc_instant)
from strata.operators import changes
from strata.operators.dedup import keep_one
from strata.operators.versions import SnapshotTable, as_utc, from_micros
from strata.operators import catalog
from strata.session import unique_name, work_dir
from strata.sources import csv_text
from strata.sources.tables import read_table

PEOPLE_DDL = ", ".join(f"{n} {t}" for n, t in csv_text.PEOPLE_SCHEMA)
PEOPLE_STRUCT = StructType([
    StructField(n, {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
                    "timestamp": TimestampType()}[t])
    for n, t in csv_text.PEOPLE_SCHEMA])

# First commit time of the versioned people table and the step between
# versions, used when the caller gives no times.
FIRST_COMMIT = dt.datetime(2026, 12, 20, 12, 0, tzinfo=dt.timezone.utc)
COMMIT_STEP = dt.timedelta(days=1)

# Rows born before this instant are removed by the delete step.
BIRTH_CUTOFF = dt.datetime(1955, 1, 1, tzinfo=dt.timezone.utc)

# High-water mark used by the incremental merge when none is stored yet.
DEFAULT_MARK = dt.datetime(2026, 12, 8, tzinfo=dt.timezone.utc)

# Salary set by the salary update step.
UPDATED_SALARY = 70000

# The person appended by the append step when the caller gives none.
DEFAULT_NEW_PERSON = (880001, "Mara", "J", "Quill", "M",
                      dt.datetime(1990, 5, 15, tzinfo=dt.timezone.utc), "900-10-1001", 99999999)


# --------------------------------------------------------------- readers

def people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_line")


def people_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export parsed with the declared eight-column schema."""
    return csv_text.typed(people_lines(spark, data_dir))


def update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_update")


def people_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """No header, no schema: ``_c0``..``_c7`` strings, header lines as rows."""
    return csv_text.positional(people_lines(spark, data_dir))


def people_csv_header_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names from each file's first line; every value stays text."""
    lines = people_lines(spark, data_dir)
    return csv_text.header_strings(lines, csv_text.header_names(lines))


def people_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names, and each column typed by what all its values fit."""
    return csv_text.infer_types(people_csv_header_strings(spark, data_dir))


def people_csv_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine: data lines with the wrong field count or an unreadable
    id, birthdate or salary.  Accepted rows and rejected lines are stored in
    separate tables; the rejected lines are returned as stored."""
    root = root or work_dir(spark, "people_intake")
    checked = csv_text.classify(people_lines(spark, data_dir))
    bad = checked.filter(F.col("reason").isNotNull())
    bad.select("file_name", "line_no", "line", "field_count", "reason") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    good = checked.filter(F.col("reason").isNull()).select(*csv_text.PEOPLE_COLUMNS)
    good.write.mode("overwrite").parquet(f"{root}/accepted")
    return spark.read.parquet(f"{root}/quarantine")


def people_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim text and turn blanks into NULL (middle names into ''), upper-case
    gender keeping only F and M, and read salaries written with thousands
    commas."""
    rows = (csv_text.text_lines(people_lines(spark, data_dir), include_header=False)
            .select(csv_text.field_values(F.col("_text")).alias("_f")))
    v = {n: trim_to_null(F.get("_f", i)) for i, n in enumerate(csv_text.PEOPLE_COLUMNS)}
    gender = F.upper(v["gender"])
    salary_text = v["salary"]
    salary = (F.when(salary_text.rlike(r"^-?[0-9]+$"), salary_text.try_cast("int"))
              .when(salary_text.rlike(r"^[0-9]{1,3}(,[0-9]{3})+$"),
                    F.regexp_replace(salary_text, ",", "").try_cast("int")))
    return rows.select(
        strict_integer(v["id"], "bigint").alias("id"),
        v["firstname"].alias("firstname"),
        F.coalesce(v["middlename"], F.lit("")).alias("middlename"),
        v["lastname"].alias("lastname"),
        F.when(gender.isin("F", "M"), gender).alias("gender"),
        utc_instant(v["birthdate"]).alias("birthdate"),
        v["ssn"].alias("ssn"),
        salary.alias("salary"),
    )


# ------------------------------------------------------ layer transforms

def with_full_name(df: DataFrame) -> DataFrame:
    return df.withColumn("fullName", full_name("firstname", "middlename", "lastname"))


def salary_in_range(df: DataFrame, low: int = 0, high: int = 100000) -> DataFrame:
    """Rows with low < salary < high; NULL salary is dropped."""
    return df.filter((F.col("salary") > low) & (F.col("salary") < high))


def dedup_identity(df: DataFrame) -> DataFrame:
    """One row per (ssn, fullName), NULLs matching: the smallest id wins,
    NULL id last."""
    return keep_one(df, ["ssn", "fullName"], by=["id"])


def bronze(rows: DataFrame) -> DataFrame:
    """Parsed rows unchanged, stamped with one load instant for all rows."""
    return rows.withColumn("ingestion_ts", F.current_timestamp())


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Full name, salary range, dedup, birth date, salary tier -- in that
    order, so a row dropped for its salary never displaces a valid one."""
    df = with_full_name(bronze_rows)
    df = salary_in_range(df)
    df = dedup_identity(df)
    df = df.withColumn("birthdate", utc_date("birthdate"))
    return df.withColumn("price_tier", tier("salary"))


def gold_tier_counts(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.groupBy("price_tier").agg(F.count("id").alias("id_count"))


def gold_stats(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("num_people"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def refresh_layers(spark: SparkSession, lines: DataFrame, root: str) -> dict:
    """Write bronze, then silver from stored bronze, then both gold tables
    from stored silver; each layer replaces its earlier contents.  Returns
    the folder of each table."""
    paths = {name: f"{root}/{name}" for name in ("bronze", "silver", "price_tier_count", "salary_stats")}
    bronze(csv_text.typed(lines)).write.mode("overwrite").parquet(paths["bronze"])
    silver(spark.read.parquet(paths["bronze"])).write.mode("overwrite").parquet(paths["silver"])
    stored_silver = spark.read.parquet(paths["silver"])
    gold_tier_counts(stored_silver).write.mode("overwrite").parquet(paths["price_tier_count"])
    gold_stats(stored_silver).write.mode("overwrite").parquet(paths["salary_stats"])
    return paths


# ------------------------------------------------------------ layer jobs

def people_bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze: every parsed export row plus ``ingestion_ts``."""
    root = root or work_dir(spark, "people_layers")
    bronze(people_rows(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/bronze")
    return spark.read.parquet(f"{root}/bronze")


def people_silver_clean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver, built from the stored bronze table."""
    root = root or work_dir(spark, "people_layers")
    stored = people_bronze_ingest(spark, data_dir, root)
    silver(stored).write.mode("overwrite").parquet(f"{root}/silver")
    return spark.read.parquet(f"{root}/silver")


def gold_price_tier_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold ``price_tier_count``: people with an id per salary tier."""
    root = root or work_dir(spark, "people_layers")
    paths = refresh_layers(spark, people_lines(spark, data_dir), root)
    return spark.read.parquet(paths["price_tier_count"])


def gold_salary_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold ``salary_stats``: head count and salary average, minimum and
    maximum per gender as stored."""
    root = root or work_dir(spark, "people_layers")
    paths = refresh_layers(spark, people_lines(spark, data_dir), root)
    return spark.read.parquet(paths["salary_stats"])


def register_layers(spark: SparkSession, paths: dict, prefix: str, root: str | None = None) -> dict:
    """Give each stored layer a catalog name: one namespace per layer
    (``<prefix>_bronze``, ``<prefix>_silver``, ``<prefix>_gold``), each table
    over its folder.  Returns the table names."""
    layer_of = {"bronze": "bronze", "silver": "silver", "price_tier_count": "gold",
                "salary_stats": "gold"}
    names = {}
    for table, path in paths.items():
        namespace = f"{prefix}_{layer_of[table]}"
        catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db" if root else None)
        name = f"{namespace}.{table}"
        # The table only points at its folder, so a name from an earlier run
        # is pointed at this run's folder and no file is touched.
        spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(name)}")
        spark.sql(f"CREATE TABLE {catalog.quote(name)} USING parquet LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        names[table] = name
    return names


def people_layers_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                          prefix: str | None = None) -> DataFrame:
    """The whole layered refresh, each layer also named in its own catalog
    namespace; returns ``salary_stats`` read back from the gold table."""
    root = root or work_dir(spark, "people_layers")
    paths = refresh_layers(spark, people_lines(spark, data_dir), root)
    names = register_layers(spark, paths, prefix or unique_name("people"), root)
    return spark.table(names["salary_stats"])


# ------------------------------------------------- row-level transforms

def people_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_full_name(people_rows(spark, data_dir)).select(
        "id", "firstname", "middlename", "lastname", "fullName")


def people_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_rows(spark, data_dir).select("id", "salary", tier("salary").alias("price_tier"))


def people_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_rows(spark, data_dir).select("id", "birthdate",
                                               utc_date("birthdate").alias("birth_date"))


def people_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_in_range(people_rows(spark, data_dir))


def people_dedup_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_identity(with_full_name(people_rows(spark, data_dir)))


# ------------------------------------------------------- change batches

def people_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns where the change batch and the people table disagree."""
    rows = changes.schema_diff(PEOPLE_STRUCT, update_batch(spark, data_dir).schema)
    return spark.createDataFrame(rows, "column string, table_type string, batch_type string")


def conformed_updates(spark: SparkSession, data_dir: str, keep_time: bool = False) -> DataFrame:
    keep = ("updated_at",) if keep_time else ()
    return changes.conform(update_batch(spark, data_dir), PEOPLE_STRUCT, keep=keep)


def people_conform_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change batch fitted to the people table's names, order and types."""
    return conformed_updates(spark, data_dir)


def merge_source(batch_with_time: DataFrame) -> DataFrame:
    """Latest change per id (of several at that time, the first in column
    order); NULL ids pass through to be inserted."""
    latest = changes.first_latest_per_key(batch_with_time, "id", "updated_at")
    return latest.drop("updated_at")


def merge_updates(target: DataFrame, batch_with_time: DataFrame) -> DataFrame:
    return changes.upsert(target, merge_source(batch_with_time), "id", check_source=False)


def gender_update(df: DataFrame) -> DataFrame:
    return changes.update_where(df, F.col("gender") == "F", {"gender": F.lit("Female")})


def salary_update(df: DataFrame, first_name: str, salary: int = UPDATED_SALARY) -> DataFrame:
    return changes.update_where(df, F.col("firstname") == F.lit(first_name), {"salary": salary})


def delete_born_before(df: DataFrame, cutoff=BIRTH_CUTOFF) -> DataFrame:
    return changes.delete_where(df, F.col("birthdate") < F.lit(as_utc(cutoff)))


def append_row(spark: SparkSession, df: DataFrame, row: tuple) -> DataFrame:
    """``df`` plus one row typed by ``df``'s own schema; no duplicate
    check.  A value outside its column's type raises."""
    for field, value in zip(df.schema, row):
        if isinstance(field.dataType, StringType) and not isinstance(value, (str, type(None))):
            raise TypeError(f"{field.name} takes text, not {value!r}")
    return df.unionByName(spark.createDataFrame([row], df.schema, verifySchema=True))


def most_common_first_name(rows: DataFrame) -> str:
    """The most frequent non-NULL first name (ties: smallest); one row
    reaches the driver."""
    top = (rows.filter(F.col("firstname").isNotNull()).groupBy("firstname").count()
           .orderBy(F.desc("count"), F.asc("firstname")).limit(1).collect())
    if not top:
        raise ValueError("no first names to choose from")
    return top[0]["firstname"]


def _commit_time(i: int):
    return FIRST_COMMIT + i * COMMIT_STEP


def _new_table(spark: SparkSession, data_dir: str, root: str | None) -> SnapshotTable:
    table = SnapshotTable(spark, root or work_dir(spark, "people_table"))
    table.commit(people_rows(spark, data_dir), "load", _commit_time(0), restart=True)
    return table


def people_table_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The parsed export stored as version 0 of the people table."""
    return _new_table(spark, data_dir, root).read_version(0)


def people_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Version 1: the change batch merged into the loaded table."""
    table = _new_table(spark, data_dir, root)
    merged = merge_updates(table.latest(), conformed_updates(spark, data_dir, keep_time=True))
    table.commit(merged, "merge", _commit_time(1))
    return table.latest()


def incremental_merge(table: SnapshotTable, batch_with_time: DataFrame, mark,
                      committed_at=None) -> DataFrame:
    """Merge only changes newer than ``mark``; the greatest ``updated_at``
    merged is stored with the new version as the next mark.  With nothing
    new, neither the table nor the mark changes."""
    fresh = batch_with_time.filter(F.col("updated_at") > F.lit(as_utc(mark)))
    newest = fresh.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    if newest is not None:
        table.commit(merge_updates(table.latest(), fresh), "merge", committed_at, mark=from_micros(newest))
    return table.latest()


def people_incremental_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                              mark=None) -> DataFrame:
    """Only changes after the high-water mark merged into the people table.
    A table already stored under ``root`` is carried on from its own mark;
    otherwise the export is loaded first.  ``mark`` overrides the stored one."""
    table = SnapshotTable(spark, root or work_dir(spark, "people_table"))
    first_run = not table.exists()
    if first_run:
        table.commit(people_rows(spark, data_dir), "load", _commit_time(0))
    return incremental_merge(table, conformed_updates(spark, data_dir, keep_time=True),
                             mark or table.last_mark() or DEFAULT_MARK,
                             _commit_time(1) if first_run else None)


def people_gender_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Version 1: gender 'F' spelled out as 'Female'."""
    table = _new_table(spark, data_dir, root)
    table.commit(gender_update(table.latest()), "update", _commit_time(1))
    return table.latest()


def people_salary_update(spark: SparkSession, data_dir: str, root: str | None = None,
                         first_name: str | None = None) -> DataFrame:
    """Version 1: salary 70000 for everyone with the given first name
    (default: the most common one)."""
    table = _new_table(spark, data_dir, root)
    current = table.latest()
    name = first_name if first_name is not None else most_common_first_name(current)
    table.commit(salary_update(current, name), "update", _commit_time(1))
    return table.latest()


def people_delete_before_date(spark: SparkSession, data_dir: str, root: str | None = None,
                              cutoff=BIRTH_CUTOFF) -> DataFrame:
    """Version 1: people born before 1955 removed; unknown birthdates stay."""
    table = _new_table(spark, data_dir, root)
    table.commit(delete_born_before(table.latest(), cutoff), "delete", _commit_time(1))
    return table.latest()


def people_append_row(spark: SparkSession, data_dir: str, root: str | None = None,
                      row: tuple = DEFAULT_NEW_PERSON) -> DataFrame:
    """Version 1: one more person, typed by the table's schema."""
    table = _new_table(spark, data_dir, root)
    table.commit(append_row(spark, table.latest(), row), "append", _commit_time(1))
    return table.latest()


def build_history(spark: SparkSession, data_dir: str, root: str | None = None,
                  first_name: str | None = None, row: tuple = DEFAULT_NEW_PERSON,
                  commit_times: list | None = None) -> SnapshotTable:
    """Versions 0-5: load, merge, gender update, delete, salary update,
    append -- each step applied to the version before it and stored."""
    times = commit_times or [_commit_time(i) for i in range(6)]
    table = SnapshotTable(spark, root or work_dir(spark, "people_table"))
    table.commit(people_rows(spark, data_dir), "load", times[0], restart=True)
    table.commit(merge_updates(table.latest(), conformed_updates(spark, data_dir, keep_time=True)),
                 "merge", times[1])
    table.commit(gender_update(table.latest()), "update", times[2])
    table.commit(delete_born_before(table.latest()), "delete", times[3])
    current = table.latest()
    name = first_name if first_name is not None else most_common_first_name(current)
    table.commit(salary_update(current, name), "update", times[4])
    table.commit(append_row(spark, table.latest(), row), "append", times[5])
    return table


def people_table_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The full change history; returns the rows of the last version."""
    return build_history(spark, data_dir, root).latest()


def people_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """version, committed_at, operation and num_rows of every version."""
    return build_history(spark, data_dir, root).history()


def people_read_version(spark: SparkSession, data_dir: str, root: str | None = None,
                        version: int = 1) -> DataFrame:
    return build_history(spark, data_dir, root).read_version(version)


def people_read_as_of(spark: SparkSession, data_dir: str, root: str | None = None,
                      when="2026-12-21 12:00:00") -> DataFrame:
    return build_history(spark, data_dir, root).read_as_of(when)


# ------------------------------------------------------------ unify

def unify_sources(export_rows: DataFrame, changes_with_time: DataFrame) -> DataFrame:
    """One row per non-NULL id: the latest change if there is one, else the
    export row; ``source`` says which."""
    latest = (changes.latest_per_key(changes_with_time.filter(F.col("id").isNotNull()),
                                     "id", "updated_at")
              .drop("updated_at").withColumn("source", F.lit("update")))
    exported = (keep_one(export_rows.filter(F.col("id").isNotNull()), ["id"], by=[])
                .withColumn("source", F.lit("export")))
    return latest.unionByName(exported.join(latest.select("id"), "id", "left_anti"))


def unify_person_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_sources(people_rows(spark, data_dir), conformed_updates(spark, data_dir, keep_time=True))


# ------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating what the jobs above return, for the
# test suite.  Instants are given as UTC wall clock time.

_FIELDS = """
lines AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM people_line),
split AS (
  SELECT file_name, line_no, t,
         list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: nullif(CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS f
  FROM lines WHERE t <> '')"""


def _instant(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z') "
            f"THEN TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} || ' 00:00:00+00' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def _integer(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {t}) END"


PEOPLE_ROWS_CTE = f"""{_FIELDS},
people AS (
  SELECT {_integer('f[1]', 'BIGINT')} AS id, f[2] AS firstname, f[3] AS middlename, f[4] AS lastname,
         f[5] AS gender, {_instant('f[6]')} AS birthdate, f[7] AS ssn,
         {_integer('f[8]', 'INTEGER')} AS salary
  FROM split WHERE line_no <> 1)"""

_PEOPLE_COLS = "id, firstname, middlename, lastname, gender, birthdate, ssn, salary"

PEOPLE_TABLE_LOAD_SQL = f"WITH {PEOPLE_ROWS_CTE} SELECT * FROM people"

PEOPLE_CSV_POSITIONAL_SQL = f"""WITH {_FIELDS}
SELECT f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4, f[6] AS _c5, f[7] AS _c6,
       f[8] AS _c7 FROM split"""

PEOPLE_CSV_HEADER_STRINGS_SQL = f"""WITH {_FIELDS}
SELECT f[1] AS id, f[2] AS firstname, f[3] AS middlename, f[4] AS lastname, f[5] AS gender,
       f[6] AS birthdate, f[7] AS ssn, f[8] AS salary FROM split WHERE line_no <> 1"""

PEOPLE_CSV_REJECTS_SQL = f"""WITH {_FIELDS}
SELECT file_name, line_no, t AS line, CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN len(f) <> 8 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM split
WHERE line_no <> 1 AND (len(f) <> 8
   OR (f[1] IS NOT NULL AND ({_integer('f[1]', 'BIGINT')}) IS NULL)
   OR (f[6] IS NOT NULL AND ({_instant('f[6]')}) IS NULL)
   OR (f[8] IS NOT NULL AND ({_integer('f[8]', 'INTEGER')}) IS NULL))"""

PEOPLE_FULL_NAME_SQL = f"""WITH {PEOPLE_ROWS_CTE}
SELECT id, firstname, middlename, lastname, firstname || ' ' || middlename || ' ' || lastname AS fullName
FROM people"""

PEOPLE_PRICE_TIER_SQL = f"""WITH {PEOPLE_ROWS_CTE}
SELECT id, salary, CASE WHEN salary < 10000 THEN 'budget' WHEN salary < 50000 THEN 'mid'
                        ELSE 'premium' END AS price_tier
FROM people"""

PEOPLE_BIRTH_DATE_SQL = f"""WITH {PEOPLE_ROWS_CTE}
SELECT id, birthdate, CAST(birthdate AS DATE) AS birth_date FROM people"""

PEOPLE_SALARY_RANGE_SQL = f"""WITH {PEOPLE_ROWS_CTE}
SELECT * FROM people WHERE salary > 0 AND salary < 100000"""

_DEDUP_ORDER = ("id NULLS LAST, firstname NULLS FIRST, middlename NULLS FIRST, lastname NULLS FIRST, "
                "gender NULLS FIRST, birthdate NULLS FIRST, salary NULLS FIRST")

PEOPLE_DEDUP_IDENTITY_SQL = f"""WITH {PEOPLE_ROWS_CTE}
SELECT {_PEOPLE_COLS}, fullName FROM (
  SELECT *, row_number() OVER (PARTITION BY ssn, fullName ORDER BY {_DEDUP_ORDER}) AS rn
  FROM (SELECT *, firstname || ' ' || middlename || ' ' || lastname AS fullName FROM people))
WHERE rn = 1"""

_SILVER = f"""{PEOPLE_ROWS_CTE},
silver AS (
  SELECT id, firstname, middlename, lastname, gender, CAST(birthdate AS DATE) AS birthdate, ssn, salary,
         fullName,
         CASE WHEN salary < 10000 THEN 'budget' WHEN salary < 50000 THEN 'mid' ELSE 'premium' END AS price_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY ssn, fullName ORDER BY {_DEDUP_ORDER}) AS rn
        FROM (SELECT *, firstname || ' ' || middlename || ' ' || lastname AS fullName FROM people
              WHERE salary > 0 AND salary < 100000))
  WHERE rn = 1)"""

GOLD_PRICE_TIER_COUNT_SQL = f"""WITH {_SILVER}
SELECT price_tier, count(id) AS id_count FROM silver GROUP BY price_tier"""

GOLD_SALARY_STATS_SQL = f"""WITH {_SILVER}
SELECT gender, count(*) AS num_people, avg(salary) AS avg_salary, min(salary) AS min_salary,
       max(salary) AS max_salary
FROM silver GROUP BY gender"""

PEOPLE_LAYERS_REFRESH_SQL = GOLD_SALARY_STATS_SQL

PEOPLE_STANDARDIZE_SQL = f"""WITH {_FIELDS},
trimmed AS (SELECT list_transform(f, lambda x: nullif(trim(x), '')) AS g FROM split WHERE line_no <> 1)
SELECT {_integer('g[1]', 'BIGINT')} AS id, g[2] AS firstname, coalesce(g[3], '') AS middlename,
       g[4] AS lastname,
       CASE WHEN upper(g[5]) IN ('F', 'M') THEN upper(g[5]) END AS gender,
       {_instant('g[6]')} AS birthdate, g[7] AS ssn,
       CASE WHEN regexp_full_match(g[8], '-?[0-9]+') THEN TRY_CAST(g[8] AS INTEGER)
            WHEN regexp_full_match(g[8], '[0-9]{{1,3}}(,[0-9]{{3}})+')
            THEN TRY_CAST(replace(g[8], ',', '') AS INTEGER) END AS salary
FROM trimmed"""

CONFORMED_CTE = """
conformed AS (
  SELECT id, firstName AS firstname, middleName AS middlename, lastName AS lastname, gender,
         CAST(birthDate AS TIMESTAMP) AS birthdate, ssn, salary, updated_at
  FROM person_update)"""

PEOPLE_CONFORM_UPDATES_SQL = f"""WITH {CONFORMED_CTE}
SELECT {_PEOPLE_COLS} FROM conformed"""

_SOURCE = f"""{CONFORMED_CTE},
src AS (
  SELECT {_PEOPLE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, firstname, middlename, lastname,
                                 gender, birthdate, ssn, salary) AS rn
    FROM (SELECT DISTINCT * FROM conformed WHERE id IS NOT NULL))
  WHERE rn = 1
  UNION ALL SELECT {_PEOPLE_COLS} FROM conformed WHERE id IS NULL)"""


def _merge(target: str, source: str) -> str:
    cols = ", ".join(f"CASE WHEN s.id IS NOT NULL THEN s.{c} ELSE p.{c} END AS {c}"
                     for c in _PEOPLE_COLS.split(", ")[1:])
    return f"""
  SELECT p.id, {cols} FROM {target} p LEFT JOIN {source} s ON p.id = s.id
  UNION ALL
  SELECT * FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} p WHERE p.id = s.id)"""


PEOPLE_UPSERT_SQL = f"""WITH {PEOPLE_ROWS_CTE}, {_SOURCE}
{_merge('people', 'src')}"""

_MARKED_SOURCE = _SOURCE.replace(
    "FROM conformed WHERE id IS NOT NULL", "FROM conformed WHERE id IS NOT NULL AND updated_at > TIMESTAMPTZ '2026-12-08 00:00:00+00'").replace(
    "FROM conformed WHERE id IS NULL", "FROM conformed WHERE id IS NULL AND updated_at > TIMESTAMPTZ '2026-12-08 00:00:00+00'")

PEOPLE_INCREMENTAL_UPSERT_SQL = f"""WITH {PEOPLE_ROWS_CTE}, {_MARKED_SOURCE}
{_merge('people', 'src')}"""

_GENDER = ", ".join("CASE WHEN gender = 'F' THEN 'Female' ELSE gender END AS gender" if c == "gender" else c
                    for c in _PEOPLE_COLS.split(", "))

PEOPLE_GENDER_UPDATE_SQL = f"""WITH {PEOPLE_ROWS_CTE} SELECT {_GENDER} FROM people"""


def _salary_update(table: str) -> str:
    pick = (f"(SELECT firstname FROM {table} WHERE firstname IS NOT NULL GROUP BY firstname "
            f"ORDER BY count(*) DESC, firstname LIMIT 1)")
    cols = ", ".join(f"CASE WHEN firstname = {pick} THEN 70000 ELSE salary END AS salary"
                     if c == "salary" else c for c in _PEOPLE_COLS.split(", "))
    return f"SELECT {cols} FROM {table}"


PEOPLE_SALARY_UPDATE_SQL = f"WITH {PEOPLE_ROWS_CTE} {_salary_update('people')}"

_KEEP_BORN = "NOT coalesce(birthdate < TIMESTAMP '1955-01-01 00:00:00', false)"

PEOPLE_DELETE_BEFORE_DATE_SQL = f"WITH {PEOPLE_ROWS_CTE} SELECT * FROM people WHERE {_KEEP_BORN}"

_NEW_PERSON = ("SELECT CAST(880001 AS BIGINT), 'Mara', 'J', 'Quill', 'M', TIMESTAMP '1990-05-15 00:00:00', "
               "'900-10-1001', 99999999")

PEOPLE_APPEND_ROW_SQL = f"WITH {PEOPLE_ROWS_CTE} SELECT * FROM people UNION ALL {_NEW_PERSON}"

VERSIONS_CTE = f"""{PEOPLE_ROWS_CTE}, {_SOURCE},
v1 AS ({_merge('people', 'src')}),
v2 AS (SELECT {_GENDER} FROM v1),
v3 AS (SELECT * FROM v2 WHERE {_KEEP_BORN}),
v4 AS ({_salary_update('v3')}),
v5 AS (SELECT * FROM v4 UNION ALL {_NEW_PERSON})"""

PEOPLE_TABLE_CHANGES_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM v5"

PEOPLE_READ_VERSION_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM v1"

PEOPLE_READ_AS_OF_SQL = PEOPLE_READ_VERSION_SQL

PEOPLE_HISTORY_SQL = f"""WITH {VERSIONS_CTE}
SELECT CAST(v AS BIGINT) AS version, TIMESTAMP '2026-12-20 12:00:00' + v * INTERVAL 1 DAY AS committed_at,
       op AS operation, n AS num_rows
FROM (SELECT 0 AS v, 'load' AS op, (SELECT count(*) FROM people) AS n
      UNION ALL SELECT 1, 'merge', (SELECT count(*) FROM v1)
      UNION ALL SELECT 2, 'update', (SELECT count(*) FROM v2)
      UNION ALL SELECT 3, 'delete', (SELECT count(*) FROM v3)
      UNION ALL SELECT 4, 'update', (SELECT count(*) FROM v4)
      UNION ALL SELECT 5, 'append', (SELECT count(*) FROM v5))"""

_EXPORT_ORDER = ("firstname NULLS FIRST, middlename NULLS FIRST, lastname NULLS FIRST, gender NULLS FIRST, "
                 "birthdate NULLS FIRST, ssn NULLS FIRST, salary NULLS FIRST")

UNIFY_PERSON_SOURCES_SQL = f"""WITH {PEOPLE_ROWS_CTE}, {_SOURCE},
upd AS (SELECT *, 'update' AS source FROM src WHERE id IS NOT NULL),
exp AS (SELECT {_PEOPLE_COLS}, 'export' AS source FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EXPORT_ORDER}) AS rn
          FROM people WHERE id IS NOT NULL) WHERE rn = 1)
SELECT * FROM upd
UNION ALL SELECT * FROM exp WHERE id NOT IN (SELECT id FROM upd)"""

_DECLARED = ", ".join(f"('{n}', '{t}')" for n, t in csv_text.PEOPLE_SCHEMA)

PEOPLE_SCHEMA_DIFF_SQL = f"""
WITH declared(col, t) AS (VALUES {_DECLARED}),
batch AS (
  SELECT column_name AS col,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS t
  FROM information_schema.columns WHERE table_name = 'person_update')
SELECT coalesce(d.col, b.col) AS "column", d.t AS table_type, b.t AS batch_type
FROM declared d FULL JOIN batch b ON lower(d.col) = lower(b.col)
WHERE d.t IS DISTINCT FROM b.t
"""
