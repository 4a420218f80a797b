"""Namespaces, tables, views and inserts in the session catalog.

Tables are Parquet with an explicit location, so the data lives in a folder
the caller chose.  Declared keys are recorded as table properties and
checked by ``changes.key_violations``; Parquet tables do not enforce them.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession


def quote(name: str) -> str:
    """Back-quote each part of a dotted identifier."""
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_literal(value) -> str:
    """A Python value as SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``, in ``location`` when given (else
    under the session warehouse)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def create_table(spark: SparkSession, name: str, columns: str, location: str,
                 primary_key: str | None = None, partitioned_by: list[str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table at ``location``.

    ``columns`` is DDL text such as ``"id BIGINT, name STRING"``.  A
    declared primary key is kept as the ``primary_key`` property.
    """
    props = f" TBLPROPERTIES ('primary_key' = '{primary_key}')" if primary_key else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING parquet"
              f"{parts} LOCATION '{location}'{props}")


def properties(spark: SparkSession, name: str) -> dict:
    """The properties stored with a table or view."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}


def declared_key(spark: SparkSession, name: str) -> str | None:
    return properties(spark, name).get("primary_key")


def insert_values(spark: SparkSession, table: str, rows: list[tuple],
                  columns: list[str] | None = None) -> None:
    """``INSERT INTO table [(columns)] VALUES ...``.  Without a column list
    values go by position; with one, unnamed columns are NULL.  A value that
    does not fit its column fails the statement, which then adds nothing."""
    if not rows:
        return
    cols = f" ({', '.join(quote(c) for c in columns)})" if columns else ""
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    spark.sql(f"INSERT INTO {quote(table)}{cols} VALUES {values}")


def insert_select(spark: SparkSession, table: str, query: str) -> None:
    """``INSERT INTO table <query>``: appends by position."""
    spark.sql(f"INSERT INTO {quote(table)} {query}")


def create_view(spark: SparkSession, name: str, query: str, replace: bool = False,
                properties: dict | None = None) -> None:
    """A stored view: it holds no data and reads its base tables each time."""
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    pairs = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in (properties or {}).items())
    spark.sql(f"{verb} {quote(name)}{f' TBLPROPERTIES ({pairs})' if pairs else ''} AS {query}")


def switch_view(spark: SparkSession, name: str, query: str) -> None:
    """Point a view at new data in one catalog operation, so readers see the
    old layout or the new one, never a mix."""
    create_view(spark, name, query, replace=True)


@contextlib.contextmanager
def muted_error_log():
    """Keep PySpark from logging errors that the caller expects and handles."""
    log = PySparkLogger.getLogger("SQLQueryContextLogger")
    was = log.disabled
    log.disabled = True
    try:
        yield
    finally:
        log.disabled = was


def is_read_only(spark: SparkSession, name: str, probe_row: tuple) -> bool:
    """True if inserting ``probe_row`` into ``name`` is refused.  The refusal
    is expected, so it is not logged."""
    try:
        with muted_error_log():
            insert_values(spark, name, [probe_row])
    except AnalysisException:
        return True
    return False
