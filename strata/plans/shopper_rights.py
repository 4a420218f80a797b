"""One view of shoppers for all sales teams, in which each reader sees only the
rows of states they have a right to.

The view asks a table of rights for the session's user each time it is read.
Rights reach it through a view of their own, so new rights take effect in one
catalog operation and the shoppers' view stays as it is.  Readers need access to
the view alone, not to the tables behind it.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import catalog
from strata.plans.shoppers import SHOPPER_COLUMNS, register_source
from strata.session import unique_name, work_dir
from strata.sources.tables import read_table


def set_rights(spark: SparkSession, name: str, rights: DataFrame, root: str) -> None:
    """Store ``rights`` (``reader``, ``state_code``) below ``root`` and make
    ``name`` show them instead of any earlier ones."""
    stored = unique_name(f"{name}_at")
    rights.select("reader", "state_code").write.option("path", f"{root}/{stored}").format("parquet").saveAsTable(
        catalog.quote(stored))
    catalog.switch_view(spark, name, f"SELECT * FROM {catalog.quote(stored)}")


def create_reader_view(spark: SparkSession, source: str, rights: str, view: str) -> None:
    """A stored view of ``source`` with the rows that the session's user may see.
    Rows without a state are shown to nobody, and a reader without rights
    gets no rows."""
    columns = ", ".join(SHOPPER_COLUMNS)
    catalog.create_view(spark, view, f"""
        SELECT {columns} FROM {catalog.quote(source)} s
        WHERE EXISTS (SELECT 1 FROM {catalog.quote(rights)} r
                      WHERE r.reader = current_user() AND r.state_code = upper(trim(s.state)))""", replace=True)


@contextlib.contextmanager
def reading_as(spark: SparkSession, user: str):
    """Let ``user`` be the session's user for the queries that run inside, as
    a shared server does after a login.  For checks and reports of rights by
    someone who may read everything; it protects nothing by itself."""
    current = spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    before = current.get()
    current.set(user)
    try:
        yield
    finally:
        current.set(before)


def seen_by_readers(spark: SparkSession, view: str, readers: list[str], path: str) -> DataFrame:
    """What each of ``readers`` sees through ``view``, stored at ``path``."""
    shown = spark.table(view)
    result = shown.select(F.lit("").alias("reader"), "*")
    result.filter("false").write.parquet(path)
    for reader in readers:
        with reading_as(spark, reader):
            shown.select(F.lit(reader).alias("reader"), "*").write.mode("append").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def shopper_rows_by_reader(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """A reader per sales area, named as the area, and the shoppers each sees."""
    namespace, root = namespace or unique_name("shop"), work_dir(spark, "shopper_rights")
    source = register_source(spark, data_dir, namespace, root)
    rights, view = f"{namespace}.shopper_rights", f"{namespace}.shopper_of_reader"
    given = read_table(spark, data_dir, "state_area").select(F.col("area").alias("reader"), "state_code")
    set_rights(spark, rights, given.dropna().distinct(), root)
    create_reader_view(spark, source, rights, view)
    # Sales areas: a handful, however many shoppers there are.
    readers = [r.reader for r in spark.table(rights).select("reader").distinct().collect()]
    return seen_by_readers(spark, view, sorted(readers), f"{root}/seen")


# ------------------------------------------------------- reference SQL

SHOPPER_ROWS_BY_READER_SQL = """
SELECT a.area AS reader, customer_id, full_name, email, state, city, (signup_ts AT TIME ZONE 'UTC') AS signup_ts
FROM shopper JOIN (SELECT DISTINCT area, state_code FROM state_area WHERE area IS NOT NULL) a
  ON a.state_code = upper(trim(state))
"""
