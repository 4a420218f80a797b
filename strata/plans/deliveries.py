"""Publishing delivered tables under their declared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import catalog
from strata.operators.publishing import publish
from strata.session import unique_name, work_dir
from strata.sources.tables import read_table

DECLARED_KEYS = {"member": "id", "shopper": "customer_id", "product_listing": "product_id", "state_area": "state_code"}


def keyed_tables_publish(spark: SparkSession, data_dir: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Publish each delivered table that keeps its key, and report per table its
    rows, its offending keys, and the rows that readers find afterwards."""
    root, namespace = root or work_dir(spark, "deliveries"), namespace or unique_name("published")
    catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    report = []
    for table, key in DECLARED_KEYS.items():
        name = f"{namespace}.{table}"
        done = publish(read_table(spark, data_dir, table), name, key, f"{root}/{table}")
        report.append((table, done.rows, done.null_keys, done.repeated_keys, done.published, spark.table(name).count()))
    return spark.createDataFrame(report, "table_name string, row_count long, null_keys long, repeated_keys long, "
                                         "published boolean, visible_rows long")


# ------------------------------------------------------- reference SQL

def _delivery(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys"""


KEYED_TABLES_PUBLISH_SQL = f"""WITH d AS ({' UNION ALL '.join(_delivery(t, k) for t, k in DECLARED_KEYS.items())})
SELECT *, null_keys + repeated_keys = 0 AS published,
       CASE WHEN null_keys + repeated_keys = 0 THEN row_count ELSE 0 END AS visible_rows FROM d"""
