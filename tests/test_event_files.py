"""Delivered CSV event files: each row is loaded once, over several runs with
a stop after each, and reaches the daily sales."""

import os

from strata.plans import shop_events, shop_marts
from strata.streaming import event_files

from .conftest import data_root
from .oracle import compare, duck


def test_csv_files_over_several_runs(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    rows = shop_events.events(spark, data)
    landing, bronze = f"{scratch}/landing", f"{scratch}/bronze"
    for month in (10, 11, 12, None):
        if month:
            (shop_events.delivered_in(rows, 2026, month).coalesce(2).write
             .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
             .csv(f"{landing}/{month}"))
        event_files.ingest(spark, landing, bronze, f"{scratch}/progress", rows.schema, file_format="csv")
        sales = shop_marts.refresh_sales(spark, bronze, scratch)
    loaded = spark.read.parquet(bronze).drop("ingestion_ts")
    assert loaded.exceptAll(rows).isEmpty() and rows.exceptAll(loaded).isEmpty()
    ok, message = compare(sales, duck(data), shop_marts.DAILY_SALES_SQL)
    assert ok, message
