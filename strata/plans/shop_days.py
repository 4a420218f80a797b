"""Silver events and gold sales by day, kept current as event files arrive.

Files bring events of earlier days too.  A refresh adds the events that silver
lacks to the folders of their days, and then records the totals of just the sale dates
that gained sales, per delivery date::

    <root>/silver/event_date=2026-10-03/        one row per event
    <root>/daily_sales/sale_date=2026-10-03/    its totals after each delivery

Stored files are never changed, so readers keep whole days, and gold also tells
what each delivery did to earlier days.  Both steps add only what is missing, so
a refresh that was stopped midway, or ran before, can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import cents, delivery_date, utc_date
from strata.operators import layout
from strata.plans import shop_events, shop_marts
from strata.session import work_dir
from strata.sources.tables import read_stored

SILVER = ("event_time timestamp, event_type string, product_id long, category_id long, category_code string, brand string, "
          "price double, user_id long, user_session string, source_file string, event_date date")
GOLD = "delivery_date date, sales long, revenue decimal(38,2), sale_date date"


def refresh_days(delivered: DataFrame, root: str) -> None:
    """Take newly delivered events into the silver and gold tables below
    ``root``.  The files may span several delivery dates, as after an outage, but none
    older than those taken in before."""
    spark, silver, gold = delivered.sparkSession, f"{root}/silver", f"{root}/daily_sales"
    # Calendar days: a list that doesn't grow with the number of events.
    days = [r[0] for r in delivered.select(utc_date("event_time")).distinct().collect()]
    of_days = F.col("event_date").isin(days)
    stored = read_stored(spark, silver, SILVER).filter(of_days)
    shop_marts.store_by_day(shop_events.new_events(stored, delivered), silver, "append")

    sales = shop_marts.sales_of(read_stored(spark, silver, SILVER).filter(of_days))
    gained = sales.groupBy(delivery_date().alias("delivery_date"), F.col("event_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(cents("price")).alias("revenue"))
    so_far = Window.partitionBy("sale_date").orderBy("delivery_date")
    totals = gained.select("delivery_date", F.sum("sales").over(so_far).alias("sales"),
                           F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("revenue"), "sale_date")
    known = read_stored(spark, gold, GOLD).select("delivery_date", "sale_date")
    (totals.join(known, ["delivery_date", "sale_date"], "left_anti").select("delivery_date", "sales", "revenue", "sale_date")
     .coalesce(1).write.mode("append").partitionBy("sale_date").parquet(gold))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current sales and revenue per sale date."""
    latest = F.max_by(F.struct("sales", "revenue"), "delivery_date").alias("now")
    return read_stored(spark, f"{root}/daily_sales", GOLD).groupBy("sale_date").agg(latest).select("sale_date", "now.*")


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery date did to each sale date it brought sales for."""
    order = Window.partitionBy("sale_date").orderBy("delivery_date")
    before = lambda c: F.coalesce(F.lag(c).over(order), F.lit(0)).cast("long" if c == "sales" else "decimal(38,2)")
    return read_stored(spark, f"{root}/daily_sales", GOLD).select(
        "delivery_date", "sale_date", before("sales").alias("sales_before"), F.col("sales").alias("sales_after"),
        before("revenue").alias("revenue_before"), F.col("revenue").alias("revenue_after"))


def shop_late_files_refresh(spark: SparkSession, data_dir: str, root: str | None = None, dates_per_run: int = 7) -> DataFrame:
    """Refresh silver and gold as the event files came in, ``dates_per_run``
    delivery dates at a time, and report how each date changed the sales of earlier days."""
    root = root or work_dir(spark, "shop_days")
    events = shop_events.events(spark, data_dir)
    dates = sorted(r[0] for r in events.select(delivery_date().alias("d")).filter("d is not null").distinct().collect())
    for start in range(0, len(dates), dates_per_run):
        run = dates[start:start + dates_per_run]
        # File names begin with the date, so this range reaches the scan.
        files = F.col("source_file").between(f"events/{run[0]}", f"events/{run[-1]}0")
        refresh_days(events.filter(files & delivery_date().isin(run)), root)
    return late_changes(spark, root)


def shop_events_two_key_layout(spark: SparkSession, data_dir: str, root: str | None = None, rows_per_file: int = 2_000_000) -> DataFrame:
    """The event table clustered by shopper and product alike, read back: the
    events of either one lie in few of its files (16 at least)."""
    events = shop_events.events(spark, data_dir)
    path = f"{root or work_dir(spark, 'shop_layout')}/shop_event"
    layout.write_z_ordered(events, path, ["user_id", "product_id"], max(16, events.count() // rows_per_file))
    return spark.read.parquet(path)


# ------------------------------------------------------- reference SQL

SHOP_EVENTS_TWO_KEY_LAYOUT_SQL = f"""SELECT event_time AT TIME ZONE 'UTC' AS event_time,
       {", ".join(c for c in shop_events.EVENT_COLUMNS if c != "event_time")} FROM shop_event"""

_IDENTITY = ", ".join(shop_events.IDENTITY)

SHOP_LATE_FILES_REFRESH_SQL = f"""WITH
silver AS (SELECT {_IDENTITY}, min(source_file) AS source_file FROM shop_event GROUP BY ALL),
gained AS (
  SELECT CAST(substr(source_file, 8, 10) AS DATE) AS delivery_date, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS sale_date,
         count(*) AS n, sum(CAST(price AS DECIMAL(18,2))) AS r
  FROM silver WHERE lower(trim(event_type)) = 'purchase' AND price IS NOT NULL GROUP BY 1, 2)
SELECT delivery_date, sale_date, sum(n) OVER w - n AS sales_before, sum(n) OVER w AS sales_after,
       sum(r) OVER w - r AS revenue_before, sum(r) OVER w AS revenue_after
FROM gained WINDOW w AS (PARTITION BY sale_date ORDER BY delivery_date)"""
