"""Gold tables about customers, products and sales, and the event table that
is stored by day.

Event types are compared trimmed and ignoring case; an event delivered more
than once counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import cents, is_purchase, normalized_event_type, utc_date
from strata.operators.dedup import distinct_with_min
from strata.operators.ordering import with_position
from strata.operators.ranking import top_n
from strata.plans import shop_events, shoppers
from strata.session import unique_name, work_dir

SCORES = 5


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sales_of(silver: DataFrame) -> DataFrame:
    """Purchases with a price."""
    return silver.filter(is_purchase("event_type") & F.col("price").isNotNull())


# ------------------------------------------------------------- customers

def customer_ids(shopper: DataFrame) -> DataFrame:
    """Cross-reference: every customer_id with its master_id, the smallest id
    among sign-ups of the same standardised name and e-mail."""
    clean = shoppers.standardize(shopper).select("customer_id", "full_name", "email")
    masters = (clean.filter("full_name is not null and email is not null")
               .groupBy("full_name", "email").agg(F.min("customer_id").alias("master_id")))
    return clean.join(masters, ["full_name", "email"], "left").select(
        "customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def score(df: DataFrame, measure: Column) -> Column:
    """A score from 1 to ``SCORES`` for each row of ``df`` by a numeric
    ``measure``: 1 + floor(SCORES * s / n), where s of the n rows have a
    strictly smaller measure.

    A row reaches score k + 1 exactly when its measure exceeds the
    ceil(k * n / SCORES)-th smallest.  A parallel sort finds these few cut-off
    values; only they reach the driver."""
    n = df.count()
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    found = with_position(df.select(measure.alias("m")), [F.col("m").asc()], "place")
    cuts = dict(found.filter(F.col("place").isin(places)).select("place", "m").collect())
    return sum((F.when(measure > F.lit(cuts[p]), 1).otherwise(0) for p in places if p), F.lit(1)).cast("int")


def customer_segments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Customers with a purchase, scored by how recently, how often and for
    how much they bought.  Repeated sign-ups are one customer."""
    root = f"{root or work_dir(spark, 'shop_gold')}/{unique_name('segments')}"
    ids = _stored(customer_ids(shoppers.shoppers(spark, data_dir)), f"{root}/customer_ids")
    silver = distinct_with_min(shop_events.events(spark, data_dir), shop_events.IDENTITY, "source_file")
    # Summed per user before the join, so a hot user is one row there.
    per_user = sales_of(silver).groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.sum(cents("price")).alias("spend"))
    accounts = ids.groupBy("master_id").agg(F.count(F.lit(1)).alias("accounts"))
    customers = (per_user.join(ids, F.col("user_id") == F.col("customer_id")).groupBy("master_id").agg(
        F.max("last_purchase").alias("last_purchase"), F.sum("purchases").alias("purchases"),
        F.sum("spend").cast("decimal(38,2)").alias("spend")))
    scored = _stored(accounts.join(customers, "master_id"), f"{root}/customers")
    return _stored(scored.select(
        "*", score(scored, F.unix_micros("last_purchase")).alias("recency_score"),
        score(scored, F.col("purchases")).alias("frequency_score"),
        score(scored, F.col("spend")).alias("spend_score")), f"{root}/customer_segments")


# -------------------------------------------------------------- products

def bought_with_views(events: DataFrame, n: int = 5) -> DataFrame:
    """For each viewed product, the ``n`` other products bought in the most
    sessions that viewed it (ties: smaller id).  Sessions are cut down to
    distinct products before they are paired."""
    kind = normalized_event_type("event_type")
    seen = events.filter(F.col("user_session").isNotNull())
    viewed = seen.filter(kind == "view").select("user_session", "product_id").distinct()
    bought = (seen.filter(kind == "purchase")
              .select("user_session", F.col("product_id").alias("recommended_id")).distinct())
    pairs = (viewed.join(bought, "user_session").filter("product_id <> recommended_id")
             .groupBy("product_id", "recommended_id").agg(F.count(F.lit(1)).alias("sessions")))
    return top_n(pairs, ["product_id"], [F.desc("sessions"), F.asc("recommended_id")], n)


def product_recommendations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The gold table of product recommendations, five a product."""
    root = root or work_dir(spark, "shop_gold")
    return _stored(bought_with_views(shop_events.events(spark, data_dir)),
                   f"{root}/{unique_name('product_recommendations')}")


# ------------------------------------------------------------ daily sales

def sales_per_day(silver: DataFrame) -> DataFrame:
    """Sales, distinct buyers and revenue per UTC day and category."""
    return sales_of(silver).groupBy(utc_date("event_time").alias("sale_date"), "category_code").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("user_id").alias("buyers"),
        F.sum(cents("price")).cast("decimal(38,2)").alias("revenue"))


def refresh_sales(spark: SparkSession, bronze: str, root: str) -> DataFrame:
    """Write silver events from stored bronze and daily sales from stored
    silver, each to a new folder below ``root``; returns the stored sales."""
    run = f"{root}/{unique_name('refresh')}"
    delivered = spark.read.parquet(bronze).select(*shop_events.EVENT_COLUMNS)
    silver = _stored(distinct_with_min(delivered, shop_events.IDENTITY, "source_file"), f"{run}/silver")
    return _stored(sales_per_day(silver), f"{run}/daily_sales")


# ----------------------------------------------------------- table by day

def store_by_day(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write events partitioned by ``event_date``, their UTC day.  The
    rebalance gives small days one file each and splits large ones."""
    (df.withColumn("event_date", utc_date("event_time")).hint("rebalance", "event_date")
     .write.mode(mode).partitionBy("event_date").parquet(path))


def merge_by_day(spark: SparkSession, path: str, source: DataFrame, report: str) -> DataFrame:
    """Add the events of ``source`` that the table at ``path`` lacks, as new
    files of their days; every stored file stays as it is.  Only the days in
    ``source`` are read to compare.  Returns rows before and added per day,
    stored below ``report``.  After a stop midway the merge can run again."""
    stored = spark.read.parquet(path)
    # Calendar days: a list that doesn't grow with the number of events.
    days = [r[0] for r in source.select(utc_date("event_time")).distinct().collect()]
    added = _stored(shop_events.new_events(stored.filter(F.col("event_date").isin(days)), source)
                    .withColumn("event_date", utc_date("event_time")), f"{report}/added")
    before = stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_before"))
    gained = added.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_added"))
    counts = _stored(before.join(gained, "event_date", "full").na.fill(0)
                     .withColumn("touched", F.col("rows_added") > 0), f"{report}/days")
    store_by_day(added.drop("event_date"), path, "append")
    return counts


def shop_events_partition_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """October's deliveries stored by day of the event, then November's
    merged in; per day, the rows before and the rows added."""
    root = f"{root or work_dir(spark, 'shop_by_day')}/{unique_name('merge')}"
    df = shop_events.events(spark, data_dir)
    store_by_day(shop_events.delivered_in(df, *shop_events.FIRST_MONTH), f"{root}/shop_event")
    return merge_by_day(spark, f"{root}/shop_event", shop_events.delivered_in(df, *shop_events.SECOND_MONTH),
                        f"{root}/report")


# ------------------------------------------------------- reference SQL

_SALES = """
sale AS (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
                         user_session
         FROM shop_event WHERE lower(trim(event_type)) = 'purchase' AND price IS NOT NULL)"""


def _score(measure: str) -> str:
    return (f"CAST(1 + floor(5 * (rank() OVER (ORDER BY {measure}) - 1) / count(*) OVER ()) AS INTEGER)")


CUSTOMER_SEGMENTS_SQL = f"""WITH {_SALES},
clean AS ({shoppers.SHOPPER_STANDARDIZE_SQL}),
ids AS (SELECT customer_id, CASE WHEN full_name IS NULL OR email IS NULL THEN customer_id
                            ELSE min(customer_id) OVER (PARTITION BY full_name, email) END AS master_id FROM clean),
bought AS (SELECT master_id, max(event_time) AT TIME ZONE 'UTC' AS last_purchase, count(*) AS purchases,
                  sum(CAST(price AS DECIMAL(18,2))) AS spend
           FROM sale JOIN ids ON user_id = customer_id GROUP BY 1)
SELECT master_id, (SELECT count(*) FROM ids i WHERE i.master_id = b.master_id) AS accounts, last_purchase, purchases,
       spend, {_score('last_purchase')} AS recency_score, {_score('purchases')} AS frequency_score,
       {_score('spend')} AS spend_score
FROM bought b"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH pairs AS (
  SELECT v.product_id, b.product_id AS recommended_id, count(DISTINCT v.user_session) AS sessions
  FROM shop_event v JOIN shop_event b USING (user_session)
  WHERE lower(trim(v.event_type)) = 'view' AND lower(trim(b.event_type)) = 'purchase' AND v.product_id <> b.product_id
  GROUP BY 1, 2)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, recommended_id) AS position
               FROM pairs) WHERE position <= 5"""

DAILY_SALES_SQL = f"""WITH {_SALES}
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS sale_date, category_code, count(*) AS sales,
       count(DISTINCT user_id) AS buyers, sum(CAST(price AS DECIMAL(18,2))) AS revenue
FROM sale GROUP BY 1, 2"""

_IDENTITY = ", ".join(shop_events.IDENTITY)

SHOP_EVENTS_PARTITION_MERGE_SQL = f"""WITH
old AS (SELECT {_IDENTITY} FROM shop_event WHERE source_file LIKE 'events/2026-10-%'),
new AS (SELECT {_IDENTITY} FROM shop_event WHERE source_file LIKE 'events/2026-11-%' EXCEPT SELECT * FROM old),
days AS (SELECT event_time, 1 AS b, 0 AS a FROM old UNION ALL SELECT event_time, 0, 1 FROM new)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, sum(b) AS rows_before, sum(a) AS rows_added,
       sum(a) > 0 AS touched
FROM days GROUP BY 1"""
