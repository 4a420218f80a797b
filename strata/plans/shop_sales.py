"""Sales joined with what is known about product and buyer, and how many
customers come back.

A sale is a purchase with a price; one delivered more than once counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import trim_to_null, utc_date
from strata.operators.dedup import distinct_with_min
from strata.plans import shop_events, shoppers
from strata.plans.shop_marts import customer_ids, sales_of
from strata.session import unique_name, work_dir
from strata.sources.tables import read_table


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_of(text: str) -> Column:
    """A number written with or without commas between thousands, as a double;
    NULL for any other text."""
    clean = trim_to_null(text)
    return F.when(clean.rlike(r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"),
                  F.regexp_replace(clean, ",", "").cast("double"))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, the first in column order with NULLs first, so that
    a join on it keeps the number of rows."""
    rest = [c for c in df.columns if c != key]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("first")).select(key, "first.*")


def enrich(sales: DataFrame, listing: DataFrame, buyers: DataFrame, areas: DataFrame) -> DataFrame:
    """Each row of ``sales`` with its product from ``listing``, and its buyer's
    master customer, state and sales area.  The three others hold one row per
    ``product_id``, ``customer_id`` and ``state_code``.  Give ``listing`` and
    ``buyers`` as stored tables: the joins can then split a product or buyer
    with very many sales."""
    listed = listing.select("product_id", "product", number_of("price").alias("list_price"),
                            F.col("brand").alias("listed_brand"), F.col("category_code").alias("listed_code"))
    # Areas meet the buyers, which are fewer than the sales.
    placed = buyers.join(areas.select(F.col("state_code").alias("state"), "area"), "state", "left")
    return (sales.join(listed, "product_id", "left").join(placed.withColumnRenamed("customer_id", "user_id"), "user_id", "left")
            .select("event_time", "user_session", "user_id", "product_id", "price", "product", "list_price",
                    F.coalesce("brand", "listed_brand").alias("brand"),
                    F.coalesce("category_code", "listed_code").alias("category_code"), "master_id", "state", "area"))


def shop_sales_enriched(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The silver sales table, one row per sale."""
    root = f"{root or work_dir(spark, 'shop_sales')}/{unique_name('enriched')}"
    listing = _stored(one_per_key(read_table(spark, data_dir, "product_listing")
                                  .select("product_id", "product", "price", "brand", "category_code"), "product_id"),
                      f"{root}/listing")
    shopper = shoppers.shoppers(spark, data_dir)
    states = shoppers.standardize(shopper).select("customer_id", "state")
    buyers = _stored(one_per_key(customer_ids(shopper), "customer_id")
                     .join(one_per_key(states, "customer_id"), "customer_id"), f"{root}/buyers")
    areas = one_per_key(read_table(spark, data_dir, "state_area").select("state_code", "area"), "state_code")
    sales = sales_of(distinct_with_min(shop_events.events(spark, data_dir), shop_events.IDENTITY, "source_file"))
    return _stored(enrich(sales, listing, buyers, areas), f"{root}/sales")


def retention(bought: DataFrame) -> DataFrame:
    """From rows of ``customer`` and ``day``: per week of a first purchase and
    later week, how many of those customers bought again.  Weeks begin on
    Monday.  A customer holds no more than one entry per week."""
    weeks = (bought.select("customer", F.trunc("day", "week").alias("week")).groupBy("customer")
             .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    counts = (weeks.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # All of a cohort buy in its first week; a cohort has one row per week.
    size = F.max(F.when(F.col("week_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_cohort_retention(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The gold table of weekly cohorts.  Repeated sign-ups are one customer,
    and purchases of unknown users are left out."""
    root = f"{root or work_dir(spark, 'shop_gold')}/{unique_name('retention')}"
    # Repeats change nothing here, so each user and day is kept once at first.
    days = sales_of(shop_events.events(spark, data_dir)).select("user_id", utc_date("event_time").alias("day")).distinct()
    ids = customer_ids(shoppers.shoppers(spark, data_dir))
    bought = days.join(ids, F.col("user_id") == F.col("customer_id")).select(F.col("master_id").alias("customer"), "day")
    return _stored(retention(bought), root)


# ------------------------------------------------------- reference SQL

_SALES = """
sale AS (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
                         user_session
         FROM shop_event WHERE lower(trim(event_type)) = 'purchase' AND price IS NOT NULL)"""

_IDS = f"""
clean AS ({shoppers.SHOPPER_STANDARDIZE_SQL}),
ids AS (SELECT customer_id, state, CASE WHEN full_name IS NULL OR email IS NULL THEN customer_id
                                   ELSE min(customer_id) OVER (PARTITION BY full_name, email) END AS master_id FROM clean)"""

SHOP_SALES_ENRICHED_SQL = f"""WITH {_SALES}, {_IDS},
listing AS (SELECT *, replace(trim(price), ',', '') AS plain FROM product_listing
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product NULLS FIRST, price NULLS FIRST,
                                       brand NULLS FIRST, category_code NULLS FIRST) = 1),
buyer AS (SELECT customer_id, min(master_id) AS master_id,
                 CASE WHEN count(*) = count(state) THEN min(state) END AS state FROM ids GROUP BY 1)
SELECT s.event_time AT TIME ZONE 'UTC' AS event_time, user_session, user_id, s.product_id, s.price, product,
       CASE WHEN regexp_full_match(trim(l.price), '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)([.][0-9]+)?')
            THEN TRY_CAST(plain AS DOUBLE) END AS list_price,
       coalesce(s.brand, l.brand) AS brand, coalesce(s.category_code, l.category_code) AS category_code, master_id, state,
       (SELECT min(area) FROM state_area WHERE state_code = b.state) AS area
FROM sale s LEFT JOIN listing l ON l.product_id = s.product_id LEFT JOIN buyer b ON b.customer_id = s.user_id"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_SALES}, {_IDS},
bought AS (SELECT DISTINCT master_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week
           FROM sale JOIN ids ON user_id = customer_id),
cohort AS (SELECT master_id, min(week) AS cohort_week FROM bought GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM bought JOIN cohort USING (master_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""
