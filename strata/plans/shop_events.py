"""Shop click-stream jobs: exploration, rankings, window functions, joins
with products and shoppers, and the bronze/silver handling of delivered
event files.

Input ``shop_event`` holds one row per delivered event line: ``event_time``
(UTC instant), a dirty ``event_type``, ``product_id``, ``category_id``,
``category_code`` (dotted path), ``brand``, ``price``, ``user_id``,
``user_session`` and ``source_file`` (``events/YYYY-MM-DD/HH00-nodeNNN.csv``,
the delivery date and hour).  Months are UTC calendar months.

Scale notes: every aggregation is combined map-side before its shuffle;
per-user rankings rank distinct (user, price) pairs and join back, so a hot
user is spread over its prices; sizes of broadcast sides are bounded by the
job (a fixed reference table, a capped slice, one row per partition) or
left to adaptive execution, which broadcasts only what it measured small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import udfs
from strata.functions.columns import (cents, delivery_date, delivery_slot, first_segment,
                                      is_purchase, normalized_event_type, price_label,
                                      strict_number, utc_date, utc_month_start, with_tax)
from strata.operators import ranking, sequences
from strata.operators.dedup import distinct_with_min
from strata.operators.joins import suffixed_join
from strata.operators.layout import repartition_by_key
from strata.operators.ordering import with_position
from strata.session import checkpoint_root, unique_name, work_dir
from strata.sources.tables import read_table

EVENT_COLUMNS = ["event_time", "event_type", "product_id", "category_id", "category_code",
                 "brand", "price", "user_id", "user_session", "source_file"]
# What makes an event: every column except the file that delivered it.
IDENTITY = [c for c in EVENT_COLUMNS if c != "source_file"]

# The two months compared by the month-over-month jobs.
FIRST_MONTH = (2026, 10)
SECOND_MONTH = (2026, 11)

# Rows kept from each month before the many-to-many join.
MONTH_JOIN_CAP = 30000


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_event")


def purchases(df: DataFrame) -> DataFrame:
    return df.filter(is_purchase("event_type"))


def _month_bounds(year: int, month: int):
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def in_month(year: int, month: int, ts: str = "event_time") -> Column:
    """Instant range test; a plain range on the column reaches the Parquet
    scan as pushed filters."""
    start, end = _month_bounds(year, month)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def _asc_nulls_first(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


# -------------------------------------------------------- exploration

def shop_events_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column count of the event table."""
    df = events(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def events_preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a look at the data."""
    return events(spark, data_dir).limit(n)


def event_type_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select("event_type").distinct()


def event_type_counts(spark: SparkSession, data_dir: str, via_sql: bool = False) -> DataFrame:
    """Rows per raw event type.  ``via_sql`` names the table as a temporary
    view and asks the same question in SQL; the plans are the same."""
    df = events(spark, data_dir)
    if via_sql:
        view = unique_name("shop_event")
        df.createOrReplaceTempView(view)
        return spark.sql(f"SELECT event_type, count(*) AS event_count FROM {view} GROUP BY event_type")
    return df.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def category_top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category code with the text before its first dot."""
    codes = events(spark, data_dir).select("category_code").distinct()
    return codes.withColumn("category_top", first_segment("category_code"))


def category_code_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest category code, NULL included, and its row count."""
    counts = events(spark, data_dir).groupBy("category_code").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.col("category_code").asc_nulls_first()).limit(1)


def top_products_per_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent products of each month."""
    counts = (events(spark, data_dir)
              .groupBy(utc_month_start("event_time").alias("event_month"), "product_id")
              .agg(F.count(F.lit(1)).alias("event_count")))
    top = ranking.top_n(counts, ["event_month"], [F.desc("event_count"), F.asc("product_id")], n)
    return top.select("event_month", "position", "product_id", "event_count")


# ------------------------------------------------------------- joins

def earliest_rows(df: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` rows in full column order.

    Counts per instant show when the cap is reached, and only rows up to then
    are sorted: however many tasks read the table, few rows leave them."""
    counts = df.groupBy("event_time").count().orderBy("event_time").limit(cap)
    before = F.sum("count").over(Window.orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1))
    last = (counts.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < cap)
            .agg(F.unix_micros(F.max("event_time"))).first()[0])
    within = df if last is None else df.filter(F.col("event_time") <= F.timestamp_micros(F.lit(last)))
    return within.orderBy(*_asc_nulls_first(EVENT_COLUMNS)).limit(cap)


def month_product_join(spark: SparkSession, data_dir: str, cap: int = MONTH_JOIN_CAP) -> DataFrame:
    """The first ``cap`` rows (in full column order) of each month joined on
    product_id: a many-to-many join whose size is the sum over products of
    the two sides' counts multiplied.

    Both sides are bounded by the cap, so the second month is broadcast; the
    first is spread round-robin so the pairs are produced by many tasks.
    """
    df = events(spark, data_dir)
    first = earliest_rows(df.filter(in_month(*FIRST_MONTH)), cap)
    second = earliest_rows(df.filter(in_month(*SECOND_MONTH)), cap)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return suffixed_join(first.repartition(parts), F.broadcast(second), ["product_id"], "inner",
                         "_oct", "_nov")


def month_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product present in both months: its row count in each and the
    pairs an inner join of the months makes.  One aggregation, no join."""
    df = events(spark, data_dir)
    first, second = in_month(*FIRST_MONTH), in_month(*SECOND_MONTH)
    counts = (df.filter(first | second).groupBy("product_id")
              .agg(F.count(F.when(first, 1)).alias("oct_rows"),
                   F.count(F.when(second, 1)).alias("nov_rows")))
    return (counts.filter((F.col("oct_rows") > 0) & (F.col("nov_rows") > 0))
            .withColumn("pairs", F.col("oct_rows") * F.col("nov_rows")))


def event_listing_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its product's listed name and price text, NULL for
    products missing from the list."""
    listing = read_table(spark, data_dir, "product_listing").select(
        "product_id", "product", F.col("price").alias("list_price"))
    ev = events(spark, data_dir).select("event_time", "user_id", "product_id", "event_type", "price")
    return (ev.join(listing, "product_id", "left")
            .select("event_time", "user_id", "product_id", "event_type", "price", "product", "list_price"))


def shopper_purchases_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with each purchase, and one all-NULL purchase row for a
    shopper who bought nothing.

    Written as an inner join plus the shoppers absent from the buyers: the
    inner join lets adaptive execution split a hot buyer, and the buyers
    list is deduplicated map-side before the anti join.
    """
    shopper = read_table(spark, data_dir, "shopper").select("customer_id", "state")
    bought = (purchases(events(spark, data_dir))
              .select(F.col("user_id").alias("customer_id"), "event_time", "product_id", "price"))
    paired = shopper.join(bought, "customer_id", "inner")
    idle = (shopper.join(bought.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", "state",
                    F.lit(None).cast("timestamp").alias("event_time"),
                    F.lit(None).cast("bigint").alias("product_id"),
                    F.lit(None).cast("double").alias("price")))
    return paired.select("customer_id", "state", "event_time", "product_id", "price").unionByName(idle)


def user_months_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user row counts of the two months side by side; a month without
    rows is NULL, a user without rows in either is left out."""
    def rows_in(month):
        return F.nullif(F.count(F.when(in_month(*month), 1)), F.lit(0).cast("bigint"))
    df = events(spark, data_dir).filter(in_month(*FIRST_MONTH) | in_month(*SECOND_MONTH))
    return df.groupBy("user_id").agg(rows_in(FIRST_MONTH).alias("oct_events"),
                                     rows_in(SECOND_MONTH).alias("nov_events"))


# -------------------------------------------------- scalar expressions

def event_price_label(spark: SparkSession, data_dir: str, method: str = "builtin") -> DataFrame:
    """Premium above 1250, Standard otherwise, NULL for no price.

    ``method`` picks the built-in expression (default), a Python UDF or a
    pandas UDF; all give the same column.
    """
    fn = {"builtin": price_label, "udf": udfs.price_label_udf,
          "pandas": udfs.price_label_pandas}[method]
    return events(spark, data_dir).select(
        "event_time", "user_id", "product_id", "category_code", "price",
        fn(F.col("price")).alias("price_label"))


def event_price_with_tax(spark: SparkSession, data_dir: str, method: str = "builtin") -> DataFrame:
    """Price times 1.15 as ``total_price``."""
    fn = {"builtin": with_tax, "pandas": udfs.with_tax_pandas}[method]
    return events(spark, data_dir).select(
        "event_time", "user_id", "product_id", "category_code", "price",
        fn(F.col("price")).alias("total_price"))


def listing_price_filter(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    """Listings whose price text reads as a number above or below the
    threshold; unreadable prices and exact matches are left out."""
    listing = read_table(spark, data_dir, "product_listing")
    value = strict_number("price")
    side = (F.when(value > threshold, F.lit("above")).when(value < threshold, F.lit("below")))
    return (listing.select("product_id", "product", "price", value.alias("price_value"),
                           side.alias("side"))
            .filter(F.col("side").isNotNull()))


def purchase_return_deadline(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The UTC date of each purchase plus ``days``."""
    return purchases(events(spark, data_dir)).select(
        "user_id", "product_id", "event_time",
        F.date_add(utc_date("event_time"), days).alias("return_by"))


# ------------------------------------------------------------ rankings

def user_top2_purchases(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each user's ``n`` dearest priced purchases."""
    priced = purchases(events(spark, data_dir)).filter(F.col("price").isNotNull())
    order = [F.desc("price"), F.asc("event_time"), F.asc("product_id"),
             F.col("user_session").asc_nulls_last()]
    top = ranking.top_n(priced, ["user_id"], order, n)
    return top.select("user_id", "position", "product_id", "price", "event_time")


def user_spend_rank(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Users by total purchase spend (cents, exact), ranks 1..n with ties."""
    totals = (purchases(events(spark, data_dir)).groupBy("user_id")
              .agg(F.sum(cents("price")).alias("total_spend"))
              .filter(F.col("total_spend").isNotNull()))
    return ranking.top_ranks(totals, [F.desc("total_spend")], n, name="spend_rank")


def brand_revenue_rank_in_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` brands by purchase revenue within each top-level category."""
    rows = purchases(events(spark, data_dir)).filter(
        F.col("price").isNotNull() & F.col("category_code").isNotNull() & F.col("brand").isNotNull())
    revenue = (rows.groupBy(first_segment("category_code").alias("category_top"), "brand")
               .agg(F.sum(cents("price")).alias("revenue")))
    return ranking.top_ranks(revenue, [F.desc("revenue")], n, name="brand_rank",
                             group=["category_top"])


def events_by_price_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events by falling price (NULL last), then the other columns, with
    positions 1..n, returned in that order."""
    order = [F.col("price").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in EVENT_COLUMNS if c != "price"]]
    return with_position(events(spark, data_dir), order)


_RANK_TIE_BREAK = [c for c in EVENT_COLUMNS if c not in ("user_id", "price")]


def user_price_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events numbered from the most expensive down."""
    # The tie-break starts with event_time, so its day can cut the rows of one
    # hot user and price.
    day = F.floor(F.unix_seconds("event_time") / 86400)
    return ranking.with_row_number(events(spark, data_dir), ["user_id"], "price",
                                   _asc_nulls_first(_RANK_TIE_BREAK), chunk=day)


def user_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.with_rank(events(spark, data_dir), ["user_id"], "price", name="price_rank")


def user_price_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.with_rank(events(spark, data_dir), ["user_id"], "price",
                             name="price_dense_rank", dense=True)


def user_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_histogram(events(spark, data_dir), ["user_id"], "price", name="price_rank")


def user_price_rank_top2(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return ranking.with_rank(events(spark, data_dir), ["user_id"], "price",
                             name="price_rank", max_rank=n)


# ------------------------------------------------------ window functions

def _order_after(exclude: str) -> list[str]:
    # event_time, then the remaining columns in table order (ascending,
    # NULLs first): only exact repeated rows tie.
    return ["event_time", *[c for c in EVENT_COLUMNS if c not in ("event_time", exclude)]]


def _neighbour(spark, data_dir, following: bool, prefix: str) -> DataFrame:
    df = events(spark, data_dir).filter(F.col("user_session").isNotNull())
    out = sequences.with_neighbour(df, ["user_session"], _order_after("user_session"),
                                   sequences.minute("event_time"),
                                   ["event_time", "event_type", "product_id"], prefix, following)
    return out.select("user_session", "event_time", "event_type", "product_id", "user_id",
                      f"{prefix}_event_time", f"{prefix}_event_type", f"{prefix}_product_id")


def session_prev_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the one before it in its session."""
    return _neighbour(spark, data_dir, False, "prev")


def session_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the one after it in its session."""
    return _neighbour(spark, data_dir, True, "next")


def user_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact total and running maximum of each user's purchases."""
    out = sequences.with_running(purchases(events(spark, data_dir)), ["user_id"],
                                 _order_after("user_id"), sequences.minute("event_time"),
                                 sums={"running_spend": cents("price")},
                                 maxima={"running_max": F.col("price")})
    return out.select("user_id", "event_time", "product_id", "price",
                      F.col("running_spend").cast("decimal(38,2)").alias("running_spend"),
                      "running_max")


def user_moving_avg_price(spark: SparkSession, data_dir: str, preceding: int = 3) -> DataFrame:
    """Average price of each event and the ``preceding`` events before it
    of the same user; NULL prices are skipped."""
    out = sequences.with_moving_average(events(spark, data_dir), ["user_id"],
                                        _order_after("user_id"), sequences.minute("event_time"),
                                        "price", "moving_avg_price", preceding)
    return out.select("user_id", "event_time", "product_id", "price", "moving_avg_price")


# -------------------------------------------------- conversion and gold

def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, views, cart adds and purchases of distinct events, and
    purchases per view."""
    distinct_events = events(spark, data_dir).select(*IDENTITY).distinct()
    kind = normalized_event_type("event_type")
    counts = distinct_events.groupBy("product_id").agg(
        F.count(F.when(kind == "view", 1)).alias("views"),
        F.count(F.when(kind == "cart", 1)).alias("carts"),
        F.count(F.when(kind == "purchase", 1)).alias("purchases"))
    return (counts.filter(F.col("views") + F.col("carts") + F.col("purchases") > 0)
            .withColumn("conversion_rate",
                        F.when(F.col("views") > 0, F.col("purchases") / F.col("views"))
                        .cast("double")))


def shop_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event_time: sessions that viewed, added to cart and
    purchased (event type trimmed, case ignored; rows without a session are
    left out), and purchasing sessions per viewing session."""
    df = events(spark, data_dir).filter(F.col("user_session").isNotNull())
    kind = normalized_event_type("event_type")
    kinds = ("view", "cart", "purchase")
    # One row per day and session first, so each session counts once.
    sessions = df.groupBy(utc_date("event_time").alias("event_date"), "user_session").agg(
        *[F.max(F.when(kind == k, 1)).alias(k) for k in kinds])
    per_day = sessions.groupBy("event_date").agg(*[F.count(k).alias(f"{k}_sessions") for k in kinds])
    return per_day.withColumn(
        "purchase_rate",
        F.when(F.col("view_sessions") > 0, F.col("purchase_sessions") / F.col("view_sessions")))


def shop_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: its user (the smallest, should a session name several),
    first and last event time, rows, distinct products, and whether it holds
    a purchase.  One aggregation, combined map-side."""
    df = events(spark, data_dir).filter(F.col("user_session").isNotNull())
    return df.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.max(is_purchase("event_type")).alias("purchased"))


def revenue_by_area(events_df: DataFrame, shopper: DataFrame, state_area: DataFrame) -> DataFrame:
    """Purchase revenue and count per sales area and UTC month.

    Purchases are summed per (user, month) before meeting the shopper table,
    so a hot shopper is a few rows by the time of the join; the state table
    is a reference list, which Spark broadcasts while it is small.
    """
    per_user = (purchases(events_df).filter(F.col("price").isNotNull())
                .groupBy("user_id", utc_month_start("event_time").alias("revenue_month"))
                .agg(F.sum(cents("price")).alias("revenue"),
                     F.count(F.lit(1)).alias("purchases")))
    located = shopper.select(F.col("customer_id").alias("user_id"),
                             F.upper(F.trim("state")).alias("state_code"))
    areas = state_area.select("state_code", "area")
    return (per_user.join(located, "user_id").join(areas, "state_code")
            .groupBy("area", "revenue_month")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                 F.sum("purchases").alias("purchases")))


def monthly_revenue_by_area(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold table of purchase revenue per sales area and month, stored and
    read back."""
    root = root or work_dir(spark, "shop_gold")
    gold = revenue_by_area(events(spark, data_dir), read_table(spark, data_dir, "shopper"),
                           read_table(spark, data_dir, "state_area"))
    gold.write.mode("overwrite").parquet(f"{root}/monthly_revenue_by_area")
    return spark.read.parquet(f"{root}/monthly_revenue_by_area")


# ------------------------------------------- delivered files: bronze/silver

def delivered_in(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of files delivered in a month.  The prefix test reaches the
    Parquet scan as a pushed filter; the date check rejects bad names."""
    prefix = f"events/{year:04d}-{month:02d}-"
    start, end = dt.date(year, month, 1), _month_bounds(year, month)[1].date()
    day = delivery_date("source_file")
    return df.filter(F.col("source_file").startswith(prefix) & (day >= F.lit(start)) & (day < F.lit(end)))


def shop_events_bronze_load(spark: SparkSession, data_dir: str, root: str | None = None,
                            month: str = "2026-11") -> DataFrame:
    """Bronze event table of one delivery month, all rows unchanged; a rerun
    replaces it."""
    root = root or work_dir(spark, "shop_bronze")
    year, mon = (int(x) for x in month.split("-"))
    path = f"{root}/shop_event_bronze/{month}"
    delivered_in(events(spark, data_dir), year, mon).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def new_events(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row per event of ``source`` that ``target`` does not hold (NULLs
    matching NULLs), with the smallest source file of that event."""
    fresh = distinct_with_min(source, IDENTITY, "source_file").alias("s")
    held = target.select(*IDENTITY).distinct().alias("t")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in IDENTITY]
    return fresh.join(held, cond, "left_anti").select(*EVENT_COLUMNS)


def shop_events_incremental_merge(spark: SparkSession, data_dir: str,
                                  root: str | None = None) -> DataFrame:
    """October deliveries plus the November events they do not hold yet;
    merging the same batch again adds nothing."""
    root = root or work_dir(spark, "shop_merge")
    df = events(spark, data_dir)
    target = delivered_in(df, *FIRST_MONTH)
    merged = target.unionByName(new_events(target, delivered_in(df, *SECOND_MONTH)))
    merged.write.mode("overwrite").parquet(f"{root}/shop_event_merged")
    return spark.read.parquet(f"{root}/shop_event_merged")


def shop_events_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver events: one row per event, from its first delivered file."""
    root = root or work_dir(spark, "shop_silver")
    silver = distinct_with_min(events(spark, data_dir), IDENTITY, "source_file")
    silver.write.mode("overwrite").parquet(f"{root}/shop_event_silver")
    return spark.read.parquet(f"{root}/shop_event_silver")


def late_event_report(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per delivered file: rows, rows older than ``late_seconds`` at the
    file's delivery hour, and the largest such delay; NULL when the file
    name carries no delivery hour."""
    df = events(spark, data_dir)
    slot = delivery_slot("source_file")
    delay = F.unix_seconds(slot) - F.unix_seconds(F.col("event_time"))
    late = delay > late_seconds
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(slot.isNotNull(), F.when(late, 1).otherwise(0))).cast("bigint").alias("late_rows"),
        F.max(F.when(late, delay)).cast("bigint").alias("max_late_seconds"))


def events_repartition_by_user(spark: SparkSession, data_dir: str, root: str | None = None,
                               num_partitions: int | None = None) -> DataFrame:
    """The event table with each user's rows in a single partition; it is
    also stored that way, one file per partition.  The checkpoint serves both,
    so the table is shuffled once."""
    root = root or work_dir(spark, "shop_layout")
    checkpoint_root(spark)
    laid_out = repartition_by_key(events(spark, data_dir), "user_id", num_partitions).checkpoint()
    laid_out.write.mode("overwrite").parquet(f"{root}/shop_event_by_user")
    return laid_out


# ------------------------------------------------------- reference SQL
# Plain SQL statements (DuckDB dialect, tables registered as views under
# their own names) that state what the jobs above return; the test suite
# compares each job with its statement.  Instants are given as UTC wall
# clock time.

_PURCHASE = "lower(trim(event_type)) = 'purchase'"
_UTC = "(event_time AT TIME ZONE 'UTC')"
_EVENT_COLS_UTC = ("(event_time AT TIME ZONE 'UTC') AS event_time, event_type, product_id, "
                   "category_id, category_code, brand, price, user_id, user_session, source_file")
_TIE = ("event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST, "
        "category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, "
        "user_session NULLS FIRST, source_file NULLS FIRST")

SHOP_EVENTS_SHAPE_SQL = """
SELECT count(*) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'shop_event') AS column_count
FROM shop_event
"""

EVENT_TYPE_DISTINCT_SQL = "SELECT DISTINCT event_type FROM shop_event"

EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS event_count FROM shop_event GROUP BY event_type"

CATEGORY_TOP_SEGMENT_SQL = """
SELECT category_code, split_part(category_code, '.', 1) AS category_top
FROM (SELECT DISTINCT category_code FROM shop_event)
"""

CATEGORY_CODE_MODE_SQL = """
SELECT category_code, count(*) AS row_count FROM shop_event
GROUP BY category_code ORDER BY row_count DESC, category_code ASC NULLS FIRST LIMIT 1
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
SELECT event_month, CAST(position AS INTEGER) AS position, product_id, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY event_month ORDER BY event_count DESC, product_id) AS position
  FROM (SELECT CAST(date_trunc('month', {_UTC}) AS DATE) AS event_month, product_id,
               count(*) AS event_count
        FROM shop_event GROUP BY 1, 2))
WHERE position <= 10
"""

_OCT = "event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-11-01 00:00:00+00'"
_NOV = "event_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'"

MONTH_JOIN_FANOUT_SQL = f"""
SELECT o.product_id, o.n AS oct_rows, v.n AS nov_rows, o.n * v.n AS pairs
FROM (SELECT product_id, count(*) AS n FROM shop_event WHERE {_OCT} GROUP BY 1) o
JOIN (SELECT product_id, count(*) AS n FROM shop_event WHERE {_NOV} GROUP BY 1) v
  ON o.product_id = v.product_id
"""

_ALL_ASC_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in EVENT_COLUMNS)
_SIDE = "event_time, event_type, category_id, category_code, brand, price, user_id, user_session, source_file"

MONTH_PRODUCT_JOIN_SQL = f"""
WITH o AS (SELECT * FROM shop_event WHERE {_OCT} ORDER BY {_ALL_ASC_NULLS_FIRST} LIMIT 30000),
     v AS (SELECT * FROM shop_event WHERE {_NOV} ORDER BY {_ALL_ASC_NULLS_FIRST} LIMIT 30000)
SELECT o.product_id,
       {", ".join(("(o.event_time AT TIME ZONE 'UTC')" if c == "event_time" else f"o.{c}") + f" AS {c}_oct" for c in _SIDE.split(", "))},
       {", ".join(("(v.event_time AT TIME ZONE 'UTC')" if c == "event_time" else f"v.{c}") + f" AS {c}_nov" for c in _SIDE.split(", "))}
FROM o JOIN v ON o.product_id = v.product_id
"""

EVENT_LISTING_LEFT_JOIN_SQL = f"""
SELECT (e.event_time AT TIME ZONE 'UTC') AS event_time, e.user_id, e.product_id, e.event_type,
       e.price, l.product, l.price AS list_price
FROM shop_event e LEFT JOIN product_listing l ON e.product_id = l.product_id
"""

SHOPPER_PURCHASES_RIGHT_JOIN_SQL = f"""
SELECT s.customer_id, s.state, (p.event_time AT TIME ZONE 'UTC') AS event_time, p.product_id, p.price
FROM (SELECT * FROM shop_event WHERE {_PURCHASE}) p
RIGHT JOIN shopper s ON p.user_id = s.customer_id
"""

USER_MONTHS_FULL_JOIN_SQL = f"""
SELECT coalesce(o.user_id, v.user_id) AS user_id, o.n AS oct_events, v.n AS nov_events
FROM (SELECT user_id, count(*) AS n FROM shop_event WHERE {_OCT} GROUP BY 1) o
FULL JOIN (SELECT user_id, count(*) AS n FROM shop_event WHERE {_NOV} GROUP BY 1) v
  ON o.user_id = v.user_id
"""

EVENT_PRICE_LABEL_SQL = f"""
SELECT {_UTC} AS event_time, user_id, product_id, category_code, price,
       CASE WHEN price > 1250 THEN 'Premium' WHEN price IS NOT NULL THEN 'Standard' END AS price_label
FROM shop_event
"""

EVENT_PRICE_WITH_TAX_SQL = f"""
SELECT {_UTC} AS event_time, user_id, product_id, category_code, price,
       price * CAST(1.15 AS DOUBLE) AS total_price
FROM shop_event
"""

LISTING_PRICE_FILTER_SQL = r"""
SELECT product_id, product, price, price_value,
       CASE WHEN price_value > 50000 THEN 'above' ELSE 'below' END AS side
FROM (SELECT *, CASE WHEN regexp_full_match(trim(price), '-?[0-9]+(\.[0-9]+)?')
                     THEN CAST(trim(price) AS DOUBLE) END AS price_value
      FROM product_listing)
WHERE price_value <> 50000
"""

PURCHASE_RETURN_DEADLINE_SQL = f"""
SELECT user_id, product_id, {_UTC} AS event_time, CAST({_UTC} AS DATE) + 30 AS return_by
FROM shop_event WHERE {_PURCHASE}
"""

USER_TOP2_PURCHASES_SQL = f"""
SELECT user_id, CAST(position AS INTEGER) AS position, product_id, price, event_time FROM (
  SELECT user_id, product_id, price, {_UTC} AS event_time,
         row_number() OVER (PARTITION BY user_id ORDER BY price DESC, event_time ASC, product_id ASC,
                            user_session ASC NULLS LAST) AS position
  FROM shop_event WHERE {_PURCHASE} AND price IS NOT NULL)
WHERE position <= 2
"""

USER_SPEND_RANK_SQL = f"""
SELECT user_id, total_spend, CAST(spend_rank AS INTEGER) AS spend_rank FROM (
  SELECT user_id, total_spend, rank() OVER (ORDER BY total_spend DESC) AS spend_rank
  FROM (SELECT user_id, sum(CAST(price AS DECIMAL(38,2))) AS total_spend
        FROM shop_event WHERE {_PURCHASE} AND price IS NOT NULL GROUP BY user_id))
WHERE spend_rank <= 10
"""

BRAND_REVENUE_RANK_IN_CATEGORY_SQL = f"""
SELECT category_top, brand, revenue, CAST(brand_rank AS INTEGER) AS brand_rank FROM (
  SELECT *, rank() OVER (PARTITION BY category_top ORDER BY revenue DESC) AS brand_rank
  FROM (SELECT split_part(category_code, '.', 1) AS category_top, brand,
               CAST(sum(CAST(price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
        FROM shop_event
        WHERE {_PURCHASE} AND price IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
        GROUP BY 1, 2))
WHERE brand_rank <= 3
"""

EVENTS_BY_PRICE_DESC_SQL = f"""
SELECT {_EVENT_COLS_UTC},
       row_number() OVER (ORDER BY price DESC NULLS LAST, event_time, event_type NULLS LAST,
                          product_id, category_id, category_code NULLS LAST, brand NULLS LAST,
                          user_id, user_session NULLS LAST, source_file) AS position
FROM shop_event
"""

USER_PRICE_ROW_NUMBER_SQL = f"""
SELECT {_EVENT_COLS_UTC},
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY price DESC NULLS LAST, {_TIE}) AS INTEGER)
         AS row_number
FROM shop_event
"""

USER_PRICE_RANK_SQL = f"""
SELECT {_EVENT_COLS_UTC},
       CAST(rank() OVER (PARTITION BY user_id ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank
FROM shop_event
"""

USER_PRICE_DENSE_RANK_SQL = f"""
SELECT {_EVENT_COLS_UTC},
       CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY price DESC NULLS LAST) AS INTEGER)
         AS price_dense_rank
FROM shop_event
"""

USER_RANK_HISTOGRAM_SQL = """
SELECT CAST(price_rank AS INTEGER) AS price_rank, count(*) AS row_count
FROM (SELECT rank() OVER (PARTITION BY user_id ORDER BY price DESC NULLS LAST) AS price_rank
      FROM shop_event)
GROUP BY 1
"""

USER_PRICE_RANK_TOP2_SQL = f"""
SELECT * FROM ({USER_PRICE_RANK_SQL}) WHERE price_rank <= 2
"""

SESSION_PREV_EVENT_SQL = f"""
SELECT user_session, {_UTC} AS event_time, event_type, product_id, user_id,
       lag(event_time AT TIME ZONE 'UTC') OVER w AS prev_event_time,
       lag(event_type) OVER w AS prev_event_type,
       lag(product_id) OVER w AS prev_product_id
FROM shop_event WHERE user_session IS NOT NULL
WINDOW w AS (PARTITION BY user_session ORDER BY event_time NULLS FIRST, event_type NULLS FIRST,
             product_id NULLS FIRST, category_id NULLS FIRST, category_code NULLS FIRST,
             brand NULLS FIRST, price NULLS FIRST, user_id NULLS FIRST, source_file NULLS FIRST)
"""

SESSION_NEXT_EVENT_SQL = (SESSION_PREV_EVENT_SQL.replace("lag(", "lead(")
                          .replace("prev_", "next_"))

_USER_ORDER = ("event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST, "
               "category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, "
               "price NULLS FIRST, user_session NULLS FIRST, source_file NULLS FIRST")

USER_RUNNING_SPEND_SQL = f"""
SELECT user_id, {_UTC} AS event_time, product_id, price,
       CAST(sum(CAST(price AS DECIMAL(38,2))) OVER w AS DECIMAL(38,2)) AS running_spend,
       max(price) OVER w AS running_max
FROM shop_event WHERE {_PURCHASE}
WINDOW w AS (PARTITION BY user_id ORDER BY {_USER_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

USER_MOVING_AVG_PRICE_SQL = f"""
SELECT user_id, {_UTC} AS event_time, product_id, price,
       avg(price) OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}
                        ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM shop_event
"""

PRODUCT_CONVERSION_SQL = """
SELECT product_id, views, carts, purchases,
       CASE WHEN views > 0 THEN CAST(purchases AS DOUBLE) / views END AS conversion_rate
FROM (SELECT product_id,
             count(*) FILTER (WHERE k = 'view') AS views,
             count(*) FILTER (WHERE k = 'cart') AS carts,
             count(*) FILTER (WHERE k = 'purchase') AS purchases
      FROM (SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand,
                            price, user_id, user_session, lower(trim(event_type)) AS k
            FROM shop_event)
      GROUP BY product_id)
WHERE views + carts + purchases > 0
"""

MONTHLY_REVENUE_BY_AREA_SQL = f"""
SELECT a.area, CAST(date_trunc('month', e.event_time AT TIME ZONE 'UTC') AS DATE) AS revenue_month,
       CAST(sum(CAST(e.price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue, count(*) AS purchases
FROM shop_event e
JOIN shopper s ON e.user_id = s.customer_id
JOIN state_area a ON a.state_code = upper(trim(s.state))
WHERE lower(trim(e.event_type)) = 'purchase' AND e.price IS NOT NULL
GROUP BY 1, 2
"""

_DELIVERY_DAY = "TRY_CAST(regexp_extract(source_file, '^events/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"

SHOP_EVENTS_BRONZE_LOAD_SQL = f"""
SELECT {_EVENT_COLS_UTC} FROM shop_event
WHERE {_DELIVERY_DAY} >= DATE '2026-11-01' AND {_DELIVERY_DAY} < DATE '2026-12-01'
"""

_IDENTITY_SQL = ", ".join(IDENTITY)

SHOP_EVENTS_DEDUP_SQL = f"""
SELECT (event_time AT TIME ZONE 'UTC') AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session, min(source_file) AS source_file
FROM shop_event GROUP BY {_IDENTITY_SQL}
"""

SHOP_EVENTS_INCREMENTAL_MERGE_SQL = f"""
WITH t AS (SELECT * FROM shop_event
           WHERE {_DELIVERY_DAY} >= DATE '2026-10-01' AND {_DELIVERY_DAY} < DATE '2026-11-01'),
     s AS (SELECT {_IDENTITY_SQL}, min(source_file) AS source_file FROM shop_event
           WHERE {_DELIVERY_DAY} >= DATE '2026-11-01' AND {_DELIVERY_DAY} < DATE '2026-12-01'
           GROUP BY {_IDENTITY_SQL})
SELECT {_EVENT_COLS_UTC} FROM t
UNION ALL
SELECT {_EVENT_COLS_UTC} FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE
  {" AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in IDENTITY)})
"""

LATE_EVENT_REPORT_SQL = """
SELECT source_file, count(*) AS rows,
       CASE WHEN max(slot) IS NOT NULL
            THEN count(*) FILTER (WHERE epoch(slot) - epoch(event_time) > 3600) END AS late_rows,
       CAST(max(CASE WHEN epoch(slot) - epoch(event_time) > 3600
                     THEN epoch(slot) - epoch(event_time) END) AS BIGINT) AS max_late_seconds
FROM (SELECT *, TRY_CAST(regexp_extract(source_file, '^events/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00-', 1)
                         || ' ' || regexp_extract(source_file, '^events/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00-', 2)
                         || ':00:00+00' AS TIMESTAMPTZ) AS slot
      FROM shop_event)
GROUP BY source_file
"""

EVENTS_REPARTITION_BY_USER_SQL = f"SELECT {_EVENT_COLS_UTC} FROM shop_event"

SHOP_FUNNEL_BY_DAY_SQL = f"""
SELECT event_date, view_sessions, cart_sessions, purchase_sessions,
       CASE WHEN view_sessions > 0 THEN CAST(purchase_sessions AS DOUBLE) / view_sessions END AS purchase_rate
FROM (SELECT CAST({_UTC} AS DATE) AS event_date,
             count(DISTINCT CASE WHEN lower(trim(event_type)) = 'view' THEN user_session END) AS view_sessions,
             count(DISTINCT CASE WHEN lower(trim(event_type)) = 'cart' THEN user_session END) AS cart_sessions,
             count(DISTINCT CASE WHEN lower(trim(event_type)) = 'purchase' THEN user_session END)
               AS purchase_sessions
      FROM shop_event WHERE user_session IS NOT NULL GROUP BY 1)
"""

SHOP_SESSION_SUMMARY_SQL = f"""
SELECT user_session, min(user_id) AS user_id, min({_UTC}) AS first_event_time,
       max({_UTC}) AS last_event_time, count(*) AS events, count(DISTINCT product_id) AS products,
       coalesce(bool_or(lower(trim(event_type)) = 'purchase'), false) AS purchased
FROM shop_event WHERE user_session IS NOT NULL GROUP BY user_session
"""
