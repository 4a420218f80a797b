"""Rights of readers, returning customers, enriched sales and the purchase
forecast, on small invented rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.plans import purchase_forecast, shop_sales, shopper_rights
from strata.session import unique_name

UTC = dt.timezone.utc


def test_rights_change_what_one_view_shows(spark, scratch):
    namespace = unique_name("rights")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{scratch}/{namespace}.db'")
    source, rights, view = (f"{namespace}.{n}" for n in ("source", "given", "shown"))
    rows = [(1, "QA"), (2, " qa "), (3, "BD"), (4, None), (5, "ZZ")]
    spark.createDataFrame(rows, "customer_id long, state string").selectExpr(
        "customer_id", "'n' AS full_name", "'e' AS email", "state", "'c' AS city", "timestamp'2026-01-01' AS signup_ts"
    ).write.option("path", f"{scratch}/source").saveAsTable(source)

    def give(*pairs):
        shopper_rights.set_rights(spark, rights, spark.createDataFrame(list(pairs), "reader string, state_code string"), scratch)

    def seen(reader):
        with shopper_rights.reading_as(spark, reader):
            return sorted(r.customer_id for r in spark.table(view).collect())

    give(("ann", "QA"), ("ann", "QA"), ("bo", "BD"))
    shopper_rights.create_reader_view(spark, source, rights, view)
    assert (seen("ann"), seen("bo"), seen("cy")) == ([1, 2], [3], [])
    give(("bo", "QA"), ("bo", "BD"))
    assert (seen("ann"), seen("bo")) == ([], [1, 2, 3])
    assert spark.table(view).count() == 0


def test_retention_counts_each_customer_once_a_week(spark):
    monday = dt.date(2026, 10, 5)
    bought = [(1, 0), (1, 6), (1, 7), (1, 8), (2, 3), (3, 13), (3, 28)]
    days = spark.createDataFrame([(c, monday + dt.timedelta(d)) for c, d in bought], "customer long, day date")
    found = {(r.cohort_week, r.week_number): (r.customers, r.cohort_size, r.retention) for r in shop_sales.retention(days).collect()}
    later = monday + dt.timedelta(7)
    assert found == {(monday, 0): (2, 2, 1.0), (monday, 1): (1, 2, 0.5), (later, 0): (1, 1, 1.0), (later, 3): (1, 1, 1.0)}


def test_written_numbers(spark):
    texts = {" 1,250.50 ": 1250.5, "1299": 1299.0, "-3.5": -3.5, "12,34": None, "1.": None, "n/a": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "price string").select("price", shop_sales.number_of("price").alias("n"))
    assert {r.price: r.n for r in rows.collect()} == texts


def shopping(buyers_buy=True):
    """Half the users come daily and buy every fifth day, the others look in now and then."""
    choice, start = random.Random(5), dt.datetime(2026, 10, 1, 12, tzinfo=UTC)
    rows = []
    for user in range(200):
        for day in range(45):
            at = start + dt.timedelta(days=day, minutes=user)
            if user % 2 and choice.random() < 0.9:
                rows.append((user, at, "purchase" if buyers_buy and choice.random() < 0.2 else "cart"))
            elif choice.random() < 0.2:
                rows.append((user, at, "view"))
    return rows


def test_forecast_tells_buyers_and_ignores_what_comes_later(spark):
    schema, cutoff = "user_id long, event_time timestamp, kind string", dt.datetime(2026, 11, 1, tzinfo=UTC)
    rows = shopping()
    whole = {r.user_id: r for r in purchase_forecast.forecast(spark.createDataFrame(rows, schema), cutoff).collect()}
    chances = {b: [r.purchase_probability for r in whole.values() if r.bought == b] for b in (True, False)}
    assert min(map(len, chances.values())) > 50
    assert sum(a > b for a in chances[True] for b in chances[False]) > 0.9 * len(chances[True]) * len(chances[False])
    before = purchase_forecast.forecast(spark.createDataFrame([r for r in rows if r[1] < cutoff], schema), cutoff).collect()
    assert {r.user_id: r.purchase_probability for r in before} == pytest.approx(
        {i: r.purchase_probability for i, r in whole.items()}, rel=1e-6)
    assert not any(r.bought for r in before)


def test_forecast_in_a_session_that_has_observed_rows(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    events = spark.createDataFrame(shopping(), "user_id long, event_time timestamp, kind string")
    found = purchase_forecast.forecast(events, dt.datetime(2026, 11, 1, tzinfo=UTC)).collect()
    assert len(found) == 200 and all(0 < r.purchase_probability < 1 for r in found)


def test_forecast_without_earlier_buyers(spark):
    schema, cutoff = "user_id long, event_time timestamp, kind string", dt.datetime(2026, 11, 1, tzinfo=UTC)
    found = purchase_forecast.forecast(spark.createDataFrame(shopping(False), schema), cutoff).collect()
    assert len({r.purchase_probability for r in found}) == 1 and 0 < found[0].purchase_probability < 0.05
    assert purchase_forecast.forecast(spark.createDataFrame([], schema), cutoff).count() == 0
