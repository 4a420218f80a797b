"""Day-by-day refresh and carts from event files.  All events are made up for the tests."""

import datetime as dt
import os

import pytest

from strata.plans import shop_days, shop_events
from strata.streaming import carts

SCHEMA = shop_days.SILVER.removesuffix(", event_date date")
UTC = dt.timezone.utc


def event(day, kind, price, file_day, product=1, user=1, hour=9):
    return (dt.datetime(2026, 10, day, hour, tzinfo=UTC), kind, product, 1, None, None, price, user, "s", f"events/2026-10-{file_day:02d}/0000-node001.csv")


FIRST = [event(1, "purchase", 10.0, 1), event(1, "purchase", 10.0, 1), event(1, "view", 5.0, 1), event(2, " PURCHASE", 1.005, 2)]
LATE = [event(1, "purchase", 10.0, 3), event(1, "purchase", 20.0, 3), event(3, "purchase", None, 3)]


def files(root):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_late_events_touch_only_their_days(spark, scratch):
    shop_days.refresh_days(spark.createDataFrame(FIRST, SCHEMA), scratch)
    before = files(scratch)
    late = spark.createDataFrame(LATE, SCHEMA)
    shop_days.refresh_days(late, scratch)
    new = files(scratch) - before
    assert before <= files(scratch)
    assert {os.path.dirname(f) for f in new} == {"silver/event_date=2026-10-01", "silver/event_date=2026-10-03", "daily_sales/sale_date=2026-10-01"}
    report = {(r.delivery_date.day, r.sale_date.day): (r.sales_before, r.sales_after, float(r.revenue_before), float(r.revenue_after))
              for r in shop_days.late_changes(spark, scratch).collect()}
    assert report == {(1, 1): (0, 1, 0, 10), (2, 2): (0, 1, 0, 1.01), (3, 1): (1, 2, 10, 30)}
    now = files(scratch)
    shop_days.refresh_days(late, scratch)  # a rerun
    assert files(scratch) == now
    assert {r.sale_date.day: r.sales for r in shop_days.daily_sales(spark, scratch).collect()} == {1: 2, 2: 1}


def test_a_refresh_stopped_after_silver_is_completed_by_a_rerun(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(FIRST, SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(shop_days.shop_marts, "sales_of", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            shop_days.refresh_days(rows, scratch)
    shop_days.refresh_days(rows, scratch)
    assert {r.sale_date.day: r.sales for r in shop_days.daily_sales(spark, scratch).collect()} == {1: 1, 2: 1}
    assert spark.read.parquet(f"{scratch}/silver").count() == 3


def test_carts_follow_late_and_repeated_events(spark, scratch):
    landing, store, progress = f"{scratch}/landing", f"{scratch}/carts", f"{scratch}/progress"
    schema = spark.createDataFrame([], SCHEMA).schema

    def deliver(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        table = carts.run_open_carts(spark, landing, store, progress, schema)
        return table, {(r.user_id, r.product_id): (r.added_at.astimezone(UTC).day, r.price) for r in carts.open_carts(table.latest()).collect()}

    _, found = deliver([event(5, "cart", 3.0, 5), event(5, "Cart ", 4.0, 5), event(5, "cart", None, 5), event(4, "cart", 9.0, 5, product=2),
                        event(4, "purchase", 9.0, 5, product=2), event(4, "view", 1.0, 5, product=3), event(5, "cart", None, 5, user=2)])
    assert found == {(1, 1): (5, 4.0), (2, 1): (5, None)}
    # Late: a cart event before the purchase stays closed, a purchase after the cart event closes it.
    table, found = deliver([event(3, "cart", 9.0, 6, product=2), event(6, "remove_from_cart", None, 6), event(5, "cart", 3.0, 6)])
    assert found == {(2, 1): (5, None)}
    changed = {b for b, path in table.parts(2).items() if table.parts(1).get(b) != path}
    assert len(changed) == 1  # the other shopper's bucket was left alone
    _, found = deliver([event(7, "cart", 1.0, 7)])
    assert found == {(1, 1): (7, 1.0), (2, 1): (5, None)}
    assert carts.open_carts(table.read_version(1)).count() == 2


def test_refresh_in_any_steps_gives_one_result(spark, scratch):
    from .conftest import data_root
    data_dir = f"{data_root()}/sf0.001"
    whole = shop_days.shop_late_files_refresh(spark, data_dir, f"{scratch}/whole", dates_per_run=100)
    steps = shop_days.shop_late_files_refresh(spark, data_dir, f"{scratch}/steps", dates_per_run=20)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, steps.collect()))
    assert shop_events.events(spark, data_dir).select(*shop_events.IDENTITY).distinct().count() == spark.read.parquet(f"{scratch}/steps/silver").count()


@pytest.mark.parametrize("files", [16, 40])
def test_either_key_skips_most_files(spark, scratch, files):
    from pyspark.sql import functions as F

    from strata.operators.layout import write_z_ordered

    from .conftest import data_root
    events = shop_events.events(spark, f"{data_root()}/sf0.01")
    write_z_ordered(events, f"{scratch}/clustered", ["user_id", "product_id"], files)
    stored = spark.read.parquet(f"{scratch}/clustered").groupBy(F.input_file_name().alias("file"))
    for key in ("user_id", "product_id"):
        ranges = stored.agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
        values = [r[0] for r in events.select(key).distinct().collect()]
        opened = [sum(r.low <= v <= r.high for r in ranges) for v in values]
        assert len(ranges) >= 16
        assert sum(o < len(ranges) / 2 for o in opened) > 0.8 * len(values)


def test_z_order_of_missing_and_equal_keys(spark):
    from strata.operators.layout import z_order
    for rows in ([], [(None, None), (None, 3)], [(1, 1)] * 20 + [(None, 2)]):
        df = spark.createDataFrame(rows, "a long, b long")
        assert df.select(z_order(df, ["a", "b"])).count() == len(rows)
