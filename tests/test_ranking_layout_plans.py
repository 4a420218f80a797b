"""Ranking, positions, layout rewrites, streaming restarts and plan shape."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators import ranking
from strata.operators.layout import write_clustered, write_compacted
from strata.operators.ordering import with_position
from strata.plans import shop_events
from strata.streaming import event_files

from .conftest import data_root


@pytest.fixture
def prices(spark):
    data = [(1, 100.0, "a"), (1, 90.0, "b"), (1, 90.0, "c"), (1, 50.0, "d"), (1, None, "e"),
            (2, 80.0, "f"), (2, 70.0, "g")]
    return spark.createDataFrame(data, "user_id bigint, price double, tag string")


def test_rank_dense_rank_and_row_number(spark, prices):
    rank = {r.tag: r.rank for r in ranking.with_rank(prices, ["user_id"], "price").collect()}
    dense = {r.tag: r.d for r in ranking.with_rank(prices, ["user_id"], "price", name="d",
                                                   dense=True).collect()}
    number = {r.tag: r.row_number for r in ranking.with_row_number(
        prices, ["user_id"], "price", [F.col("tag").asc()]).collect()}
    assert rank == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5, "f": 1, "g": 2}
    assert dense == {"a": 1, "b": 2, "c": 2, "d": 3, "e": 4, "f": 1, "g": 2}
    assert number == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "f": 1, "g": 2}


def test_rank_filter_and_histogram(spark, prices):
    top = sorted(r.tag for r in ranking.with_rank(prices, ["user_id"], "price", max_rank=2).collect())
    assert top == ["a", "b", "c", "f", "g"]
    hist = {r.rank: r.row_count for r in ranking.rank_histogram(prices, ["user_id"], "price").collect()}
    assert hist == {1: 2, 2: 3, 4: 1, 5: 1}
    assert sum(hist.values()) == prices.count()


def test_positions_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).alias("v"))
    out = with_position(df.repartition(7), [F.desc("v")]).collect()
    assert [r.position for r in out] == list(range(1, 5001))
    values = [r.v for r in out]
    assert values == sorted(values, reverse=True)


def _file_ranges(folder):
    ranges = {}
    for path in glob.glob(os.path.join(folder, "state=*", "*.parquet")):
        col = pq.read_table(path, columns=["customer_id"]).column(0).to_pylist()
        ranges.setdefault(os.path.basename(os.path.dirname(path)), []).append((min(col), max(col)))
    return ranges


def test_clustered_files_do_not_overlap(spark, scratch):
    df = spark.range(0, 20000).select(F.col("id").alias("customer_id"),
                                      F.when(F.col("id") % 4 == 0, "QA").otherwise(
                                          (F.col("id") % 5).cast("string")).alias("state"))
    write_clustered(df, f"{scratch}/clustered", ["state"], ["customer_id"], 16)
    ranges = _file_ranges(f"{scratch}/clustered")
    assert len(ranges["state=QA"]) > 1
    for spans in ranges.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    back = spark.read.parquet(f"{scratch}/clustered")
    assert back.count() == 20000 and back.select("customer_id").distinct().count() == 20000


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    df = spark.range(0, 3000).select("id", (F.col("id") % 3).cast("string").alias("state"))
    df.repartition(30).write.partitionBy("state").parquet(f"{scratch}/small")
    before = len(glob.glob(f"{scratch}/small/state=*/*.parquet"))
    write_compacted(spark.read.parquet(f"{scratch}/small"), f"{scratch}/big", ["state"])
    after = len(glob.glob(f"{scratch}/big/state=*/*.parquet"))
    assert after == 3 < before
    back = spark.read.schema(df.schema).parquet(f"{scratch}/big")
    got = sorted(map(tuple, back.select("id", "state").collect()))
    assert got == sorted(map(tuple, df.collect()))


def test_compaction_splits_a_large_partition_near_the_target(spark, scratch):
    df = spark.range(0, 400_000, numPartitions=2).select(F.xxhash64("id").alias("v"), F.lit("a").alias("state"))
    df.write.partitionBy("state").parquet(f"{scratch}/one")
    target = 500_000
    write_compacted(spark.read.parquet(f"{scratch}/one"), f"{scratch}/split", ["state"], target)
    sizes = sorted(os.path.getsize(p) for p in glob.glob(f"{scratch}/split/state=a/*.parquet"))
    assert len(sizes) > 4 and sizes[-1] < 1.2 * target and sizes[len(sizes) // 2] > 0.8 * target


def test_stream_ingest_survives_restart(spark, scratch):
    # Made-up delivered rows, landing in two waves with a restart between.
    schema = "event_time timestamp, user_id bigint, source_file string"
    first = spark.createDataFrame([(None, 1, "a.csv"), (None, 2, "a.csv"), (None, 3, "b.csv")], schema)
    second = spark.createDataFrame([(None, 4, "c.csv"), (None, 4, "c.csv")], schema)
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    first.write.partitionBy("source_file").parquet(landing)
    event_files.ingest(spark, landing, bronze, ckpt, first.schema, max_files_per_trigger=1)
    event_files.ingest(spark, landing, bronze, ckpt, first.schema)  # nothing new: no change
    second.write.mode("append").partitionBy("source_file").parquet(landing)
    event_files.ingest(spark, landing, bronze, ckpt, first.schema)
    got = sorted(r.user_id for r in spark.read.parquet(bronze).collect())
    assert got == [1, 2, 3, 4, 4]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    df = shop_events.events(spark, data_dir).filter(shop_events.in_month(2026, 10)).select("product_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<event_time:timestamp,product_id:bigint>" in plan


def test_top_n_limits_map_side(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert "WindowGroupLimit" in _plan(shop_events.user_top2_purchases(spark, data_dir))
    assert "WindowGroupLimit" in _plan(shop_events.user_spend_rank(spark, data_dir))


def test_builtin_label_stays_in_the_jvm(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = _plan(shop_events.event_price_label(spark, data_dir))
    assert "EvalPython" not in plan
    udf_plan = _plan(shop_events.event_price_label(spark, data_dir, method="pandas"))
    assert "ArrowEvalPython" in udf_plan
    same = shop_events.event_price_label(spark, data_dir, method="udf").exceptAll(
        shop_events.event_price_label(spark, data_dir))
    assert same.count() == 0


def test_row_number_with_chunks_matches_plain_window(spark):
    import datetime as dt
    from pyspark.sql import Window
    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: one (user, price) pair spread over many chunks, NULL
    # prices and repeated rows.
    data = [(1, 5.0, base + dt.timedelta(seconds=i), f"p{i % 3}") for i in range(50)]
    data += [(1, None, base, "x"), (1, None, base, "x"), (1, 9.0, base, "y"), (2, 5.0, base, "z")]
    df = spark.createDataFrame(data, "user_id bigint, price double, t timestamp, tag string")
    tie = [F.col("t").asc_nulls_first(), F.col("tag").asc_nulls_first()]
    chunk = F.floor(F.unix_seconds("t") / 7)
    got = ranking.with_row_number(df, ["user_id"], "price", tie, chunk=chunk, hot_rows=10)
    w = Window.partitionBy("user_id").orderBy(F.col("price").desc_nulls_last(), *tie)
    want = df.withColumn("row_number", F.row_number().over(w))
    key = lambda r: (r.user_id, r.row_number)
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[-1])) == \
        sorted(map(tuple, want.collect()), key=lambda r: (r[0], r[-1]))
    assert sorted(key(r) for r in got.collect()) == sorted(key(r) for r in want.collect())


def test_stream_daily_counts_match_batch_after_restart(spark, scratch):
    import datetime as dt
    utc = dt.timezone.utc
    # Made-up delivered rows: a late row for an earlier day, a NULL type and
    # types differing only in case, in two arrival waves.
    schema = "event_time timestamp, event_type string, source_file string"
    day = lambda d, h: dt.datetime(2026, 10, d, h, tzinfo=utc)
    first = spark.createDataFrame([(day(1, 1), "view", "a"), (day(1, 2), "View", "a"),
                                   (day(2, 3), None, "b")], schema)
    second = spark.createDataFrame([(day(1, 23), "view", "c"), (day(3, 0), "view", "c"),
                                    (day(3, 0), "view", "d")], schema)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    first.write.partitionBy("source_file").parquet(landing)
    event_files.run_daily_counts(spark, landing, store, ckpt, first.schema, max_files_per_trigger=1)
    second.write.mode("append").partitionBy("source_file").parquet(landing)
    table = event_files.run_daily_counts(spark, landing, store, ckpt, first.schema,
                                         max_files_per_trigger=1)
    got = sorted(tuple(r) for r in table.latest().collect())
    want = sorted(tuple(r) for r in event_files.daily_counts(first.unionByName(second)).collect())
    assert got == want
    assert (dt.date(2026, 10, 1), "view", 2) in got
    assert table.latest_version() >= 3


def test_bounded_broadcast_and_aggregate_before_join(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    join_plan = _plan(shop_events.month_product_join(spark, data_dir))
    assert "BroadcastHashJoin" in join_plan and "TakeOrderedAndProject" in join_plan
    ev = shop_events.events(spark, data_dir)
    shopper = spark.read.parquet(os.path.join(data_dir, "shopper.parquet"))
    areas = spark.read.parquet(os.path.join(data_dir, "state_area.parquet"))
    plan = shop_events.revenue_by_area(ev, shopper, areas)._jdf.queryExecution().optimizedPlan().toString()
    # The per-(user, month) aggregate sits below the join with shoppers.
    lines = plan.splitlines()
    first_join = next(i for i, l in enumerate(lines) if "Join" in l)
    assert any("Aggregate" in l for l in lines[first_join:])
