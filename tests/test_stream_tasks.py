"""Streams of many small files: how many tasks list them and keep the counts,
and how often a batch is read.  All events are made up for the tests."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.operators.layout import session_conf
from strata.streaming import carts, event_files

SCHEMA = "event_time timestamp, event_type string, product_id long, price double, user_id long, source_file string"
FILES = 40


def deliver(spark, landing):
    """One folder per file, each with one cart event of its own shopper."""
    rows = [(dt.datetime(2026, 10, 1 + i % 3), "cart", i, 1.0, i, f"file{i}") for i in range(FILES)]
    events = spark.createDataFrame(rows, SCHEMA)
    events.repartition(4, "source_file").write.partitionBy("source_file").parquet(landing)
    return events


def most_tasks_listing(spark, since):
    """The most tasks of any stage from number ``since`` on."""
    tracker = spark.sparkContext.statusTracker()
    infos = [tracker.getStageInfo(i) for i in range(since, since + 200)]
    return max(i.numTasks for i in infos if i)


def next_stage(spark):
    """A number above those of all stages so far."""
    spark.sparkContext.setJobGroup("mark", "mark")
    spark.sparkContext.parallelize([1], 1).count()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("mark") for s in tracker.getJobInfo(j).stageIds]
    return max(stages) + 1


def test_few_tasks_list_many_folders(spark, scratch):
    events = deliver(spark, f"{scratch}/landing")
    since = next_stage(spark)
    event_files.ingest(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/progress", events.schema)
    assert most_tasks_listing(spark, since) < FILES
    loaded = spark.read.parquet(f"{scratch}/bronze").drop("ingestion_ts")
    assert sorted(loaded.collect()) == sorted(events.collect())


def test_daily_counts_are_kept_by_few_tasks(spark, scratch):
    events = deliver(spark, f"{scratch}/landing")
    with session_conf(spark, {"spark.sql.shuffle.partitions": 20}):
        table = event_files.run_daily_counts(spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/progress", events.schema)
    kept = [name for name in os.listdir(f"{scratch}/progress/state/0") if name.isdigit()]
    assert len(kept) == event_files.COUNT_TASKS
    assert sorted(table.latest().collect()) == sorted(event_files.daily_counts(events).collect())


def test_loaded_times_have_statistics(spark, scratch):
    events = deliver(spark, f"{scratch}/landing")
    event_files.ingest(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/progress", events.schema)
    file = next(name for name in os.listdir(f"{scratch}/bronze") if name.endswith(".parquet"))
    assert pq.read_metadata(f"{scratch}/bronze/{file}").row_group(0).column(0).statistics.has_min_max


def test_open_carts_read_a_batch_once(spark, scratch, monkeypatch):
    events = deliver(spark, f"{scratch}/landing")
    read, changes = spark.sparkContext.accumulator(0), carts.cart_changes

    @F.udf("boolean")
    def seen(_):
        read.add(1)
        return True

    monkeypatch.setattr(carts, "cart_changes", lambda batch: changes(batch.filter(seen("user_id"))))
    table = carts.run_open_carts(spark, f"{scratch}/landing", f"{scratch}/carts", f"{scratch}/progress", events.schema)
    assert read.value == FILES
    assert carts.open_carts(table.latest()).count() == FILES
