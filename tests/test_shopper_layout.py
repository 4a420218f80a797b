"""Shopper layouts: partition pruning, lookups and rewrites keep rows."""

import contextlib
import glob
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.plans import shoppers

from .conftest import data_root


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_state_filter_prunes_partitions_and_id_filter_is_pushed(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    source, name, root = shoppers._layout(spark, d, "layout_t", f"{scratch}/shop")
    shoppers.cluster_by_id(spark, name, root, num_partitions=4)
    plan = _plan(spark.table(name).filter(F.col("state") == "QA").filter(F.col("customer_id") == 5))
    partition_filters = next(line for line in plan.splitlines() if "PartitionFilters: " in line)
    assert "state_key" in partition_filters and "= QA)" in partition_filters
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,5)]" in plan


def test_layout_created_once_and_rows_kept(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    source, name, root = shoppers._layout(spark, d, "layout_u", f"{scratch}/shop")
    assert not shoppers.create_state_layout(spark, source, name, root)
    src = spark.table(source)
    for rewrite in (shoppers.cluster_by_id, shoppers.compact):
        rewrite(spark, name, root)
        now = spark.table(name)
        assert now.columns == shoppers.SHOPPER_COLUMNS
        assert now.exceptAll(src).count() == 0 and src.exceptAll(now).count() == 0


def test_compacted_small_partitions_are_one_file(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    source, name, root = shoppers._layout(spark, d, "layout_v", f"{scratch}/shop")
    physical = shoppers.compact(spark, name, root)
    folder = f"{root}/{physical.split('.')[-1]}"
    per_state = {}
    for path in glob.glob(f"{folder}/state_key=*/*.parquet"):
        per_state.setdefault(os.path.dirname(path), []).append(pq.read_metadata(path).num_rows)
    assert per_state and all(len(files) == 1 for files in per_state.values())


def test_empty_and_null_states_survive_every_layout(spark, scratch):
    states = ["", None, "QA", " qa", "="]
    rows = [(i, "n", "e", s, "c") for i, s in enumerate(states)]
    (spark.createDataFrame(rows, "customer_id bigint, full_name string, email string, state string, city string")
     .withColumn("signup_ts", F.timestamp_seconds(F.lit(0))).write.parquet(f"{scratch}/data/shopper.parquet"))
    _, name, root = shoppers._layout(spark, f"{scratch}/data", "layout_w", f"{scratch}/shop")
    for rewrite in (None, shoppers.cluster_by_id, shoppers.compact):
        if rewrite:
            rewrite(spark, name, root)
        assert [r.state for r in spark.table(name).orderBy("customer_id").collect()] == states


def test_second_lookup_writes_nothing(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    first = shoppers.shopper_point_lookup(spark, d, 5, "layout_x", f"{scratch}/shop").collect()
    files = set(glob.glob(f"{scratch}/shop/**", recursive=True))
    assert shoppers.shopper_point_lookup(spark, d, 5, "layout_x", f"{scratch}/shop").collect() == first
    assert set(glob.glob(f"{scratch}/shop/**", recursive=True)) == files
