"""Jobs run again on the same names and folders, and very long fields."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import catalog, ranking
from strata.operators.versions import SnapshotTable
from strata.plans import people, shop_events, shop_marts
from strata.session import unique_name
from strata.sources import csv_text


def test_long_quoted_field_is_read_whole(spark):
    line = '1,"' + 'a""b,' * 40_000 + '",x'
    row = spark.createDataFrame([(line,)], "line string").select(csv_text.field_values(F.col("line")).alias("v")).first()
    assert row.v == ["1", 'a"b,' * 40_000, "x"]


def test_commit_after_a_killed_write(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/v000000")
    table = SnapshotTable(spark, f"{scratch}/t")
    assert table.commit(spark.range(5), "load") == 0
    assert table.latest().count() == 5


def test_second_refresh_returns_the_new_people(spark, scratch):
    name, root = unique_name("again"), os.environ["TEST_DATA_DIR"]
    first, second = (people.people_layers_refresh(spark, os.path.join(root, d), root=f"{scratch}/p", prefix=name)
                     .agg(F.sum("num_people")).first()[0] for d in ("sf0.001", "sf0.01"))
    assert second > first


def _load(root, folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder), f"{root}/people"


def test_second_load_replaces_the_table(spark, scratch):
    small, root = _load(scratch, "sf0.001")
    large, _ = _load(scratch, "odd")
    people.people_table_load(spark, large, root)
    assert people.people_table_load(spark, small, root).count() == people.people_rows(spark, small).count()
    assert people.people_gender_update(spark, small, root).filter("gender = 'F'").isEmpty()
    assert [r.version for r in SnapshotTable(spark, root).history().orderBy("version").collect()] == [0, 1]


def test_incremental_merge_carries_on_from_its_mark(spark, scratch):
    data, root = _load(scratch, "sf0.001")
    first = people.people_incremental_upsert(spark, data, root).count()
    assert people.people_incremental_upsert(spark, data, root).count() == first
    assert SnapshotTable(spark, root).latest_version() == 1


def test_restore_is_a_new_version_and_unknown_ones_change_nothing(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.commit(spark.range(3), "load", "2026-01-01")
    table.commit(spark.range(5), "append", "2026-01-02")
    with pytest.raises(ValueError):
        table.restore(7)
    assert table.restore(0, "2026-01-03") == 2
    assert table.latest().count() == 3 and table.read_version(1).count() == 5
    assert table.last_operation() == "restore"


def test_merging_a_month_twice_adds_nothing_and_leaves_files(spark, scratch):
    data, _ = _load(scratch, "sf0.001")
    rows = shop_events.events(spark, data)
    shop_marts.store_by_day(shop_events.delivered_in(rows, 2026, 10), f"{scratch}/days")
    files = set(glob.glob(f"{scratch}/days/*/*.parquet"))
    source = shop_events.delivered_in(rows, 2026, 11)
    assert shop_marts.merge_by_day(spark, f"{scratch}/days", source, f"{scratch}/r1").filter("touched").count() > 0
    merged = set(glob.glob(f"{scratch}/days/*/*.parquet"))
    assert files < merged
    assert shop_marts.merge_by_day(spark, f"{scratch}/days", source, f"{scratch}/r2").filter("touched").isEmpty()
    assert set(glob.glob(f"{scratch}/days/*/*.parquet")) == merged


def test_ranks_keep_rows_of_no_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    assert sorted(r["rank"] for r in ranking.with_rank(df, ["g"], "v").collect()) == [1, 1, 2]
    numbered = ranking.with_row_number(df, ["g"], "v", [F.col("v")])
    assert sorted(r["row_number"] for r in numbered.collect()) == [1, 1, 2]


@pytest.mark.parametrize("cap", [1, 7, 500, 10**6])
def test_earliest_rows_equal_a_plain_sort_and_limit(spark, cap):
    rows = shop_events.events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    rows = rows.unionByName(rows.orderBy("event_time").limit(5))
    plain = rows.orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns]).limit(cap)
    found = shop_events.earliest_rows(rows, cap)
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
