"""Versions that share unchanged buckets.  All people are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strata.operators.buckets import PATCHES, BucketTable, MergeCounts
from strata.plans import people, people_merges

from .conftest import data_root

ROWS = [(i, f"p{i}", i * 10) for i in range(2000)] + [(5, "p5", 50), (None, "nobody", 1)]


@pytest.fixture
def table(spark, scratch):
    made = BucketTable(spark, f"{scratch}/buckets")
    made.load(spark.createDataFrame(ROWS, "id long, name string, pay int"), "id", buckets=32)
    return made


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_small_merge_rewrites_few_buckets_and_keeps_old_versions(spark, table):
    source = [(i, "new", None) for i in (1, 5, 9, 3000)] + [(2, "p2", 20)]
    source = spark.createDataFrame(source, "id long, name string, pay int")
    counts, moved = table.merge(source, measures={"pay": F.col("pay").cast("long")})
    assert (counts.inserted, counts.updated, counts.unchanged) == (1, 3, 1)
    assert moved == {"pay": -10 - 50 - 90} and 1 <= counts.rewritten <= 4
    old, new = table.parts(0), table.parts(1)
    assert sum(old.get(b) != path for b, path in new.items()) == counts.rewritten
    assert rows_of(table.read_version(0)) == sorted(ROWS, key=repr)
    kept = [r for r in ROWS if r[0] not in (1, 5, 9)]
    assert rows_of(table.latest()) == sorted(kept + [(1, "new", None), (5, "new", None), (5, "new", None), (9, "new", None), (3000, "new", None)], key=repr)


def test_merging_again_changes_nothing(spark, table):
    source = spark.createDataFrame([(1, "new", 5), (4000, None, None)], "id long, name string, pay int")
    table.merge(source)
    counts, _ = table.merge(source)
    assert counts == MergeCounts(0, 0, 2, 0)
    assert table.parts(1) == table.parts(2)
    assert [r.operation for r in table.history().orderBy("version").collect()] == ["load", "merge", "merge"]


def test_merges_write_only_their_own_keys_and_rewrite_a_bucket_now_and_then(spark, scratch):
    table, schema = BucketTable(spark, f"{scratch}/patched"), "id long, name string, pay int"
    table.load(spark.createDataFrame(ROWS, schema), "id", buckets=1)
    expected = [sorted(ROWS, key=repr)]
    for turn in range(1, PATCHES + 3):
        table.merge(spark.createDataFrame([(5, f"turn {turn}", turn), (turn + 10, "once", 0), (None, "nobody", turn)], schema))
        kept = [r for r in expected[-1] if r[0] not in (5, turn + 10)]
        expected.append(sorted([*kept, *[(5, f"turn {turn}", turn)] * 2, (turn + 10, "once", 0), (None, "nobody", turn)], key=repr))
    folders = [table.parts(v)[0] for v in range(PATCHES + 3)]
    assert [len(f) for f in folders] == [*range(1, PATCHES + 2), 1, 2]
    assert spark.read.parquet(folders[1][-1]).count() == 4  # both copies of 5, one other, one without an id
    for version in (0, 1, PATCHES, PATCHES + 1, PATCHES + 2):
        assert rows_of(table.read_version(version)) == expected[version]


def test_rows_without_a_key_are_appended(spark, table):
    source = spark.createDataFrame([(None, "nobody", 1)], "id long, name string, pay int")
    assert table.merge(source)[0] == MergeCounts(0, 0, 0, 1)
    assert rows_of(table.latest()).count((None, "nobody", 1)) == 2


def test_no_rows_and_unknown_versions(spark, scratch):
    table = BucketTable(spark, f"{scratch}/none")
    with pytest.raises(ValueError):
        table.latest()
    table.load(spark.createDataFrame([], "id long, name string"), "id")
    assert table.latest().count() == 0 and table.latest().columns == ["id", "name"]
    table.merge(spark.createDataFrame([(1, "a")], "id long, name string"))
    assert rows_of(table.latest()) == [(1, "a")] and table.read_version(0).count() == 0
    with pytest.raises(ValueError):
        table.read_version(9)


def test_daily_merges_end_where_one_upsert_does(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    people_merges.people_daily_merges(spark, data_dir, f"{scratch}/people", buckets=8)
    merged = BucketTable(spark, f"{scratch}/people").latest().filter("id is not null")
    assert rows_of(merged) == rows_of(people.people_upsert(spark, data_dir).filter("id is not null"))
