"""Row changes, schema fitting and snapshots on small hand-built tables."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from strata.operators import changes
from strata.operators.versions import SnapshotTable

UTC = dt.timezone.utc


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, v) for v in r))


def target(spark):
    return spark.createDataFrame([(1, 10), (2, 20), (3, None), (None, 40)], "id int, v int")


def test_upsert_updates_inserts_and_keeps_null_keys(spark):
    src = spark.createDataFrame([(2, None), (4, 44), (None, 55)], "id int, v int")
    out = changes.upsert(target(spark), src, "id")
    assert rows(out) == rows(spark.createDataFrame(
        [(1, 10), (2, None), (3, None), (4, 44), (None, 40), (None, 55)], "id int, v int"))


def test_upsert_of_empty_source_is_identity(spark):
    src = spark.createDataFrame([], "id int, v int")
    assert rows(changes.upsert(target(spark), src, "id")) == rows(target(spark))


def test_upsert_rejects_conflicting_source_rows(spark):
    src = spark.createDataFrame([(2, 1), (2, 2)], "id int, v int")
    with pytest.raises(Exception, match="share a id"):
        changes.upsert(target(spark), src, "id").collect()


def test_upsert_merges_exact_repeats_in_source(spark):
    src = spark.createDataFrame([(2, 7), (2, 7)], "id int, v int")
    out = rows(changes.upsert(target(spark), src, "id"))
    assert [r for r in out if r["id"] == 2] == [(2, 7)]


def test_repeated_target_keys_all_update(spark):
    tgt = spark.createDataFrame([(1, 1), (1, 2)], "id int, v int")
    out = changes.upsert(tgt, spark.createDataFrame([(1, 9)], "id int, v int"), "id")
    assert [tuple(r) for r in rows(out)] == [(1, 9), (1, 9)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(-5, 5)), max_size=6,
                unique_by=lambda t: t[0]))
def test_repeating_an_upsert_changes_nothing(spark, source_rows):
    src = spark.createDataFrame(source_rows, "id int, v int")
    once = changes.upsert(target(spark), src, "id")
    twice = changes.upsert(once, src, "id")
    assert rows(once) == rows(twice)


def test_update_sees_the_old_row(spark):
    out = changes.update_where(target(spark), "v < 15", {"id": "v", "v": "id"})
    assert rows(out) == rows(spark.createDataFrame(
        [(10, 1), (2, 20), (3, None), (None, 40)], "id int, v int"))


def test_delete_keeps_rows_whose_condition_is_null(spark):
    out = changes.delete_where(target(spark), "v > 15")
    assert rows(out) == rows(spark.createDataFrame([(1, 10), (3, None)], "id int, v int"))


def test_deleted_plus_kept_is_the_input(spark):
    df = target(spark)
    kept = changes.delete_where(df, "v > 15")
    gone = df.filter(F.coalesce(F.expr("v > 15"), F.lit(False)))
    assert rows(kept.unionByName(gone)) == rows(df)


def test_latest_per_key_picks_latest_and_rejects_ties(spark):
    t1, t2 = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 2, tzinfo=UTC)
    df = spark.createDataFrame([(1, "a", t1), (1, "b", t2), (1, "b", t2), (None, "n", t1)],
                               "id int, s string, updated_at timestamp")
    out = rows(changes.latest_per_key(df, "id", "updated_at").select("id", "s"))
    assert [tuple(r) for r in out] == [(1, "b"), (None, "n")]
    bad = spark.createDataFrame([(1, "a", t2), (1, "b", t2)], "id int, s string, updated_at timestamp")
    with pytest.raises(Exception, match="latest updated_at"):
        changes.latest_per_key(bad, "id", "updated_at").collect()


TABLE = StructType([StructField("id", LongType()), StructField("name", StringType()),
                    StructField("born", TimestampType())])


def test_conform_matches_case_widens_and_drops_extra(spark):
    batch = spark.createDataFrame([(7, "x", dt.date(2000, 1, 2), "extra")],
                                  "ID int, Name string, BORN date, other string")
    out = changes.conform(batch, TABLE)
    assert out.columns == ["id", "name", "born"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "timestamp"]
    born = out.select(F.unix_seconds("born")).first()[0]
    assert born == int(dt.datetime(2000, 1, 2, tzinfo=UTC).timestamp())


def test_conform_rejects_missing_and_narrowing_columns(spark):
    missing = spark.createDataFrame([(7, "x")], "id int, name string")
    with pytest.raises(changes.SchemaMismatch, match="born"):
        changes.conform(missing, TABLE)
    narrow = spark.createDataFrame([("7", "x", dt.date(2000, 1, 2))], "id string, name string, born date")
    with pytest.raises(changes.SchemaMismatch, match="does not widen"):
        changes.conform(narrow, TABLE)


def test_schema_diff_lists_only_differences():
    table = StructType([StructField("id", LongType()), StructField("birthdate", DateType()),
                        StructField("salary", IntegerType())])
    batch = StructType([StructField("ID", LongType()), StructField("birthDate", StringType()),
                        StructField("updated_at", StringType())])
    assert changes.schema_diff(table, batch) == [
        ("birthdate", "date", "string"), ("salary", "int", None), ("updated_at", None, "string")]


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (None,)], "id bigint")
    got = {tuple(r) for r in changes.key_violations(df, "id").collect()}
    assert got == {(1, "repeated_id", 2), (None, "null_id", 3)}


def test_snapshots_read_by_version_and_time(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/people")
    base = spark.createDataFrame([(1, 100), (2, 200)], "id int, salary int")
    table.commit(base, "create", "2024-01-01T12:00:00Z")
    table.commit(changes.update_where(base, "id = 1", {"salary": 70000}), "update",
                 "2024-01-02T12:00:00Z")
    table.commit(table.latest().unionByName(spark.createDataFrame([(3, 300)], base.schema)),
                 "append", "2024-01-03T12:00:00Z")
    hist = table.history().orderBy("version").collect()
    assert [(r.version, r.operation, r.num_rows) for r in hist] == [
        (0, "create", 2), (1, "update", 2), (2, "append", 3)]
    assert sorted(map(tuple, table.read_version(1).collect())) == [(1, 70000), (2, 200)]
    assert table.read_as_of("2024-01-02").count() == 2
    assert sorted(map(tuple, table.read_as_of("2024-01-02").collect())) == [(1, 100), (2, 200)]
    assert sorted(map(tuple, table.read_as_of("2024-01-02 12:00:00").collect())) == [(1, 70000), (2, 200)]
    assert table.read_as_of("2024-02-01").count() == 3
    assert table.history().filter("version = 0").count() == 1
    with pytest.raises(ValueError):
        table.read_as_of("2024-01-01")
    with pytest.raises(ValueError):
        table.read_version(3)
    with pytest.raises(ValueError):
        table.commit(base, "late", "2024-01-01T00:00:00Z")
    # Earlier versions never change.
    assert sorted(map(tuple, table.read_version(0).collect())) == [(1, 100), (2, 200)]
