"""Laws of the people change jobs on the smallest data set."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators.versions import SnapshotTable, from_micros
from strata.plans import people

from .conftest import data_root

UTC = dt.timezone.utc
MARK = dt.datetime(2026, 12, 8, tzinfo=UTC)


def _bag(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def test_incremental_merge_after_earlier_merge_equals_one_merge(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    batch = people.conformed_updates(spark, d, keep_time=True)
    load = people.people_rows(spark, d)
    whole = people.merge_updates(load, batch)

    table = SnapshotTable(spark, f"{scratch}/people")
    table.commit(load, "load", "2026-12-20T12:00:00Z")
    table.commit(people.merge_updates(table.latest(), batch.filter(F.col("updated_at") <= F.lit(MARK))),
                 "merge", "2026-12-21T12:00:00Z")
    after = people.incremental_merge(table, batch, MARK, "2026-12-22T12:00:00Z")
    assert _bag(after) == _bag(whole)

    newest = batch.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    assert table.last_mark() == from_micros(newest)
    # Nothing newer than the stored mark: no new version, same rows.
    version = table.latest_version()
    again = people.incremental_merge(table, batch, table.last_mark(), "2026-12-23T12:00:00Z")
    assert table.latest_version() == version
    assert _bag(again) == _bag(whole)


def test_schema_diff_of_the_change_batch(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = {tuple(r) for r in people.people_schema_diff(spark, d).collect()}
    assert rows == {("birthdate", "timestamp", "date"), ("updated_at", None, "timestamp")}


def test_history_versions_and_reads(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    table = people.build_history(spark, d, f"{scratch}/history")
    hist = table.history().orderBy("version").collect()
    assert [r.operation for r in hist] == ["load", "merge", "update", "delete", "update", "append"]
    assert [r.version for r in hist] == list(range(6))
    assert [r.num_rows for r in hist] == [table.read_version(i).count() for i in range(6)]
    assert _bag(table.read_as_of("2026-12-21")) == _bag(table.read_version(0))
    assert _bag(table.read_as_of("2026-12-21 12:00:00")) == _bag(table.read_version(1))
    v1 = table.read_version(1)
    assert v1.filter(F.col("gender") == "Female").count() == 0
    assert v1.filter(F.col("id") == 880001).count() == 0
