"""Chunked ordered computations equal plain windows over whole groups, also
when all groups, or only the larger ones, are cut into many chunks."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import ranking, sequences

from .conftest import data_root

UTC = dt.timezone.utc
ORDER = ["t", "k", "v"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: two groups and a NULL group, repeated rows, NULL values
    # and a NULL time.
    base = dt.datetime(2026, 10, 1, tzinfo=UTC)
    data = []
    for i in range(60):
        g = "a" if i % 3 else ("b" if i % 2 else None)
        v = None if i % 7 == 0 else float((i * 37) % 11)
        data.append((g, base + dt.timedelta(seconds=i * 13 % 50), f"k{i % 4}", v))
    data += [data[5], data[5], ("a", None, "k9", 4.0)]
    return spark.createDataFrame(data, "g string, t timestamp, k string, v double")


def _plain(df):
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    w = Window.partitionBy("g").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "g", "t", "k", "v",
        F.sum("v").over(upto).alias("run_sum"), F.max("v").over(upto).alias("run_max"),
        F.lag("k").over(w).alias("prev_k"), F.lead("k").over(w).alias("next_k"),
        F.avg("v").over(w.rowsBetween(-3, 0)).alias("avg4"))


def _bag(df):
    rows = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("seconds, hot_rows", [(1, 0), (7, 0), (7, 25), (60, 0), (60, 1000)])
def test_chunked_equals_plain_window(rows, seconds, hot_rows):
    chunk = F.floor(F.unix_seconds("t") / seconds)
    got = sequences.with_running(rows, ["g"], ORDER, chunk, sums={"run_sum": F.col("v")},
                                 maxima={"run_max": F.col("v")}, hot_rows=hot_rows)
    got = sequences.with_neighbour(got, ["g"], ORDER, chunk, ["k"], "prev", hot_rows=hot_rows)
    got = sequences.with_neighbour(got, ["g"], ORDER, chunk, ["k"], "next", following=True,
                                   hot_rows=hot_rows)
    got = sequences.with_moving_average(got, ["g"], ORDER, chunk, "v", "avg4", 3, hot_rows=hot_rows)
    cols = ["g", "t", "k", "v", "run_sum", "run_max", "prev_k", "next_k", "avg4"]
    assert _bag(got.select(*cols)) == _bag(_plain(rows))


def test_chunked_on_odd_events(spark):
    events = spark.read.parquet(os.path.join(data_root(), "odd", "shop_event.parquet"))
    order = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand",
             "price", "user_session", "source_file"]
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = events.select("user_id", *order, F.avg("price").over(w.rowsBetween(-3, 0)).alias("m"),
                         F.lag("product_id").over(w).alias("p"))
    minute = sequences.minute("event_time")
    got = sequences.with_moving_average(events, ["user_id"], order, minute, "price", "m",
                                        hot_rows=10)
    got = sequences.with_neighbour(got, ["user_id"], order, minute, ["product_id"], "prev",
                                   hot_rows=10)
    got = got.select("user_id", *order, "m", F.col("prev_product_id").alias("p"))
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("hot_rows", [0, 25, 1000])
def test_row_number_equals_plain_window(rows, hot_rows):
    tie = [F.col("t").asc_nulls_first(), F.col("k")]
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), *tie)
    got = ranking.with_row_number(rows, ["g"], "v", tie, chunk=F.floor(F.unix_seconds("t") / 7), hot_rows=hot_rows)
    assert _bag(got) == _bag(rows.withColumn("row_number", F.row_number().over(w)))


def test_sampled_hot_groups_give_the_same_rows(rows, monkeypatch):
    monkeypatch.setattr(sequences, "SAMPLE_ROWS", 50)
    monkeypatch.setattr(sequences, "SEEN", 5)
    got = sequences.with_running(rows, ["g"], ORDER, F.floor(F.unix_seconds("t") / 7), sums={"run_sum": F.col("v")},
                                 hot_rows=10)
    assert _bag(got) == _bag(_plain(rows).select("g", "t", "k", "v", "run_sum"))


def test_ordinary_groups_are_shuffled_once(rows, capsys):
    sequences.with_running(rows, ["g"], ORDER, F.floor(F.unix_seconds("t") / 7), sums={"run_sum": F.col("v")}).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
