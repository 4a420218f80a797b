"""Per-group ranking that survives hot groups.

A window partitioned by the group puts all of a group's rows in one task.
These operators first count rows per (group, value) -- an aggregation that
is combined map-side -- rank the distinct values with a window over that
much smaller table, and join the ranks back on (group, value).  A hot group
is spread over many tasks by its values, and the join is a plain equi-join
that adaptive execution can split when one (group, value) is itself hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sequences import HOT_ROWS, null_free_keys, with_running

_NULL = "_rk_null"
_VAL = "_rk_val"
_N = "_rk_n"


def _value_keys(df: DataFrame, value: str) -> DataFrame:
    # NULL values tie with each other and sort last; the pair (is-null,
    # value-or-zero) is a non-NULL join key with that meaning.
    v = F.col(value)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return df.withColumn(_NULL, v.isNull()).withColumn(_VAL, F.coalesce(v, zero))


def value_ranks(df: DataFrame, group: list[str], value: str, descending: bool = True) -> DataFrame:
    """One row per (group, distinct value) with ``rank`` (ties share, gaps
    follow), ``dense_rank`` and ``rows`` (how many rows hold the value).
    NULL values form one value ranked after all others."""
    keyed = _value_keys(df.select(*group, value), value)
    counts = keyed.groupBy(*group, _NULL, _VAL).agg(F.count(F.lit(1)).alias(_N))
    order = [F.col(_NULL).asc(), F.col(_VAL).desc() if descending else F.col(_VAL).asc()]
    w = Window.partitionBy(*group).orderBy(*order)
    before = F.sum(_N).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (counts
            .withColumn("rank", (F.coalesce(before, F.lit(0)) + 1).cast("int"))
            .withColumn("dense_rank", F.row_number().over(w).cast("int"))
            .withColumnRenamed(_N, "rows"))


def with_rank(df: DataFrame, group: list[str], value: str, name: str = "rank",
              dense: bool = False, descending: bool = True, max_rank: int | None = None) -> DataFrame:
    """Every row of ``df`` with its rank of ``value`` within ``group``.

    ``rank`` is 1 + the number of rows in the group with a strictly better
    value; ``dense=True`` counts distinct better values instead.  With
    ``max_rank`` only rows ranked at or above it are kept.
    """
    keyed, group = null_free_keys(df, group)
    ranks = value_ranks(keyed, group, value, descending)
    pick = "dense_rank" if dense else "rank"
    ranks = ranks.select(*group, _NULL, _VAL, F.col(pick).alias(name))
    if max_rank is not None:
        ranks = ranks.filter(F.col(name) <= max_rank)
    keyed = _value_keys(keyed, value)
    return keyed.join(ranks, [*group, _NULL, _VAL], "inner").select(*df.columns, name)


def rank_histogram(df: DataFrame, group: list[str], value: str, name: str = "rank",
                   descending: bool = True) -> DataFrame:
    """How many rows hold each rank, over all groups; no join back needed."""
    ranks = value_ranks(df, group, value, descending)
    return ranks.groupBy(F.col("rank").alias(name)).agg(F.sum("rows").alias("row_count"))


def with_row_number(df: DataFrame, group: list[str], value: str, tie_break: list[Column],
                    name: str = "row_number", descending: bool = True,
                    chunk: Column | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Number rows 1..n within ``group`` by the numeric ``value`` (NULL last),
    ties broken by ``tie_break``.

    It is a running count, so a group of more than about ``hot_rows`` rows is
    cut by its values and shared by many tasks.  ``chunk`` never decreases
    along ``tie_break`` (for example the day of a time column that leads it)
    and also cuts the rows that share one value.
    """
    v = F.col(value)
    best_first = v.desc_nulls_last() if descending else v.asc_nulls_last()
    cut = F.struct(v.isNull(), -v if descending else v, chunk if chunk is not None else F.lit(0))
    numbered = with_running(df, group, [best_first, *tie_break], cut, sums={name: F.lit(1)}, hot_rows=hot_rows)
    return numbered.withColumn(name, F.col(name).cast("int"))


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order is the
    caller's job), numbered from 1.  ``row_number() <= n`` lets Spark keep
    only ``n`` rows per group on each map task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= n)


def top_ranks(df: DataFrame, order: list[Column], n: int, name: str = "rank",
              group: list[str] | None = None) -> DataFrame:
    """Rows whose ``rank()`` in ``order`` is at most ``n`` (ties share a rank,
    so there can be more than ``n`` rows).  The limit is applied map-side
    first, so even an ungrouped ranking sends few rows to its one task."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int")).filter(F.col(name) <= n)
