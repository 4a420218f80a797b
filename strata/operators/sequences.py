"""Ordered computations within groups that survive hot groups: running
totals, previous/next row, and moving averages.

A window partitioned by the group alone puts all of a group's rows in one
task.  That is fine for most groups, and it shuffles the table once.  Groups
of more than about ``hot_rows`` rows are looked up first, on a sample, and cut
into chunks that follow the order, so that many tasks share them.  What
the earlier chunks of a hot group bring along (totals, the last row, the last
few values) is summed up per chunk and joined back.  The sample only decides
where groups are cut, never a result.

``order`` is a list of column names, sorted ascending with NULLs first, or of
sort expressions; it should be a total order up to exact repeated rows.
``chunk`` is a value that never decreases along ``order``, such as the minute
of its first column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.session import checkpoint_root

_CHUNK = "_sq_chunk"
HOT_ROWS = 1_000_000
SAMPLE_ROWS = 1_000_000
# Rows of one group that a sample must hold for the group to count as hot, so
# there are at most SAMPLE_ROWS / SEEN hot groups.
SEEN = 20


def null_free_keys(df: DataFrame, group: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with never-NULL stand-ins for the group columns (an is-NULL flag
    and the value or a default), and their names: plain equi-joins on them
    keep NULL groups together."""
    keys = []
    for g in group:
        numeric = isinstance(df.schema[g].dataType, NumericType)
        value = F.col(g) if numeric else F.col(g).cast("string")
        default = F.lit(0).cast(df.schema[g].dataType) if numeric else F.lit("")
        df = (df.withColumn(f"_sq_n_{g}", F.col(g).isNull())
                .withColumn(f"_sq_v_{g}", F.coalesce(value, default)))
        keys += [f"_sq_n_{g}", f"_sq_v_{g}"]
    return df, keys


def minute(ts: str) -> Column:
    """The minute of a time column, as a chunk for orders that it leads."""
    return F.floor(F.unix_seconds(F.col(ts)) / 60)


def hot_groups(df: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """The ``keys`` of groups with more than about ``hot_rows`` rows."""
    checkpoint_root(df.sparkSession)
    rows = df.select(*keys)
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    least = hot_rows if share == 1 else max(SEEN, hot_rows * share)
    sampled = rows if share == 1 else rows.sample(share, seed=1)
    # Saved, so that every use sees the same groups.
    return (sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sq_rows"))
            .filter(F.col("_sq_rows") > least).select(*keys).checkpoint())


def _chunked(df: DataFrame, group: list[str], chunk: Column, hot_rows: int):
    """``df`` with NULL-free group keys and a chunk, which is NULL for all rows
    of an ordinary group; those never match a carried row."""
    df, keys = null_free_keys(df, group)
    hot = hot_groups(df, keys, hot_rows)
    if hot.isEmpty():
        return df.withColumn(_CHUNK, F.when(F.lit(False), F.struct(chunk))), keys
    marked = df.join(F.broadcast(hot.withColumn("_sq_hot", F.lit(True))), keys, "left")
    return marked.withColumn(_CHUNK, F.when(F.col("_sq_hot"), F.struct(chunk))), keys


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_sq_")])


def with_running(df: DataFrame, group: list[str], order: list[str | Column], chunk: Column,
                 sums: dict | None = None, maxima: dict | None = None,
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add running totals (``sums``: name -> Column) and running maxima
    (``maxima``: name -> Column) over each group's rows in ``order``, from
    the first row up to the current one.  NULL values add nothing; a result
    is NULL while every value so far is NULL."""
    sums, maxima = sums or {}, maxima or {}
    keyed, keys = _chunked(df, group, chunk, hot_rows)
    for name, expr in {**sums, **maxima}.items():
        keyed = keyed.withColumn(f"_sq_x_{name}", expr)
    part = [*keys, _CHUNK]
    upto = (Window.partitionBy(*part).orderBy(*_order_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed
    for name in sums:
        local = local.withColumn(f"_sq_l_{name}", F.sum(f"_sq_x_{name}").over(upto))
    for name in maxima:
        local = local.withColumn(f"_sq_l_{name}", F.max(f"_sq_x_{name}").over(upto))
    summary = keyed.filter(F.col(_CHUNK).isNotNull()).groupBy(*part).agg(
        *[F.sum(f"_sq_x_{n}").alias(f"_sq_c_{n}") for n in sums],
        *[F.max(f"_sq_x_{n}").alias(f"_sq_c_{n}") for n in maxima])
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *part,
        *[F.sum(f"_sq_c_{n}").over(before).alias(f"_sq_p_{n}") for n in sums],
        *[F.max(f"_sq_c_{n}").over(before).alias(f"_sq_p_{n}") for n in maxima])
    out = local.join(carry, part, "left")
    for name in sums:
        l, p = F.col(f"_sq_l_{name}"), F.col(f"_sq_p_{name}")
        out = out.withColumn(name, F.when(l.isNull() & p.isNull(), F.lit(None))
                             .otherwise(F.coalesce(l, F.lit(0)) + F.coalesce(p, F.lit(0))))
    for name in maxima:
        out = out.withColumn(name, F.greatest(F.col(f"_sq_l_{name}"), F.col(f"_sq_p_{name}")))
    return _drop_helpers(out)


def with_neighbour(df: DataFrame, group: list[str], order: list[str], chunk: Column,
                   columns: list[str], prefix: str, following: bool = False,
                   hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``<prefix>_<column>``: the value from the row just before (or,
    with ``following``, just after) each row in its group's ``order``; NULL
    at the group's edge."""
    keyed, keys = _chunked(df, group, chunk, hot_rows)
    part = [*keys, _CHUNK]
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    shift = F.lead if following else F.lag
    local = keyed.withColumn("_sq_edge", shift(F.lit(1), 1).over(w).isNull())
    for c in columns:
        local = local.withColumn(f"_sq_l_{c}", shift(F.col(c), 1).over(w))
    # The first (for the next row) or last (for the previous row) row of
    # each chunk, as a struct that orders like ``order``.
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(f"v_{c}") for c in columns])
    edge_row = (F.min if following else F.max)(row)
    summary = keyed.filter(F.col(_CHUNK).isNotNull()).groupBy(*part).agg(edge_row.alias("_sq_row"))
    across = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = summary.select(*part, shift(F.col("_sq_row"), 1).over(across).alias("_sq_nb"))
    out = local.join(carry, part, "left")
    for c in columns:
        out = out.withColumn(f"{prefix}_{c}", F.when(F.col("_sq_edge"), F.col(f"_sq_nb.v_{c}"))
                             .otherwise(F.col(f"_sq_l_{c}")))
    return _drop_helpers(out)


def with_moving_average(df: DataFrame, group: list[str], order: list[str], chunk: Column,
                        value: str, name: str, preceding: int = 3,
                        hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``name``: the mean of the non-NULL ``value`` over each row and the
    ``preceding`` rows before it in its group's ``order`` (fewer at the
    start); NULL when all of them are NULL."""
    p = preceding
    keyed, keys = _chunked(df, group, chunk, hot_rows)
    part = [*keys, _CHUNK]
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    frame = w.rowsBetween(-p, Window.currentRow)
    v = F.col(value).cast("double")
    local = (keyed
             .withColumn("_sq_s", F.sum(v).over(frame))
             .withColumn("_sq_c", F.count(v).over(frame))
             .withColumn("_sq_r", F.row_number().over(w)))
    # The last p values of each chunk, in order.  ``row_number() <= p`` over
    # the reversed order is applied map-side before the shuffle, so only p
    # rows per chunk and map task move.
    backwards = Window.partitionBy(*part).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    position = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    tails = (keyed.filter(F.col(_CHUNK).isNotNull()).withColumn("_sq_b", F.row_number().over(backwards))
             .filter(F.col("_sq_b") <= p)
             .groupBy(*part)
             .agg(F.sort_array(F.collect_list(F.struct(position.alias("k"), v.alias("v")))).alias("_sq_t")))
    # Values of the last p rows before each chunk: every earlier non-empty
    # chunk holds at least one row, so p earlier chunks are enough.
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(-p, -1)
    prior = F.flatten(F.collect_list(F.transform("_sq_t", lambda e: e["v"])).over(earlier))
    carry = tails.select(*part, prior.alias("_sq_prior"))
    out = local.join(carry, part, "left")
    need = F.greatest(F.lit(p) + 1 - F.col("_sq_r"), F.lit(0))
    prior_vals = F.coalesce(F.col("_sq_prior"), F.array().cast("array<double>"))
    size = F.size(prior_vals)
    take = F.least(need, size)
    start = F.greatest(size - take + 1, F.lit(1))
    picked = F.when(take > 0, F.slice(prior_vals, start, take)).otherwise(F.array().cast("array<double>"))
    present = F.filter(picked, lambda x: x.isNotNull())
    carry_sum = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    total_n = F.col("_sq_c") + F.size(present)
    total_s = F.coalesce(F.col("_sq_s"), F.lit(0.0)) + carry_sum
    out = out.withColumn(name, F.when(total_n > 0, total_s / total_n))
    return _drop_helpers(out)
