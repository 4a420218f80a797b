"""Keep one row per key without a per-key sort.

Both helpers are single aggregations: Spark combines rows map-side before
the shuffle, so a key that holds a large share of the table costs one row
per map task in the exchange instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: list[str], by: list[str], latest: bool = False) -> DataFrame:
    """One row per ``keys`` (NULL keys group together).

    The kept row is the one with the smallest ``by`` values (NULLs last), or
    with ``latest=True`` the largest (NULLs last too).  Remaining columns
    break ties, so the choice is repeatable; rows equal in every column are
    interchangeable anyway.
    """
    rest = [c for c in df.columns if c not in keys and c not in by]
    if latest:
        # max() over (is-not-null, value): non-NULL values beat NULLs.
        order = [F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v")) for c in by]
        pick = F.max
    else:
        # min() over (is-null, value): NULLs sort after every value.
        order = [F.struct(F.col(c).isNull().alias("p"), F.col(c).alias("v")) for c in by]
        pick = F.min
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in by], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}") for k in df.columns])


def distinct_with_min(df: DataFrame, identity: list[str], column: str) -> DataFrame:
    """One row per ``identity`` (NULLs match NULLs) carrying the smallest
    ``column`` among the identity's rows."""
    return (df.groupBy(*identity).agg(F.min(column).alias(column))
            .select(*df.columns))
