"""Joins that keep every column of both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suffixed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str,
                  left_suffix: str, right_suffix: str) -> DataFrame:
    """Equi-join on ``keys``; keys appear once, every other column appears
    once per side with a suffix, so the result can be stored as Parquet."""
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    l = left.select(*keys, *[F.col(c).alias(c + left_suffix) for c in lcols])
    r = right.select(*keys, *[F.col(c).alias(c + right_suffix) for c in rcols])
    return l.join(r, keys, how)
