"""Groups of connected rows, found without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the least node around it: the neighbours
    larger than the node itself, or else the smaller ones and the node."""
    near = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if larger:
        near = near.union(links.select("low", "high"))
    # Saved before the join, so that a node with very many neighbours can be split.
    least = near.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least")).checkpoint()
    tied = near.join(least, "node")
    tied = tied.filter("near > node").select("near", "least") if larger else tied.select("near", "least").union(least)
    return tied.toDF("high", "low").filter("high <> low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the least node of its group, for all nodes of
    ``links`` (``a``, ``b``, of any one type that can be ordered).  NULL links
    nothing.

    Links turn into stars around the least nodes, in steps whose number follows
    the logarithm of the longest chain; each step is saved.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select("a").union(links.select("b")).toDF("node").filter("node is not null").distinct()
    stars, seen = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint(), None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        stars = _towards_least(_towards_least(stars, True), False).checkpoint()
    return nodes.join(stars, nodes.node == stars.high, "left").select("node", F.coalesce("low", "node").alias("first"))
