"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie neighbours to the smallest of them.

    ``links`` has ``high`` > ``low``.  Both ways: every node's larger
    neighbours are tied to the smallest node around it.  One way: its smaller
    neighbours and itself are.  Minima are combined before the shuffle.  In
    the join back, one task reads all links of a node, row by row, so a node
    with very many neighbours costs time but no memory.
    """
    around = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        around = around.union(links.select("low", "high"))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    if both_ways:
        least = least.select("node", F.least("node", "least").alias("least"))
        tied = around.join(least, "node").filter("near > node").select(F.col("near").alias("high"), "least")
    else:
        tied = (around.join(least, "node").select(F.col("near").alias("high"), "least")
                .union(least.select("node", "least")))
    return tied.filter("high <> least").select("high", F.col("least").alias("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, over any
    number of links) for every node of ``links`` (``a``, ``b``: long).

    The links are rewritten as stars, in alternating steps, until nothing
    changes; the number of steps follows the logarithm of the longest chain.
    """
    links = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        seen = state
        links = staged(_stars(_stars(links, True), False), "stars")


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 of one task, the smallest node linked."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return root
        for side in (root[a], root[b]):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
