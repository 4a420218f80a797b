"""Approximate nearest neighbours by inner product, on a tree of k-means cells.

A k-means tree is fitted on a bounded sample, and every vector is filed under
the leaf it descends to.  A query walks the tree best-bin-first: a priority
queue holds the cells seen so far by their centre's product with the query,
and the best one is opened next.  That gives the order in which the query
visits leaves.

How many leaves to visit is calibrated: some queries are compared with every
vector, and visits are widened until the wished share of their true neighbours
is reached.  Neighbouring leaves share a shelf.  A query goes once to each
shelf that holds leaves it visits, and gets the best of them back.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.common import staged

LEAF_ROWS = 400
BRANCHES = 12
SHELF_ROWS = 20_000  # vectors that one task compares with the queries


@dataclass
class Cell:
    """A cell of the tree: its children's centres, or a leaf's number."""
    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Cell] = field(default_factory=list)


def _k_means(points: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        near = _nearest(points, centres)
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre nearest to each point by distance."""
    return np.argmax(points @ centres.T - (centres ** 2).sum(1) / 2, axis=1)


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 5) -> tuple[Cell, int]:
    """Split ``sample`` by k-means, cell by cell, into about ``leaves`` leaves
    of like size; returns the root and the number of leaves."""
    random, made = np.random.default_rng(seed), 0
    least = max(2, len(sample) / max(1, leaves))

    def split(points: np.ndarray) -> Cell:
        nonlocal made
        parts = min(BRANCHES, round(len(points) / least))
        if parts >= 2:
            centres = _k_means(points, parts, random)
            near = _nearest(points, centres)
            if near.min() != near.max():
                return Cell(centres=centres, children=[split(points[near == k]) for k in range(parts)])
        made += 1
        return Cell(leaf=made - 1)

    return split(sample), made


def descend(root: Cell, points: np.ndarray) -> np.ndarray:
    """The leaf each point falls in."""
    leaves = np.zeros(len(points), np.int64)
    open_cells = [(root, np.arange(len(points)))]
    while open_cells:
        cell, own = open_cells.pop()
        if cell.centres is None:
            leaves[own] = cell.leaf
        elif len(own):
            near = _nearest(points[own], cell.centres)
            open_cells += [(child, own[near == k]) for k, child in enumerate(cell.children)]
    return leaves


def visits(root: Cell, query: np.ndarray, most: int) -> list[int]:
    """The first ``most`` leaves that a best-bin-first walk reaches."""
    queue, order, seen = [(0.0, 0, root)], [], 0
    while queue and len(order) < most:
        _, _, cell = heapq.heappop(queue)
        if cell.centres is None:
            order.append(cell.leaf)
            continue
        for worth, child in zip((cell.centres @ query).tolist(), cell.children):
            seen += 1
            heapq.heappush(queue, (-worth, seen, child))
    return order


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Per query its ``k`` best candidates but itself, ties to smaller ids:
    places of queries, places of candidates and exact products."""
    order = np.argsort(ids, kind="stable")
    found = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        products = queries[part] @ vectors[order].T
        products[query_ids[part, None] == ids[order]] = -np.inf
        if products.shape[1] > k:
            # Everything that reaches the k-th best product, ties included.
            # A matrix product may round equal pairs apart in the last digits.
            bar = np.partition(products, -k, axis=1)[:, -k]
            bar = bar - 1e-9 * np.abs(bar)
        else:
            bar = np.full(len(products), -np.inf)
        row, at = np.nonzero((products >= bar[:, None]) & (products > -np.inf))
        worth = (queries[part][row] * vectors[order[at]]).sum(axis=1)
        ranked = np.lexsort((at, -worth, row))
        row, at, worth = row[ranked], at[ranked], worth[ranked]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < k
        found.append((row[keep] + start, order[at[keep]], worth[keep]))
    return [np.concatenate(x) for x in zip(*found)]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows that take part:
    no NULL, no component that is NULL or not finite, not all zero, and of the
    most frequent length."""
    wide = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    good = wide.filter("vec_id is not null and vector is not null and size(vector) > 0").filter(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)")
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (length.n if length else 0))


def search(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.97, sample_rows: int = 50_000,
           calibration_queries: int = 200) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) to
    each row that fulfils ``is_query`` (SQL over ``vec_id``), itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``.
    Rows that ``usable`` leaves out take no part.  Rows that repeat a
    ``vec_id`` with the same vector count once.

    The tree is fitted on at most ``sample_rows`` vectors, picked by hash, and
    ``recall`` is the share of true neighbours that ``calibration_queries``
    queries must reach.  Of equal vectors only the ``k`` + 1 smallest ids can be
    among the nearest, so only those are compared, however many there are.
    """
    spark = vectors.sparkSession
    alike = Window.partitionBy("vector").orderBy("vec_id")
    rows = (usable(vectors).distinct().withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= k + 1).drop("copy"))
    # Queries stay whole: a copy beyond the first k + 1 still asks.
    rows = staged(rows, "distinct-vectors")
    queries = staged(usable(vectors).filter(is_query).distinct(), "queries")
    total = rows.count()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    part = min(1.0, sample_rows / total)
    sample = _matrix(rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part * 1_000_000)
                     .orderBy("vec_id").limit(sample_rows).select("vector").toArrow()["vector"]) if total > 1 else None
    root, leaves = fit_tree(sample, min(total // LEAF_ROWS, len(sample) // 8)) if sample is not None and len(sample) else (Cell(leaf=0), 1)
    shared = spark.sparkContext.broadcast(root)

    def file(batches):
        for batch in batches:
            if len(batch):
                leaf = descend(shared.value, _matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    filed = staged(rows.mapInArrow(file, "vec_id long, vector array<double>, leaf long"), "leaves")
    most = _calibrate(filed, queries, root, leaves, k, recall, calibration_queries)

    shelves = max(1, min(leaves, round(total / SHELF_ROWS)))
    filed = filed.withColumn("shelf", F.floor(F.col("leaf") * shelves / leaves))
    # A shelf that a few leaves overfill is split by id, and asked in parts.
    parts = {r.shelf: -(-r["count"] // (2 * SHELF_ROWS)) for r in filed.groupBy("shelf").count().collect()}

    def ask(batches):
        for batch in batches:
            rows = []
            for i, query in enumerate(_matrix(batch.column("vector")) if len(batch) else []):
                wanted = {}
                for leaf in visits(shared.value, query, most):
                    wanted.setdefault(leaf * shelves // leaves, []).append(leaf)
                rows += [(i, own, shelf, part) for shelf, own in wanted.items() for part in range(parts.get(shelf, 0))]
            if rows:
                at, own, shelf, part = zip(*rows)
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(at) for c in batch.columns), pa.array(own, pa.list_(pa.int64())), pa.array(shelf, pa.int64()),
                     pa.array(part, pa.int64())], names=["vec_id", "vector", "visited", "shelf", "part"])

    def compare(asked, members):
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        if not (len(asked) and len(members)):
            return empty
        query_ids, queries_here, ids, there = (asked["vec_id"].to_numpy(), _matrix(asked["vector"]),
                                               members["vec_id"].to_numpy(), _matrix(members["vector"]))
        visited = asked["visited"].combine_chunks()
        by = np.repeat(np.arange(len(asked)), np.diff(visited.offsets.to_numpy()))
        wanted, leaf_of, found = visited.flatten().to_numpy(), members["leaf"].to_numpy(), []
        for leaf in np.unique(leaf_of):
            own, near = by[wanted == leaf], np.flatnonzero(leaf_of == leaf)
            if len(own):
                query, at, worth = _best(query_ids[own], queries_here[own], ids[near], there[near], k)
                found.append((own[query], near[at], worth))
        if not found:
            return empty
        query, at, worth = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids[at], -worth, query))
        query, at, worth = query[order], at[order], worth[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": query_ids[query[keep]], "vec_id": ids[at[keep]], "score": worth[keep]})

    asked = queries.mapInArrow(ask, "vec_id long, vector array<double>, visited array<long>, shelf long, part long")
    crowded = [F.lit(x) for pair in parts.items() if pair[1] > 1 for x in pair]
    part_of = F.coalesce(F.create_map(*crowded)[F.col("shelf")], F.lit(1)) if crowded else F.lit(1)
    members = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of.cast("long")))
    found = asked.groupBy("shelf", "part").cogroup(members.groupBy("shelf", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _calibrate(filed: DataFrame, queries: DataFrame, root: Cell, leaves: int, k: int, recall: float, count: int) -> int:
    """The fewest leaf visits that reach ``recall`` of the true neighbours of
    ``count`` queries, which are compared with every vector, block by block."""
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).toArrow()
    if not len(chosen) or leaves == 1:
        return leaves
    query_ids, asked = chosen["vec_id"].to_numpy(), _matrix(chosen["vector"])
    shared = filed.sparkSession.sparkContext.broadcast((query_ids, asked))

    def nearest(batches):
        for batch in batches:
            if len(batch):
                query, at, worth = _best(*shared.value, batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(worth), batch.column("vec_id").take(pa.array(at)), batch.column("leaf").take(pa.array(at))],
                    names=["query", "score", "vec_id", "leaf"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (filed.mapInArrow(nearest, "query long, score double, vec_id long, leaf long")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).toArrow())
    place = np.array([np.argsort(visits(root, q, leaves)) for q in asked])
    needed = np.sort(place[true["query"].to_numpy(), true["leaf"].to_numpy()]) + 1
    return int(needed[math.ceil(recall * len(needed)) - 1]) if len(needed) else 1
