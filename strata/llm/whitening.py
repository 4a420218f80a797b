"""Whitening of embeddings by the covariance of their distinct values.

Equal vectors are grouped first.  Each distinct vector then takes part once, with
the number of its copies (or one) as its weight: in the sums, in the covariance,
whose entries are centred before they are multiplied, and in the projection
on the covariance's eigenvectors.  The whitened values go back to all copies by
a join.

Tasks add up their own vectors' matrices, and sums of these are formed in two
steps, so no task or driver holds more than a few hundred of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged

FLAT = 1e-12  # share of the greatest eigenvalue below which a direction holds rounding errors alone
LARGEST = float(1 << 40)  # of an entry on the grid, so that sums stay exact


def on_grid(embeddings: DataFrame, vector: str = "embedding", step: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers ``floor(step * c) + shift`` of
    each vector's entries.  Vectors that are NULL or empty, or hold a NULL or
    non-finite entry or one beyond 2 ** 40 steps, are left out."""
    entry = F.col(vector).cast("array<double>")
    fits = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * step < LARGEST))
    return (embeddings.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & fits)
            .select("vec_id", F.transform(entry, lambda c: F.floor(c * step).cast("long") + shift).alias("x")))


def _blocks(batches):
    """The distinct vectors of Arrow batches as a matrix, and their weights."""
    for batch in batches:
        if len(batch):
            yield batch, batch.column("x").flatten().to_numpy().reshape(len(batch), -1), batch.column("weight").to_numpy()


def _total(distinct: DataFrame, kind: type, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``distinct`` of the matrices of ``kind`` that
    ``part`` gives for a block's vectors and weights."""
    def run(batches):
        parts = [part(x, weight) for _, x, weight in _blocks(batches)]
        if parts:
            total = np.sum(parts, axis=0, dtype=kind)
            turn = TaskContext.get().partitionId() % 500
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total), dtype=np.int32), "turn": np.full(len(total), turn),
                                              "numbers": [row.tobytes() for row in total]})

    def add(table):
        total = np.sum([np.frombuffer(b, kind) for b in table["numbers"].to_pylist()], axis=0, dtype=kind)
        return pa.table({"line": table["line"][:1], "turn": table["turn"][:1], "numbers": [total.tobytes()]})

    columns = "line int, turn long, numbers binary"
    summed = distinct.select("x", "weight").mapInArrow(run, columns).groupBy("line", "turn").applyInArrow(add, columns)
    summed = summed.withColumn("turn", F.lit(0).cast("long")).groupBy("line", "turn").applyInArrow(add, columns)
    return np.array([np.frombuffer(r.numbers, kind) for r in summed.orderBy("line").collect()])


@dataclass(frozen=True)
class Whitener:
    """The mean and the main directions of a set of vectors of whole numbers.
    The mean is ``base + rest / n``, exactly."""
    n: int
    base: np.ndarray
    rest: np.ndarray
    directions: np.ndarray  # a column each, divided by the root of its eigenvalue
    explained: np.ndarray  # share of the variance

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base - self.rest / self.n) @ self.directions

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum of ``(n * x - S) ** 2`` over the dimensions, S being the sums
        of the fit; NULL where it is too large for a long."""
        near = np.square(self.n * (x - self.base).astype(float)).sum(axis=1) < 2.0 ** 62
        exact = self.n * np.where(near[:, None], x - self.base, 0) - self.rest
        return pa.array(np.square(exact).sum(axis=1), mask=~near)


def fit(distinct: DataFrame, components: int) -> Whitener:
    """The whitener of ``distinct`` (``x``, ``weight``), with at most
    ``components`` directions, by falling eigenvalue.  Directions in which the
    vectors don't vary are left out."""
    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _total(distinct, np.int64, lambda x, weight: (weight @ x)[:, None])[:, 0]
    base, rest = sums // n, sums % n

    def scatter(x, weight):
        centred = x - base - rest / n
        return (centred * weight[:, None]).T @ centred

    covariance = _total(distinct, np.float64, scatter) / n
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > FLAT * max(values.max(), 1e-300)]
    return Whitener(n, base, rest, vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance))


def identity_error(distinct: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened vectors is from the identity, in
    its worst entry."""
    def moments(x, weight):
        z = np.column_stack([np.ones(len(x)), model.whitened(x)])
        return (z * weight[:, None]).T @ z

    found = _total(distinct, np.float64, moments) / model.n
    covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 32, copies: bool = True) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``x`` array of long) and each
    component from 1 on: ``n``, the weight of all vectors fitted;
    ``deviation``, the row's scaled squared distance from their mean;
    ``whitened``, its value; ``explained``, the component's share of the
    variance; ``identity_error``, one figure for the whole result.

    With ``copies`` every row counts in the fit, else every distinct vector
    once.  Repeated rows give repeated results.  Vectors of another length than
    most have no place in the covariance and are left out, the longer staying
    on a tie.  Without rows, or if all vectors are equal, the result is empty.
    """
    distinct = staged(vectors.filter("x is not null").groupBy("x").agg((F.count("*") if copies else F.lit(1).cast("long")).alias("weight")), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    schema = "x array<long>, deviation long, whitened array<double>"
    if length is None:
        model, error, found = None, 0.0, vectors.sparkSession.createDataFrame([], schema)
    else:
        distinct = distinct.filter(F.size("x") == length.d)
        model = fit(distinct, components)
        error = identity_error(distinct, model)

        def run(batches):
            for batch, x, _ in _blocks(batches):
                values = model.whitened(x)
                edges = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), model.deviations(x), pa.ListArray.from_arrays(edges, values.ravel())],
                    names=["x", "deviation", "whitened"])

        found = staged(distinct.mapInArrow(run, schema), "whitened-vectors")
    explained = F.array(*map(F.lit, model.explained.tolist() if model else [])).cast("array<double>")
    return (vectors.select("vec_id", "x").join(found, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
