"""Whitening against one numpy computation over all rows."""

import numpy as np

from strata.llm import whitening


def test_whitening_equals_one_big_computation(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors = [v.tolist() for v in np.concatenate([base, np.repeat(base[:1], 150, axis=0)])]  # a third are copies
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0] * 7]
    rows = [(i, v, "kept") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], "kept")]
    points = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"))
    found = whitening.whiten(points.repartition(5), components=4)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = found.collect()
    x = np.floor(64 * np.array(vectors + vectors[:1])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == n * 4 and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    got = {(r.vec_id, r.component): r for r in rows}
    for k in range(4):
        value, axis = values[-1 - k], axes[:, -1 - k]
        expected = centred @ axis / np.sqrt(value)
        mine = np.array([got[i, k + 1].whitened for i in [*range(n - 1), None]])
        assert min(np.abs(mine - expected).max(), np.abs(mine + expected).max()) < 1e-8
        assert abs(got[0, k + 1].explained - value / values.sum()) < 1e-12
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert [got[i, 1].deviation for i in range(n - 1)] == exact[:-1]


def test_whitening_with_each_distinct_vector_once(spark):
    points = spark.createDataFrame([(i, [v, 2 * v % 7]) for i, v in enumerate([1, 1, 1, 1, 2, 3, 9])], "vec_id long, x array<long>")
    once = whitening.whiten(points, copies=False).collect()
    assert {r.n for r in once} == {4} and len(once) == 14


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
