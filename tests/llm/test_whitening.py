"""Whitening against numpy's own decomposition, on vectors made up for these tests."""

import numpy as np
import pytest

from dimloom.llm.whitening import GRID, GRID_OFFSET, fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation int"


def test_leading_eigenvectors_also_of_equal_eigenvalues():
    random = np.random.default_rng(1)
    turned = np.linalg.qr(random.standard_normal((9, 9)))[0]
    for matrix in (np.diag([5.0, 5, 5, 2, 1, 0, 0, 0, 0]), turned @ np.diag([3.0, 3, 3, 3, 1e-3, 1e-6, 0, 0, 0]) @ turned.T, np.zeros((4, 4)), np.ones((1, 1)), np.cov(random.standard_normal((30, 40)))):
        k = min(8, len(matrix))
        values, vectors = leading_eigenvectors(matrix, k)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * max(1, np.abs(matrix).max()))
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(2)
    good = random.standard_normal((80, 12)) * np.linspace(0.1, 2, 12)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(0, good[0].tolist(), 1), (None, good[1].tolist(), None)]
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame(rows + [(500 + i, v, 1) for i, v in enumerate(odd)], SCHEMA).repartition(3)
    model = fit_whitening(table.select("embedding"))
    got = whiten(table, model).toPandas()
    assert len(got) == model.n == 82 and model.identity_error < 1e-9
    x = np.floor(np.array([*good, good[0], good[1]], dtype=np.float32).astype(float) * GRID).astype(np.int64) + GRID_OFFSET
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.eigenvalues, values[:8]) and np.isclose(model.trace, values.sum())
    assert np.allclose(np.cov(np.array(got.whitened.tolist()).T, bias=True), np.eye(8), atol=1e-9)
    exact = ((82 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(d) == exact[int(i)] for i, d in zip(got.vec_id, got.deviation, strict=True) if i == i)


@pytest.mark.parametrize("vectors, components", [([[1.0, 2.0]], 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[2.0**37, 0.0], [-(2.0**37), 1.0], [0.0, 5.0]], 1)])
def test_directions_without_variance_give_no_component(spark, vectors, components):
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)
    model = fit_whitening(table.select("embedding"))
    assert len(model.eigenvalues) == components
    x = [[int(np.floor(e * GRID)) + GRID_OFFSET for e in v] for v in vectors]
    exact = [sum((len(x) * e - sum(c)) ** 2 for e, c in zip(v, zip(*x, strict=True), strict=True)) for v in x]
    assert [int(r.deviation) for r in whiten(table, model).orderBy("vec_id").collect()] == exact


def test_no_usable_vector(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, 0)], SCHEMA).select("embedding")) is None
