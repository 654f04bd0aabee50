"""Whitening against a direct eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import whitening


def test_components_match_numpy():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        size = int(rng.integers(1, 40))
        a = np.cov((rng.standard_normal((100, size)) * rng.uniform(0.1, 30, size)).T, bias=True).reshape(size, size)
        if seed % 4 == 0:  # repeated eigenvalues, some of them the mean
            a = np.diag(rng.integers(-2, 3, size).astype(float))
        values, vectors = whitening.leading_components(a, 4)
        scale = max(1.0, np.abs(a).max())
        assert np.allclose(values[:4], np.linalg.eigvalsh(a)[::-1][:4], atol=1e-12 * scale)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 5).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(7, vectors[7])] * 50 + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [float("inf")] * 12), (None, vectors[8])]
    found = whitening.whiten(spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<float>, n int")).collect()
    assert len(found) == 351
    x = np.floor(np.array(vectors, float) * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    first = {r["vec_id"]: r for r in found}
    signs = np.sign(np.array(first[0]["whitened"]) * want[0])
    for i in range(300):
        assert np.allclose(np.array(first[i]["whitened"]) * signs, want[i], atol=1e-9)
        assert first[i]["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
    assert first[0]["n"] == 300 and first[0]["identity_error"] < 1e-10
    assert np.allclose(first[0]["explained"], values[:-5:-1] / values.sum())


@pytest.mark.parametrize("vectors, n, components", [
    ([], 0, 0), ([[1.0, 2.0]] * 3, 1, 0), ([[]], 0, 0), ([[0.0, 1.0], [1.0]], 2, 1), ([[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]], 3, 2)])
def test_few_vectors(spark, vectors, n, components):
    found = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert len(found) == (len(vectors) if n else 0)
    assert all(r["n"] == n and len(r["whitened"]) == len(r["explained"]) == components for r in found)


def test_deviation_beyond_a_long_is_null():
    fitted = whitening.Whitening(2, np.array([0]), np.ones(1), np.ones((1, 1)), 1.0)
    assert fitted.deviations(np.array([[3], [2 ** 31]])) == [36, None]


def test_rounding_to_steps(spark):
    rows = spark.createDataFrame([([0.0, -0.001, 0.999, None],), ([-0.0, -0.001, 0.999],)], "v array<double>")
    assert [r[0] for r in rows.select(whitening.whole_steps(F.col("v"))).collect()] == [None, [0, -1, 255]]
