"""Whitened embeddings against an eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from barwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def whitened(spark, vectors):
    rows = [(i, v, "x", 7) for i, v in enumerate(vectors)]
    out = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), most=5).collect()
    return {(r["vec_id"], r["component"]): r for r in out}


@pytest.mark.parametrize("case", ["spread", "constant column", "repeated variance"])
def test_matches_the_eigenvectors_of_the_covariance(spark, case):
    pick = np.random.default_rng(5)
    x = (pick.standard_normal((300, 8)) * [9, 7, 5, 4, 3, 2, 1, 1]).astype("f4")
    if case == "constant column":
        x[:, 3], x[:, 4] = 2, x[:, 5]
    if case == "repeated variance":
        x = np.concatenate([np.eye(8), -np.eye(8)]).astype("f4")
    odd = [None, [], [1.0] * 3, [float("nan")] * 8, [float("inf")] * 8, [None] * 8]
    found = whitened(spark, [*x.tolist(), x[0].tolist(), *odd])
    grid = np.floor(64 * x.astype("f8")).astype("i8") + 1_000_000
    fit = np.unique(grid, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(5, int((values > 1e-9 * values[0]).sum()))
    assert set(found) == {(i, c) for i in range(len(x) + 1) for c in range(1, kept + 1)}
    got = np.array([[found[i, c + 1]["whitened"] for c in range(kept)] for i in range(len(x))])
    if case != "repeated variance":
        expected = (grid - mean) @ vectors[:, :kept] / np.sqrt(values[:kept])
        expected *= np.sign((expected * got).sum(0))
        assert np.abs(got - expected).max() < 1e-8
    assert np.allclose([found[0, c + 1]["explained"] for c in range(kept)], values[:kept] / values.sum(), rtol=1e-9)
    assert all(r["identity_error"] < 1e-9 and r["n"] == n for r in found.values())
    assert found[3, 1]["deviation"] == int(((n * grid[3] - fit.sum(0)) ** 2).sum())
    assert found[len(x), 1]["whitened"] == found[0, 1]["whitened"]


def test_without_spread_there_is_no_component(spark):
    assert not whitened(spark, [])
    assert not whitened(spark, [[1.0, 2.0], [1.0, 2.0], None])
