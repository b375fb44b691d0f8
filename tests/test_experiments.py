"""Deep networks, and all configured experiments from one set of stored rows."""

from __future__ import annotations

import os

import numpy as np

from barwise.operators.models import DenseNetwork, _flatten, _init_layers, _unflatten


def test_copies_of_a_network_keep_their_own_weights():
    dims = [3, 2, 1]
    copies = np.arange(22.0).reshape(2, 11)
    assert (_flatten(_unflatten(copies, dims)) == copies).all()
    for k in range(2):
        assert all((w[k] == v).all() and (b[k] == c).all() for (w, b), (v, c) in zip(_unflatten(copies, dims), _unflatten(copies[k], dims)))


def test_deep_networks_score_by_a_short_expression(spark):
    rng = np.random.default_rng(4)
    names = [f"x{i}" for i in range(13)]
    layers = _init_layers([13, 8, 10, 8, 6, 4, 1], rng)
    net = DenseNetwork(names, layers, np.full(13, 0.5), np.full(13, 2.0))
    x = rng.normal(size=(5, 13))
    expected = (x - 0.5) / 2.0
    for w, b in layers:
        expected = expected @ w + b
    scored = net.transform(spark.createDataFrame(x.tolist(), names))
    assert len(str(net.prediction())) < 10_000
    np.testing.assert_allclose([r["prediction"] for r in scored.collect()], expected[:, 0], rtol=1e-9)
