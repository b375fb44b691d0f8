"""Evaluation and exploration aggregates against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwise.operators.metrics import (
    approx_binned_predictions,
    binned_predictions,
    correlation_matrix,
    evaluate,
    evaluate_splits,
    redundant_pairs,
    return_histogram,
)


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(11)
    n = 6000
    label = rng.normal(0, 10, n)
    pred = 0.3 * label + rng.normal(0, 5, n)
    label[:50] = 0.0  # zero labels: their sign is its own class
    pdf = pd.DataFrame(
        {
            "symbol": np.where(np.arange(n) % 3 == 0, "AAA", "BBB"),
            "date_time": pd.date_range("2021-01-01", periods=n, freq="min"),
            "label": label,
            "prediction": pred,
            "split": np.where(np.arange(n) < 3600, "train", "test"),
        }
    )
    return pdf, spark.createDataFrame(pdf).repartition(4)


def _expected(pdf):
    y, p = pdf["label"].to_numpy(), pdf["prediction"].to_numpy()
    return {
        "count": len(y),
        "sign_accuracy": float(np.mean(np.sign(p) == np.sign(y))),
        "correlation": float(np.corrcoef(y, p)[0, 1]),
        "mse": float(np.mean((p - y) ** 2)),
    }


def test_evaluate(scored):
    pdf, df = scored
    row = evaluate(df).first().asDict()
    for k, v in _expected(pdf).items():
        assert row[k] == pytest.approx(v, rel=1e-9), k


def test_evaluate_splits(scored):
    pdf, df = scored
    row = evaluate_splits(df).first().asDict()
    for s in ("train", "test"):
        for k, v in _expected(pdf[pdf.split == s]).items():
            assert row[f"{s}_{k}"] == pytest.approx(v, rel=1e-9), (s, k)


def test_correlation_matrix_and_redundant_pairs(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=2000)
    pdf = pd.DataFrame({"a": a, "b": -2 * a + rng.normal(scale=0.1, size=2000), "c": rng.normal(size=2000), "k": 1.0})
    m = correlation_matrix(spark.createDataFrame(pdf), ["a", "b", "c", "k"]).toPandas()
    assert len(m) == 16
    exp = pdf[["a", "b", "c"]].corr().abs()
    for _, r in m.iterrows():
        if "k" in (r.feature_a, r.feature_b):
            assert pd.isna(r.abs_corr)  # a constant column has no correlation
        else:
            assert r.abs_corr == pytest.approx(exp.loc[r.feature_a, r.feature_b], rel=1e-9)
    pairs = redundant_pairs(correlation_matrix(spark.createDataFrame(pdf), ["a", "b", "c", "k"]), 0.8).collect()
    assert [(p.feature_a, p.feature_b) for p in pairs] == [("a", "b")]


def test_return_histogram_matches_numpy(spark):
    rng = np.random.default_rng(8)
    vals = rng.normal(size=5000)
    pdf = pd.DataFrame({"symbol": "AAA", "r": vals})
    pdf.loc[::97, "r"] = None  # missing returns are not counted
    h = return_histogram(spark.createDataFrame(pdf), "r", ["symbol"], 200).orderBy("bin").toPandas()
    counts, edges = np.histogram(pdf["r"].dropna().to_numpy(), bins=200)
    assert list(h["bin"]) == list(range(1, 201))
    assert h["count"].sum() == pdf["r"].notna().sum()
    assert np.abs(h["count"].to_numpy() - counts).sum() <= 2  # only edge rounding may move a value
    assert h["bin_low"].iloc[0] == pytest.approx(edges[0])
    assert h["bin_high"].iloc[-1] == pytest.approx(edges[-1])


def test_binned_predictions_matches_sorted_chunks(scored):
    pdf, df = scored
    got = binned_predictions(df, 700).orderBy("chunk").toPandas()
    s = pdf.sort_values(["label", "symbol", "date_time"]).reset_index(drop=True)
    s["chunk"] = s.index // 700
    exp = s.groupby("chunk").agg(n=("label", "size"), y=("label", "mean"), p=("prediction", "mean")).reset_index()
    assert list(got["n_rows"]) == list(exp["n"])
    np.testing.assert_allclose(got["mean_actual"], exp["y"], rtol=1e-9)
    np.testing.assert_allclose(got["mean_prediction"], exp["p"], rtol=1e-9)


def test_approx_binned_predictions_keeps_every_row(scored):
    pdf, df = scored
    got = approx_binned_predictions(df, 200).toPandas()
    assert got["n_rows"].sum() == len(pdf)
    assert got["bin"].between(0, 199).all()
    # Means rise with the bin, as the bins follow the label order.
    means = got.sort_values("bin")["mean_actual"].to_numpy()
    assert np.all(np.diff(means) > 0)
