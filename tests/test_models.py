"""Least squares, stored models and the training-matrix files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from barwise.operators.models import (
    DenseNetwork,
    INTERCEPT,
    LinearModel,
    coefficients_wide,
    fit_dense_network,
    fit_ols,
    pack_rows,
    score_with_coefficients,
)
from barwise.plans import ingest
from barwise.session import new_run_dir
from barwise.sources.sinks import matrix_as_vectors, read_training_matrix, write_training_matrix


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(21)
    n = 3000
    x = rng.normal(size=(n, 3)) * np.array([1.0, 1000.0, 0.001])
    y = 0.5 + x @ np.array([2.0, -0.003, 400.0]) + rng.normal(scale=0.1, size=n)
    pdf = pd.DataFrame({"g": np.where(np.arange(n) % 2 == 0, "a", "b"), "y": y, "x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2]})
    return pdf, spark.createDataFrame(pdf).repartition(4)


def _lstsq(pdf):
    X = np.column_stack([np.ones(len(pdf)), pdf[["x1", "x2", "x3"]].to_numpy()])
    return np.linalg.lstsq(X, pdf["y"].to_numpy(), rcond=None)[0]


def test_fit_ols_matches_lstsq(regression):
    pdf, df = regression
    got = {r.term: r.coefficient for r in fit_ols(df, "y", ["x1", "x2", "x3"]).collect()}
    exp = _lstsq(pdf)
    for term, v in zip([INTERCEPT, "x1", "x2", "x3"], exp):
        assert got[term] == pytest.approx(v, rel=1e-7, abs=1e-9), term


def test_fit_ols_per_group(regression):
    pdf, df = regression
    got = fit_ols(df, "y", ["x1", "x2", "x3"], keys=["g"]).toPandas()
    for g, part in pdf.groupby("g"):
        exp = _lstsq(part)
        coef = got[got.g == g].set_index("term")["coefficient"]
        assert coef[INTERCEPT] == pytest.approx(exp[0], rel=1e-7)
        assert coef["x3"] == pytest.approx(exp[3], rel=1e-7)


def test_fit_ols_singular_gives_nulls(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(20)], "y double, a double, b double")
    got = fit_ols(df, "y", ["a", "b"]).collect()
    assert all(r.coefficient is None for r in got)
    with pytest.raises(Exception, match="singular"):
        fit_ols(df, "y", ["a", "b"], fail_on_singular=True).collect()


def test_linear_model_round_trip(spark, regression):
    _, df = regression
    model = LinearModel("m", 0.25, {"x3": 3.0, "x1": -1.0})
    path = new_run_dir(spark, "test-model")
    model.save(spark, path)
    loaded = LinearModel.load(spark, path)
    assert loaded.features == ["x3", "x1"]
    a = model.transform(df).select("prediction").toPandas()["prediction"]
    b = loaded.transform(df).select("prediction").toPandas()["prediction"]
    assert list(a) == list(b)


def test_training_matrix_round_trip_keeps_rows(spark, regression):
    _, df = regression
    path = new_run_dir(spark, "test-matrix")
    write_training_matrix(df, path, "y", ["x1", "x2", "x3"])
    # Without force an existing matrix is kept.
    write_training_matrix(df.limit(5), path, "y", ["x1", "x2", "x3"])
    back = matrix_as_vectors(read_training_matrix(spark, path, 3), 3)
    assert back.count() == df.count()
    got = sorted(tuple([r.label, *r.features]) for r in back.collect())
    exp = sorted(tuple(r) for r in df.select("y", "x1", "x2", "x3").collect())
    np.testing.assert_allclose(np.array(got), np.array(exp), rtol=1e-15)


def test_network_learns_a_linear_rule(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 2))
    pdf = pd.DataFrame({"id": np.arange(4000), "x1": x[:, 0], "x2": x[:, 1], "y": 3 + 2 * x[:, 0] - x[:, 1]})
    df = spark.createDataFrame(pdf).repartition(2)
    net = fit_dense_network(df, ["x1", "x2"], "y", epochs=15, dropout=0.0, learning_rate=0.01, row_id=["id"])
    scored = net.transform(df).toPandas()
    assert ((scored["prediction"] - scored["y"]) ** 2).mean() < 0.05 * pdf["y"].var()
    assert net.history[-1][1] < 0.1 * net.history[0][1]


def test_saved_network_predicts_the_same(spark, tmp_path):
    layers = [(np.array([[0.1, -1 / 3], [2.0, 1e-17]]), np.array([0.5, 0.0])), (np.array([[1.0], [-7.0]]), np.array([0.25]))]
    net = DenseNetwork(["x1", "x2"], layers, np.array([0.1, 0.2]), np.array([1.0, 3.0]), "relu", [(0, 2.5)])
    net.save(spark, str(tmp_path / "net"))
    loaded = DenseNetwork.load(spark, str(tmp_path / "net"))
    rows = spark.createDataFrame([(0.3, -4.0), (1e6, 1.0)], "x1 double, x2 double")
    assert [r.prediction for r in loaded.transform(rows).collect()] == [r.prediction for r in net.transform(rows).collect()]
    assert loaded.history == net.history


def test_groups_without_a_model_keep_their_rows(spark, regression):
    _, df = regression
    wide = coefficients_wide(fit_ols(df.where("g = 'a'"), "y", ["x1", "x2", "x3"], keys=["g"]), ["x1", "x2", "x3"], ["g"])
    scored = score_with_coefficients(df, wide, ["x1", "x2", "x3"], ["g"])
    assert {(r["g"], r["n"], r["p"]) for r in scored.groupBy("g").agg(F.count("*").alias("n"), F.count("prediction").alias("p")).collect()} == {("a", 1500, 1500), ("b", 1500, 0)}


def test_matrix_is_replaced_only_by_force(spark, small_dir):
    path = f"{new_run_dir(spark, 'matrix')}/matrix"
    rows = spark.createDataFrame([(1.0, 2.0)], "label double, f double")
    write_training_matrix(rows, path, "label", ["f"])
    kept = ingest.write_training_matrix(spark, small_dir, path)
    assert kept.count() == 1
    assert ingest.write_training_matrix(spark, small_dir, path, force=True).count() > 100


def test_packed_rows_hold_every_training_row(spark):
    data = spark.range(25_000).selectExpr("id as _h", "cast(id as double) as _y", "cast(id as double) as a", "id * 2.0D as b")
    packed = pack_rows(data, ["a", "b"], np.array([1.0, 0.0]), np.array([1.0, 2.0])).collect()
    h, y, x = (np.concatenate([np.frombuffer(r[c], kind) for r in packed]) for c, kind in (("h", np.uint64), ("y", float), ("x", float)))
    assert len(packed) < 100
    assert sorted(h) == list(range(25_000))
    np.testing.assert_array_equal(x.reshape(-1, 2), np.stack([y - 1, y], axis=1))
