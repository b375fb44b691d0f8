"""Regression models trained and applied on Spark.

* Linear least squares is solved from the merged moments of label and features
  (see ``moments``), standardised so that features of very different scales stay
  well conditioned.
* A stored linear model is a handful of weights; scoring turns them into one
  Column expression, so it runs inside whole-stage code generation.
* Boosted trees have a module of their own (``boosted_trees``).
* The dense network has no MLlib counterpart. Each epoch is one Spark job: partitions
  step through their own rows in small batches, and Spark averages their weights.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.moments import moments, solve
from barwise.session import materialize

# Functions of this module run inside Python workers; ship them by value with their
# closures so executors need only PySpark, NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "(intercept)"
# Rows on which one copy of a network trains in an epoch, about.
COPY_ROWS = 16_384


# ---------------------------------------------------------------- linear least squares


def fit_ols(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    keys: Sequence[str] = (),
    fail_on_singular: bool = False,
) -> DataFrame:
    """Ordinary least squares with intercept, unregularised and unscaled, per group of ``keys``.

    Returns long rows (keys, term, coefficient), the intercept term named
    ``(intercept)``. A singular group gets null coefficients, or fails the job when
    ``fail_on_singular``.
    """
    keys, features = list(keys), list(features)
    fitted = solve(moments(df, [label, *features], keys), keys)
    weights = F.coalesce("weights", F.array_repeat(F.lit(None).cast("double"), len(features) + 1))
    if fail_on_singular:
        failure = F.raise_error(F.lit("least-squares fit is singular: the feature matrix does not have full rank"))
        weights = F.coalesce("weights", failure.cast("array<double>"))
    terms = F.array(*[F.lit(term) for term in (INTERCEPT, *features)])
    return fitted.select(*keys, F.explode(F.arrays_zip(terms.alias("term"), weights.alias("coefficient"))).alias("_t")).select(*keys, "_t.*")


def weighted_sum(weights: Column, features: Sequence[str]) -> Column:
    """Prediction of a linear model from its weights (intercept first) and feature columns."""
    total = weights[0]
    for k, feature in enumerate(features, 1):
        total = total + weights[k] * F.col(feature)
    return total


def coefficients_wide(coefs: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long coefficients to one row per group: ``_b0`` and ``_b`` (array in feature order)."""
    keys = list(keys)
    terms = [INTERCEPT, *features]
    grouped = coefs.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("_w"))
    return grouped.select(
        *keys, F.col("_w")[INTERCEPT].alias("_b0"), F.array(*[F.col("_w")[t] for t in terms[1:]]).alias("_b")
    )


def score_with_coefficients(
    df: DataFrame, wide: DataFrame, features: Sequence[str], keys: Sequence[str] = (), out: str = "prediction"
) -> DataFrame:
    """prediction = b0 + sum b_j * x_j with per-group coefficients joined on ``keys``."""
    keys = list(keys)
    if not keys:
        # One pooled model: its coefficients (one short row) become literals.
        row = wide.first()
        if row is None or row["_b0"] is None:
            return df.withColumn(out, F.lit(None).cast("double"))
        pred = F.lit(float(row["_b0"]))
        for j, f in enumerate(features):
            pred = pred + F.lit(float(row["_b"][j])) * F.col(f)
        return df.withColumn(out, pred)
    pred = F.col("_b0")
    for j, f in enumerate(features):
        pred = pred + F.col("_b")[j] * F.col(f)
    # Groups without a fitted model keep their rows, with a null prediction.
    return df.join(wide, keys, "left").withColumn(out, pred).drop("_b0", "_b")


# ---------------------------------------------------------------- stored linear models


@dataclass
class LinearModel:
    """Intercept plus weights: a stored or fitted linear model."""

    name: str
    intercept: float
    weights: dict[str, float]
    metadata: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.weights)

    def prediction(self) -> Column:
        """The model as one Column expression over its feature columns."""
        expr = F.lit(float(self.intercept))
        for f, w in self.weights.items():
            expr = expr + F.lit(float(w)) * F.col(f)
        return expr

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())

    @classmethod
    def from_table(cls, weights: DataFrame, model: str) -> "LinearModel":
        """Read one model from a (model, term, weight) table; repeated rows are copies."""
        rows = weights.where(F.col("model") == model).select("term", "weight").distinct().collect()
        if not rows:
            raise ValueError(f"no weights stored for model {model}")
        w = {r["term"]: float(r["weight"]) for r in rows}
        if INTERCEPT not in w:
            raise ValueError(f"model {model} has no intercept term")
        b0 = w.pop(INTERCEPT)
        return cls(model, b0, w, {"input_dim": len(w), "output_dim": 1, "features": list(w)})

    def save(self, spark: SparkSession, path: str) -> None:
        """Weights as Parquet and metadata as JSON, both through Spark's writers."""
        rows = [(self.name, INTERCEPT, float(self.intercept))] + [(self.name, f, float(w)) for f, w in self.weights.items()]
        spark.createDataFrame(rows, "model string, term string, weight double").coalesce(1).write.mode("overwrite").parquet(
            f"{path}/weights"
        )
        meta = {"name": self.name, "input_dim": len(self.weights), "output_dim": 1, "features": self.features, **self.metadata}
        meta["input_dim"], meta["output_dim"] = len(self.weights), 1
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        model = cls.from_table(spark.read.parquet(f"{path}/weights"), meta["name"])
        order = meta.get("features") or model.features
        model.weights = {f: model.weights[f] for f in order}
        model.metadata = meta
        if meta.get("input_dim") != len(model.weights):
            raise ValueError("stored metadata does not match the stored weights")
        return model


def save_coefficients(spark: SparkSession, coefs: DataFrame, path: str, name: str, features: Sequence[str]) -> None:
    """Write fitted long coefficients (term, coefficient) as a stored model with metadata."""
    coefs.select(F.lit(name).alias("model"), "term", F.col("coefficient").alias("weight")).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/weights")
    meta = {"name": name, "input_dim": len(features), "output_dim": 1, "features": list(features)}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")


# ---------------------------------------------------------------- dense network


@dataclass
class DenseNetwork:
    """Dense layers with optional ReLU; inputs are standardised with stored means and deviations."""

    features: list[str]
    layers: list[tuple[np.ndarray, np.ndarray]]
    mean: np.ndarray
    std: np.ndarray
    activation: str | None = None
    history: list[tuple[int, float]] = field(default_factory=list)

    def prediction(self) -> Column:
        """Forward pass with dropout off, as Column expressions (runs in the JVM)."""
        xs = [(F.col(f) - F.lit(float(m))) / F.lit(float(s)) for f, m, s in zip(self.features, self.mean, self.std)]
        layers = self.layers
        if self.activation is None:
            # Layers without activation are one weighted sum; nested, they would repeat the inputs for every path.
            w, b = layers[0]
            for more, shift in layers[1:]:
                w, b = w @ more, b @ more + shift
            layers = [(w, b)]
        for li, (w, b) in enumerate(layers):
            nxt = []
            for o in range(w.shape[1]):
                e = F.lit(float(b[o]))
                for i, x in enumerate(xs):
                    e = e + F.lit(float(w[i, o])) * x
                if self.activation == "relu" and li < len(layers) - 1:
                    e = F.greatest(e, F.lit(0.0))
                nxt.append(e)
            xs = nxt
        return xs[0]

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Layer sizes, weights, input scaling and history as one JSON line."""
        stored = {
            "features": self.features,
            "layer_sizes": [len(self.features), *[len(b) for _, b in self.layers]],
            "parameters": _flatten(self.layers).tolist(),
            "mean": self.mean.tolist(),
            "std": self.std.tolist(),
            "activation": self.activation,
            "history": self.history,
        }
        spark.createDataFrame([(json.dumps(stored),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DenseNetwork":
        stored = json.loads(spark.read.text(path).first()["value"])
        layers = _unflatten(np.array(stored["parameters"]), stored["layer_sizes"])
        history = [(int(epoch), float(loss)) for epoch, loss in stored["history"]]
        return cls(stored["features"], layers, np.array(stored["mean"]), np.array(stored["std"]), stored["activation"], history)


def _init_layers(dims: Sequence[int], rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    layers = []
    for a, b in zip(dims[:-1], dims[1:]):
        bound = 1.0 / math.sqrt(a)
        layers.append((rng.uniform(-bound, bound, (a, b)), rng.uniform(-bound, bound, b)))
    return layers


def _flatten(layers) -> np.ndarray:
    """Weights and biases as one vector; leading axes, for several copies of the network, stay."""
    parts = [part for w, b in layers for part in (w.reshape(*w.shape[:-2], -1), b)]
    return np.concatenate(parts, axis=-1)


def _unflatten(vec: np.ndarray, dims: Sequence[int]):
    out, k = [], 0
    for a, b in zip(dims[:-1], dims[1:]):
        w = vec[..., k : k + a * b].reshape(*vec.shape[:-1], a, b)
        k += a * b
        out.append((w, vec[..., k : k + b]))
        k += b
    return out


def fit_dense_network(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (8, 6),
    epochs: int = 100,
    batch_size: int = 64,
    learning_rate: float = 0.001,
    dropout: float = 0.15,
    activation: str | None = None,
    seed: int = 1,
    row_id: Sequence[str] = ("symbol", "date_time"),
) -> DenseNetwork:
    """Train a dense network for mean squared error with Adam, in batches of ``batch_size`` rows.

    In each epoch every partition starts from the shared weights and steps through its own
    rows; the weights and Adam moments then become averages over partitions, weighted by
    rows. That is one Spark job per epoch, however many batches there are. A partition of
    more than ``COPY_ROWS`` rows trains several copies of the network side by side, each on
    batches of its own, and they are averaged in the same way. The order of rows and the
    dropout masks come from a hash of ``row_id``, epoch and layer. The loss is the mean
    squared error as seen in training.
    """
    features = list(features)
    dims = [len(features), *hidden, 1]
    data = materialize(train.select(
        F.xxhash64(*row_id).alias("_h"), F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double") for f in features]
    ))
    stats = data.agg(F.count("*").alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)], *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    mean = np.array([float(stats[f"m{i}"]) for i in range(len(features))])
    std = np.array([float(stats[f"s{i}"]) or 1.0 for i in range(len(features))])
    std[~np.isfinite(std) | (std == 0)] = 1.0
    rng = np.random.default_rng(seed)
    params = _flatten(_init_layers(dims, rng))
    state = np.concatenate([params, np.zeros(2 * len(params))])
    # Every epoch reads all rows again, so they are stored the way NumPy takes them.
    data = materialize(pack_rows(data, features, mean, std))
    copies = max(1, stats["n"] // (COPY_ROWS * max(data.rdd.getNumPartitions(), 1)))
    history: list[tuple[int, float]] = []
    steps = 0.0
    for epoch in range(epochs):
        sums = _epoch(data, state, steps, dims, dropout, epoch, batch_size, learning_rate, activation, copies)
        if not sums[-1]:
            break
        state, steps = sums[:-3] / sums[-1], steps + sums[-3] / sums[-1]
        history.append((epoch, sums[-2] / sums[-1]))
    return DenseNetwork(features, _unflatten(state[: len(params)], dims), mean, std, activation, history)


def pack_rows(data: DataFrame, features: Sequence[str], mean: np.ndarray, std: np.ndarray) -> DataFrame:
    """Some thousand rows in each: hashes ``h``, labels ``y`` and standardised ``features`` ``x``, as packed numbers of 8 bytes."""
    features = list(features)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = (pdf[features].to_numpy(dtype=float) - mean) / std
            yield pd.DataFrame({"h": [pdf["_h"].to_numpy().tobytes()], "y": [pdf["_y"].to_numpy(dtype=float).tobytes()], "x": [x.tobytes()]})

    return data.mapInPandas(pack, "h binary, y binary, x binary")


def _uniform(row_hash: np.ndarray, width: int, salt: int) -> np.ndarray:
    """Numbers in [0, 1) for each row and unit, fixed by the row's hash and the salt."""
    x = row_hash[:, None] + np.arange(1 + salt * 1024, 1 + salt * 1024 + width, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    # In place, as new arrays of this size take longer than the arithmetic.
    shifted = np.empty_like(x)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= np.right_shift(x, np.uint64(shift), out=shifted)
        x *= np.uint64(factor)
    x >>= np.uint64(11)
    return x / float(2**53)


def _loss_gradient(layers, x, y, masks, n, activation) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean squared error and sum of squared errors, for each copy of the network.

    ``x`` and ``y`` hold one batch for each copy, of which ``n`` rows count; ``masks`` the dropout factors of each hidden layer.
    """
    acts, factors = [x], []
    for li, (w, b) in enumerate(layers):
        z = acts[-1] @ w + b[:, None, :]
        if li < len(layers) - 1:
            factor = masks[li] * (z > 0) if activation == "relu" else masks[li]
            factors.append(factor)
            z = z * factor
        acts.append(z)
    err = acts[-1][..., 0] - y
    if n[-1] < err.shape[1]:
        err[-1, n[-1] :] = 0.0
    delta = (err * (2.0 / n)[:, None])[..., None]
    grads = []
    for li in range(len(layers) - 1, -1, -1):
        grads.append((acts[li].swapaxes(1, 2) @ delta, delta.sum(axis=1)))
        if li > 0:
            delta = (delta @ layers[li][0].swapaxes(1, 2)) * factors[li - 1]
    return _flatten(reversed(grads)), np.einsum("ij,ij->i", err, err)


def _epoch(data, state, steps, dims, dropout, epoch, batch_size, learning_rate, activation, copies) -> np.ndarray:
    """Sums over all copies of the network, weighted by rows: weights, both Adam moments, steps; then loss and rows."""
    size = len(state) // 3
    b1, b2, eps = 0.9, 0.999, 1e-8

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params, m, v = (np.tile(state[i * size : (i + 1) * size], (copies, 1)) for i in range(3))
        step, loss, rows = np.full(copies, float(steps)), 0.0, np.zeros(copies)
        for packed in (row for batch in batches for row in batch.itertuples(index=False)):
            h = np.frombuffer(packed.h, np.uint64)
            order = np.argsort(_uniform(h, 1, 1_000_000 + epoch)[:, 0])
            total, h = len(h), h[order]
            # Filled up with zeros to whole batches; only the last one is short.
            full = -(-total // batch_size)
            x, y = np.zeros((full * batch_size, dims[0])), np.zeros(full * batch_size)
            x[:total] = np.frombuffer(packed.x).reshape(total, dims[0])[order]
            y[:total] = np.frombuffer(packed.y)[order]
            x, y = x.reshape(full, batch_size, -1), y.reshape(full, batch_size)
            masks = []
            for li, width in enumerate(dims[1:-1]):
                mask = np.zeros((full * batch_size, width))
                mask[:total] = (_uniform(h, width, epoch * (len(dims) - 1) + li) >= dropout) / (1.0 - dropout)
                masks.append(mask.reshape(full, batch_size, width))
            counts = np.full(full, batch_size)
            counts[-1:] = total - (full - 1) * batch_size
            for i in range(0, full, copies):
                now = slice(i, i + copies)
                n = counts[now]
                used = slice(0, len(n))
                g, err = _loss_gradient(_unflatten(params[used], dims), x[now], y[now], [mask[now] for mask in masks], n, activation)
                step[used] += 1
                m[used] = b1 * m[used] + (1 - b1) * g
                v[used] = b2 * v[used] + (1 - b2) * g * g
                at = step[used, None]
                params[used] -= learning_rate * (m[used] / (1 - b1**at)) / (np.sqrt(v[used] / (1 - b2**at)) + eps)
                loss += err.sum()
                rows[used] += n
        if rows.any():
            sums = np.concatenate([rows @ params, rows @ m, rows @ v, [rows @ (step - steps), loss, rows.sum()]])
            yield pd.DataFrame({"i": np.arange(len(sums)), "x": sums})

    found = data.mapInPandas(part, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    sums = np.zeros(3 * size + 3)
    for row in found:
        sums[row["i"]] = row["x"]
    return sums
