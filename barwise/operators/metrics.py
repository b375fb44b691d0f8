"""Evaluation and exploration aggregates.

Every metric is one partial-plus-final aggregate (map-side combine), grouped by
optional keys. Correlations are guarded: covar_samp / (stddev_samp * stddev_samp)
through ``try_divide``, so a constant column gives null instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.moments import correlations, moments, unpacked

METRICS = ("count", "sign_accuracy", "correlation", "mse")


def guarded_corr(a: Column, b: Column) -> Column:
    """Sample Pearson correlation over rows where both are present; null if either is constant."""
    both = a.isNotNull() & b.isNotNull()
    a2, b2 = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_samp(a2, b2), F.stddev_samp(a2) * F.stddev_samp(b2))


def _metric_exprs(y: Column, p: Column, cond: Column | None = None, prefix: str = "") -> list[Column]:
    if cond is not None:
        y, p = F.when(cond, y), F.when(cond, p)
        n = F.count_if(cond)
    else:
        n = F.count(F.lit(1))
    scored = F.count(p) > 0
    return [
        n.alias(f"{prefix}count"),
        F.when(scored, F.try_divide(F.count_if(F.signum(p) == F.signum(y)), n)).alias(f"{prefix}sign_accuracy"),
        guarded_corr(y, p).alias(f"{prefix}correlation"),
        F.when(scored, F.try_divide(F.sum(F.pow(p - y, 2)), n)).alias(f"{prefix}mse"),
    ]


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction", keys: Sequence[str] = ()) -> DataFrame:
    """count, sign_accuracy (zero is its own sign), correlation and mse (over all rows)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*keys).agg(*_metric_exprs(y, p))


def evaluate_splits(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    split: str = "split",
    keys: Sequence[str] = (),
    splits: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """The four metrics per split side by side (``train_count`` ...), in one pass over the rows."""
    y, p = F.col(label), F.col(prediction)
    exprs = []
    for s in splits:
        exprs += _metric_exprs(y, p, F.col(split) == s, prefix=f"{s}_")
    return df.groupBy(*keys).agg(*exprs)


def metrics_long(wide: DataFrame, id_col: str, splits: Sequence[str] | None = ("train", "test")) -> DataFrame:
    """Unpivot metric columns to (id, split, metric, value) rows."""
    cols = []
    for s in splits or [None]:
        for m in METRICS:
            name = f"{s}_{m}" if s else m
            cols.append(
                F.struct(
                    F.lit(s).cast("string").alias("split"), F.lit(m).alias("metric"), F.col(name).cast("double").alias("value")
                )
            )
    return wide.select(id_col, F.explode(F.array(*cols)).alias("_m")).select(id_col, "_m.split", "_m.metric", "_m.value")


def compare_side_by_side(long: DataFrame, id_col: str, ids: Sequence[str], row_cols: Sequence[str]) -> DataFrame:
    """One row per ``row_cols`` value, one column per id (a pivot with a fixed id list)."""
    return long.groupBy(*row_cols).pivot(id_col, list(ids)).agg(F.first("value"))


def return_histogram(df: DataFrame, value: str, keys: Sequence[str] = ("symbol",), bins: int = 200) -> DataFrame:
    """Equal-width histogram between the minimum and maximum of ``value`` per key; empty bins are listed.

    Bin b (1-based) covers [lo + (b-1) w, lo + b w), the last bin also holds the
    maximum. With lo = hi every value falls in bin 1.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    v = F.col(value)
    lo, hi = F.col("_lo"), F.col("_hi")
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.width_bucket(v, lo, hi, F.lit(bins)), F.lit(bins)))
    counts = vals.join(bounds, keys).groupBy(*keys, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / F.lit(float(bins))
    grid = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        *keys,
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
    )
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Absolute Pearson correlation of every ordered pair of ``columns``, per key, as long rows.

    Rows where any of the columns is missing are left out. One pass gives the moments of
    all columns, however many there are. A constant column has null correlations.

    Output: (keys, feature_a, feature_b, abs_corr) for all len(columns)**2 pairs.
    """
    keys, names = list(keys), list(columns)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, row), found in zip(batch.iterrows(), unpacked(batch)):
                k = len(names)
                yield pd.DataFrame({
                    **{key: [row[key]] * k**2 for key in keys}, "feature_a": np.repeat(names, k), "feature_b": np.tile(names, k),
                    "abs_corr": np.abs(correlations(found)).ravel(),
                })

    fields = T.StructType([df.schema[key] for key in keys]).add("feature_a", "string").add("feature_b", "string").add("abs_corr", "double")
    found = moments(df, names, keys).mapInPandas(pairs, fields)
    return found.withColumn("abs_corr", F.nanvl("abs_corr", F.lit(None)))


def exact_median(df: DataFrame, value: str, keys: Sequence[str], out: str = "median") -> DataFrame:
    """Median of ``value`` per group (mean of the middle two if even), for groups of any size.

    Approximate quantiles just below and above the middle frame it; rows below the frame
    are counted, and only the few distinct values inside are put in order.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    frame = rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.percentile_approx("_v", [0.499, 0.501], 10_000).alias("_q"))
    framed = rows.join(frame, keys).where(F.col("_v") <= F.col("_q")[1])
    below = F.col("_v") < F.col("_q")[0]
    # All rows below the frame fall into one group with a null value.
    counts = framed.groupBy(*keys, "_n", F.when(~below, F.col("_v")).alias("_v")).agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")))
    placed = counts.withColumn("_end", upto).withColumn("_start", F.col("_end") - F.col("_c"))
    middle = lambda rank: F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("_v")))
    return placed.groupBy(*keys).agg(((middle(F.expr("(_n - 1) div 2")) + middle(F.expr("_n div 2"))) / 2).alias(out))


def redundant_pairs(matrix: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Unordered pairs (feature_a < feature_b) with abs_corr at or above the threshold."""
    return matrix.where((F.col("feature_a") < F.col("feature_b")) & (F.col("abs_corr") >= threshold))


def global_rank(df: DataFrame, order: Sequence[str], out: str = "rank") -> DataFrame:
    """Dense 0-based rank of every row by ``order`` (which must be unique), without a single-task window.

    Rows are range-partitioned on the order (sampled boundaries, so even a value held
    by many rows is split by the remaining order columns) and sorted inside each
    partition; ``monotonically_increasing_id`` then numbers rows within a partition.
    The partitioned rows are checkpointed so that the per-partition counts and the
    rows agree, and the counts' running totals are joined back as offsets.
    """
    spark = df.sparkSession
    from barwise.session import checkpoint_root

    checkpoint_root(spark)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_within", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_off") + F.col("_within")).drop(
        "_mid", "_part", "_within", "_off"
    )


def binned_predictions(
    scored: DataFrame,
    chunk_size: int = 2500,
    actual: str = "label",
    prediction: str = "prediction",
    tie_order: Sequence[str] = ("symbol", "date_time"),
) -> DataFrame:
    """Sort by the actual value (ties by ``tie_order``), cut into fixed-size chunks, average both columns.

    The short last chunk is kept. Unlike ``ntile`` the chunk size, not the count, is fixed.
    """
    ranked = global_rank(scored.select(actual, prediction, *tie_order), [actual, *tie_order], out="_rank")
    return ranked.groupBy(F.floor(F.col("_rank") / chunk_size).cast("bigint").alias("chunk")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(actual).alias("mean_actual"), F.avg(prediction).alias("mean_prediction")
    )


def quantile_edges(df: DataFrame, value: str, bins: int = 200, accuracy: int = 10000) -> list[float]:
    """Approximate quantiles k / bins (k = 1 .. bins-1) of ``value``: a fixed-size summary of the column."""
    probs = [k / bins for k in range(1, bins)]
    row = df.agg(F.percentile_approx(value, probs, accuracy).alias("q")).first()
    return [float(x) for x in (row["q"] or [])]


def approx_binned_predictions(
    scored: DataFrame, bins: int = 200, actual: str = "label", prediction: str = "prediction", accuracy: int = 10000
) -> DataFrame:
    """Prediction curve over label-quantile bins with approximate edges; empty bins are left out.

    The edges are one fixed-size array (bins - 1 numbers) computed by a single
    aggregate; each row's bin is the number of edges at or below its label.
    """
    edges = quantile_edges(scored, actual, bins, accuracy)
    arr = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast(T.ArrayType(T.DoubleType()))
    y = F.col(actual)
    b = F.size(F.filter(arr, lambda e: e <= y))
    return scored.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(actual).alias("mean_actual"), F.avg(prediction).alias("mean_prediction")
    )


def prediction_extents(scored: DataFrame, actual: str = "label", prediction: str = "prediction") -> DataFrame:
    """Minimum and maximum of prediction and actual: the axes of a prediction scatter."""
    return scored.agg(
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
        F.min(actual).alias("min_actual"),
        F.max(actual).alias("max_actual"),
    )


def series_span(df: DataFrame, keys: Sequence[str], order: str = "date_time") -> DataFrame:
    """Row count with first and last time per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(order).alias("first_time"), F.max(order).alias("last_time")
    )


