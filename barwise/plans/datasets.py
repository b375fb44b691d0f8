"""Named jobs for labels, splits, scoring, evaluation and data exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.features import FEATURE_NAMES, feature_frame
from barwise.operators.labels import (
    chronological_split as split_rows,
    forward_direction as direction_labels,
    forward_returns_long,
    signal_metrics,
)
from barwise.operators.metrics import (
    METRICS,
    approx_binned_predictions as approx_curve,
    binned_predictions as chunk_curve,
    compare_side_by_side,
    correlation_matrix,
    evaluate,
    evaluate_splits as split_metrics,
    metrics_long,
    prediction_extents as extents,
    redundant_pairs,
    return_histogram as histogram,
    series_span as span,
)
from barwise.operators.series import row_index
from barwise.plans.common import clean, complete_rows, indexed_bars, indexed_complete_rows, labelled_size, rows_for_models, scored_linear
from barwise.sources.bars import explore_bar_data as explore_lines
from barwise.sources.bars import file_inventory as inventory
from barwise.sources.bars import raw_bar_lines
from barwise.sources.tables import read_table
from barwise.sources.trades import dedupe_trades, read_trades

HEADLINE_MODEL = "lin_core13_h10"
STORED_MODELS = ("lin_core13_h10", "lin_small8_h1")


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward return in bps over 1, 5 and 10 complete rows, one row per (row, horizon)."""
    rows = indexed_complete_rows(spark, data_dir, (), {"close": (1, 5, 10)})
    return forward_returns_long(rows, (1, 5, 10)).select("symbol", "date_time", "horizon", "fwd_chg")


def forward_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of the close move 1, 10 and 60 bars ahead of every clean bar."""
    bars = row_index(clean(spark, data_dir))
    return direction_labels(bars, (1, 10, 60)).select("symbol", "date_time", "sign_1", "sign_10", "sign_60")


def _split_h1(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = indexed_complete_rows(spark, data_dir, (), {"close": (1,)})
    lab = forward_returns_long(rows, (1,))
    return split_rows(lab, 0.6, pos="u", sizes=labelled_size(1))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test membership of the h = 1 labelled rows: first floor(0.6 n) rows of a symbol train."""
    return _split_h1(spark, data_dir).select("symbol", "date_time", "split")


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last time per symbol and split of the h = 1 labelled rows."""
    return span(_split_h1(spark, data_dir), ["symbol", "split"])


def score_linear(spark: SparkSession, data_dir: str, model: str = HEADLINE_MODEL) -> DataFrame:
    """Labelled rows scored with a stored linear model, with their split."""
    return scored_linear(spark, data_dir, model)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sign accuracy, correlation and mse of the stored model over all scored rows."""
    return evaluate(scored_linear(spark, data_dir, HEADLINE_MODEL))


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics for train and test side by side."""
    return split_metrics(scored_linear(spark, data_dir, HEADLINE_MODEL))


def binned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sorted by label cut into chunks of 2,500: mean label and mean prediction per chunk."""
    return chunk_curve(scored_linear(spark, data_dir, HEADLINE_MODEL), 2500)


def approx_binned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction curve over about 200 approximate label-quantile bins."""
    return approx_curve(scored_linear(spark, data_dir, HEADLINE_MODEL), 200)


def prediction_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of prediction and label over the scored rows."""
    return extents(scored_linear(spark, data_dir, HEADLINE_MODEL))


def _stored_model_metrics(spark: SparkSession, data_dir: str, with_splits: bool) -> DataFrame:
    parts = []
    base = rows_for_models(spark, data_dir, STORED_MODELS)
    for name in STORED_MODELS:
        scored = scored_linear(spark, data_dir, name, base)
        m = split_metrics(scored) if with_splits else evaluate(scored)
        parts.append(m.withColumn("experiment", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric, one column per stored model, pooled over both splits."""
    wide = _stored_model_metrics(spark, data_dir, with_splits=False)
    long = metrics_long(wide, "experiment", splits=None)
    table = compare_side_by_side(long, "experiment", STORED_MODELS, ["metric"])
    order = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    return table.orderBy(order).select("metric", *STORED_MODELS)


def summarize_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (split, metric), one column per stored model."""
    wide = _stored_model_metrics(spark, data_dir, with_splits=True)
    long = metrics_long(wide, "experiment")
    return compare_side_by_side(long, "experiment", STORED_MODELS, ["split", "metric"]).select(
        "split", "metric", *STORED_MODELS
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-bin histogram of one-row close returns in bps, per symbol."""
    rows = feature_frame(clean(spark, data_dir), ["1m_price_chg"])
    return histogram(rows, "1m_price_chg", ["symbol"], 200)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of the 25 features over complete rows, per symbol."""
    return correlation_matrix(complete_rows(spark, data_dir), FEATURE_NAMES, ["symbol"])


def feature_correlation_study(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pooled absolute correlation of every ordered feature pair, flagging redundant pairs."""
    m = correlation_matrix(complete_rows(spark, data_dir), FEATURE_NAMES)
    flag = (F.col("feature_a") != F.col("feature_b")) & F.coalesce(F.col("abs_corr") >= threshold, F.lit(False))
    return m.withColumn("redundant", flag)


def redundant_features(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Distinct feature pairs whose pooled absolute correlation is at least the threshold."""
    return redundant_pairs(correlation_matrix(complete_rows(spark, data_dir), FEATURE_NAMES), threshold)


def macd_crossover_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the MACD 12/26/9 crossover fires and how often it is right 1, 10 and 60 bars ahead.

    Bars keep zero-volume minutes. Plan: the feature pass (one exchange on
    (symbol, block)), a position join for the three look-ahead closes, and one
    partial-plus-final aggregate per (symbol, horizon).
    """
    bars = indexed_bars(spark, data_dir, traded_only=False)
    sig = feature_frame(bars, ["crossover"])
    lab = direction_labels(sig, (1, 10, 60), prefix="y_")
    return signal_metrics(lab, "crossover", {1: "y_1", 10: "y_10", 60: "y_60"}).select(
        "symbol", "horizon", "n_rows", "prediction_frequency", "prediction_accuracy", "strict_accuracy"
    )


def explore_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: files, raw lines, traded lines, clean bars and the clean time range."""
    return explore_lines(raw_bar_lines(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar file: lines, distinct minutes, time range and number of loads."""
    return inventory(raw_bar_lines(spark, data_dir))


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed symbol, clean bars and distinct trades outside its listing period.

    The listing table holds one row per pair; adaptive execution broadcasts it when
    its measured size is below the broadcast threshold and shuffles otherwise.
    """
    listing = read_table(spark, data_dir, "symbols").select("symbol", "listed_at", "delisted_at")

    def outside(t):
        return (t < F.col("listed_at")) | (F.col("delisted_at").isNotNull() & (t >= F.col("delisted_at")))

    bars = clean(spark, data_dir).join(listing, "symbol").where(outside(F.col("date_time")))
    bar_n = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_outside"))
    # Copies of a trade share its time, so the few trades outside are found before copies are removed.
    trades = dedupe_trades(read_trades(spark, data_dir).join(listing, "symbol").where(outside(F.col("ts"))))
    trade_n = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades_outside"))
    return (
        listing.select("symbol")
        .join(bar_n, "symbol", "left")
        .join(trade_n, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("bars_outside", F.lit(0)).cast("bigint").alias("bars_outside"),
            F.coalesce("trades_outside", F.lit(0)).cast("bigint").alias("trades_outside"),
        )
    )
