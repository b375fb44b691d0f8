"""Named jobs that compute bar features and their intermediates over the clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.scalar import safe_div
from barwise.operators.features import FEATURE_NAMES, add_features, drop_incomplete
from barwise.operators.labels import candle_direction
from barwise.operators.series import row_index as index_rows
from barwise.operators.long_windows import Rolling
from barwise.operators.own_features import Earlier, Formula, OwnFeatures
from barwise.plans.common import BAR_OUT, clean, complete_rows, features_of, indexed_bars, preset_features
from barwise.session import new_run_dir
from barwise.sources.bars import filter_traded as keep_traded
from barwise.sources.bars import quarantine_bad_bars as judge_lines
from barwise.sources.bars import clean_bars, raw_bar_lines, read_bars as type_lines, require_ohlcv as check_ohlcv
from barwise.sources.bars import parse_time, select_range as bars_in_range
from barwise.sources.sinks import write_bar_table


def _select(spark, data_dir, cols: dict[str, str] | list[str]) -> DataFrame:
    mapping = cols if isinstance(cols, dict) else {c: c for c in cols}
    df = features_of(spark, data_dir, list(dict.fromkeys(mapping.values())))
    return df.select("symbol", "date_time", *[F.col(src).alias(dst) for dst, src in mapping.items()])


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume ratio to the previous bar, its 5-row mean, and log volume."""
    return _select(spark, data_dir, ["volume_chg", "5m_smoothed_volume_chg", "log_volume"])


def stochastic_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast and slow stochastic oscillators over 15 rows, centred on zero."""
    return _select(spark, data_dir, ["fso", "sso"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-row relative strength index of one-row returns, centred on zero."""
    return _select(spark, data_dir, ["rsi"])


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal line and divergence from adjusted exponential means of close."""
    return _select(spark, data_dir, ["macd_line", "signal", "divergence"])


def true_range_and_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range without absolute values and the directional movements of each bar."""
    return _select(spark, data_dir, ["true_range", "plus_dm", "minus_dm"])


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed directional indicators and the directional index of the 15-row scheme."""
    return _select(spark, data_dir, ["plus_di", "minus_di", "dx"])


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index: seeded dx, then a recursive mean with alpha 1/15."""
    return _select(spark, data_dir, ["adx"])


def ewm_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponentially weighted means of close for spans 12 and 26 over all history."""
    return _select(spark, data_dir, ["ewm_12", "ewm_26"])


def ewm_recursive_dx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive exponential mean (alpha 1/15, at least 15 values) of the seeded dx series."""
    return _select(spark, data_dir, ["ewm_dx"])


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume: running sum of volume signed by the one-row close change."""
    return _select(spark, data_dir, ["obv"])


def bar_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close against the same bar's high, low and open, in basis points."""
    return _select(spark, data_dir, ["close_to_high", "close_to_low", "close_to_open"])


def price_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close against the close 1, 15 and 60 rows back, in basis points."""
    return _select(spark, data_dir, ["1m_price_chg", "15m_price_chg", "60m_price_chg"])


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of close and volume over the last 15 and 60 rows."""
    return _select(spark, data_dir, ["15m_z_price", "15m_z_volume", "60m_z_price", "60m_z_volume"])


def drawdown_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close against the highest high and lowest low of the last 15 and 60 rows, in basis points."""
    return _select(spark, data_dir, ["15m_draw_down", "15m_draw_up", "60m_draw_down", "60m_draw_up"])


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of one-row returns over 15 and 60 rows, as raw ratios."""
    return _select(spark, data_dir, ["15m_chg_std", "60m_chg_std"])


def close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged close, one-row difference and one-row percentage change of close."""
    return _select(spark, data_dir, ["prev_close", "close_diff", "close_pct"])


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean, sum, min, max and sample deviation of close over 15 and 60 rows."""
    names = [f"{s}_{n}" for n in (15, 60) for s in ("mean", "sum", "min", "max", "std")]
    return _select(spark, data_dir, names)


def macd_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover signal of the MACD divergence: +1 turning up through zero, -1 down, else 0."""
    return _select(spark, data_dir, {"signal": "crossover"})


def build_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All 25 features per symbol over clean bars, incomplete rows dropped, written and read back.

    The table is written below the checkpoint folder unless ``out_path`` is given,
    partitioned by symbol and sorted by time inside each file, so that readers of a
    symbol or time range skip the rest.
    """
    path = out_path or f"{new_run_dir(spark, 'build_feature_table')}/features"
    table = complete_rows(spark, data_dir).select(*BAR_OUT, *FEATURE_NAMES)
    table.sortWithinPartitions("symbol", "date_time").write.mode("overwrite").partitionBy("symbol").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def feature_table_by_day(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature table written in one partition per symbol and day, so that readers of some days skip the rest.

    Features still run over each symbol's whole series.
    """
    path = out_path or f"{new_run_dir(spark, 'feature_table_by_day')}/features"
    table = complete_rows(spark, data_dir).select("symbol", F.to_date("date_time").alias("date"), *BAR_OUT[1:], *FEATURE_NAMES)
    write_bar_table(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def add_small8_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small8 preset, requested with a repeat of its first name, added to every clean bar."""
    names = preset_features(spark, data_dir, "small8")
    bars = indexed_bars(spark, data_dir).select(*BAR_OUT, "t")
    return add_features(bars, [*names, names[0]])


def drop_incomplete_core13(spark: SparkSession, data_dir: str) -> DataFrame:
    """core13 features added to every clean bar, then rows with any null dropped."""
    names = preset_features(spark, data_dir, "core13")
    bars = indexed_bars(spark, data_dir).select(*BAR_OUT, "t")
    return drop_incomplete(add_features(bars, names))


def first_complete_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` complete feature rows of each symbol (the window shown in feature charts)."""
    rows = index_rows(complete_rows(spark, data_dir).drop("t"), out="u")
    return rows.where(F.col("u") < n).select("symbol", "date_time", "close", "macd")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of each clean bar within its symbol."""
    return index_rows(clean(spark, data_dir)).select("symbol", "date_time", "t")


def candlestick_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready candles: capitalised bar columns and the candle colour."""
    bars = clean(spark, data_dir)
    return bars.select(
        "symbol",
        F.col("date_time").alias("Date"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("volume").alias("Volume"),
        candle_direction().alias("direction"),
    )


def filter_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar lines with volume strictly above zero, repeats kept."""
    return keep_traded(raw_bar_lines(spark, data_dir))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar line typed, with the symbol from the file name."""
    return type_lines(raw_bar_lines(spark, data_dir))


def require_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with date_time parsed, after checking the six bar columns exist."""
    raw = raw_bar_lines(spark, data_dir)
    return check_ohlcv(raw.withColumn("date_time", parse_time("date_time")))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with the first bar rule it breaks (or null); those that break one get a table of their own."""
    judged = judge_lines(raw_bar_lines(spark, data_dir))
    judged.where("quarantined").write.parquet(f"{new_run_dir(spark, 'quarantine_bad_bars')}/quarantine")
    return judged.select("source_file", "line_no", "ingested_at", "quarantined", "reason")


def select_range(spark: SparkSession, data_dir: str, symbol: str | None = None, start_date=None, end_date=None) -> DataFrame:
    """Clean bars of one symbol between two dates (default: the 180 days up to its last date).

    Without a symbol, the symbol with the most clean bars is used (ties by name).
    """
    bars = clean(spark, data_dir)
    if symbol is None:
        top = bars.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()
        if top is None:
            return bars.select(*BAR_OUT).limit(0)
        symbol = top["symbol"]
    # The symbol comes from the file name, so filter the file name first: a prefix
    # test the Parquet scan evaluates, keeping every file of the symbol and few others.
    file = F.col("source_file")
    lines = raw_bar_lines(spark, data_dir).where(file.startswith(f"{symbol}_") | file.contains(f"/{symbol}_"))
    return bars_in_range(clean_bars(lines), symbol, start_date, end_date).select(*BAR_OUT)


def swing_features() -> OwnFeatures:
    """How far the hour's range is from its usual width, how that turns, and the day's highest strength index."""
    own = OwnFeatures()
    own.register("swing", Formula(("60m_draw_up", "60m_draw_down"), lambda up, down: up - down))
    own.register("swing_mean", Rolling("mean", "swing", 240))
    own.register("swing_std", Rolling("std", "swing", 240))
    own.register("swing_score", Formula(("swing", "swing_mean", "swing_std"), lambda x, mean, std: safe_div(x - mean, std)))
    own.register("swing_before", Earlier("swing_score", 5))
    own.register("swing_turn", Formula(("swing_score", "swing_before"), lambda now, before: now - before))
    own.register("rsi_peak", Rolling("max", "rsi", 1440))
    return own


def own_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two of the swing features next to the directional index, for every clean bar."""
    found = swing_features().add_to(indexed_bars(spark, data_dir), ["swing_turn", "rsi_peak", "adx"])
    return found.select("symbol", "date_time", "swing_turn", "rsi_peak", "adx")
