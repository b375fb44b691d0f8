"""Experiments that test whether another way to fit or feed the linear model forecasts better."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.scalar import bps, safe_div
from barwise.operators.asof import last_before
from barwise.operators.backtest import daily_balances
from barwise.operators.features import FEATURE_NAMES
from barwise.operators.labels import chronological_split, forward_direction, forward_return, lead_values
from barwise.operators.long_windows import Rolling, exponential_means
from barwise.operators.metrics import evaluate, evaluate_splits, exact_median
from barwise.operators.models import weighted_sum
from barwise.operators.moments import merged, moments, solve
from barwise.operators.own_features import Earlier, Formula, OwnFeatures
from barwise.operators.series import store_indexed
from barwise.operators.walk_forward import models_by_day
from barwise.plans.common import clean, indexed_bars, indexed_complete_rows, labelled_rows, preset_features, scored_linear
from barwise.session import materialize
from barwise.sources.trades import read_trades

HORIZON = 10
METRICS = ("sign_accuracy", "correlation", "mse")


def with_outcomes(rows: DataFrame, horizon: int, known: bool = False) -> DataFrame:
    """``rows`` (with positions ``u``) that have a row ``horizon`` positions later: its return ``label`` and, if asked, its date ``known``."""
    rows = forward_return(rows, horizon, label="label")
    if not known:
        return rows
    return lead_values(rows, "date_time", [horizon], pos="u", prefix="_at_").withColumn("known", F.to_date(f"_at_{horizon}")).drop(f"_at_{horizon}")


def first_test_times(rows: DataFrame, ratio: float = 0.6) -> DataFrame:
    """The time ``_start`` of each symbol's first test row; only the times of ``rows`` are numbered for it."""
    times = store_indexed(rows.select("symbol", "date_time"), out="u")
    times = chronological_split(times, ratio, sizes=F.col("u_rows"))
    return materialize(times.groupBy("symbol").agg(F.min(F.when(F.col("split") == "test", F.col("date_time"))).alias("_start")))


def split_by_time(rows: DataFrame, ratio: float = 0.6) -> DataFrame:
    """``chronological_split`` of rows without positions, by each symbol's first test time."""
    return rows.join(first_test_times(rows, ratio), "symbol").withColumn("split", F.when(F.col("date_time") >= F.col("_start"), "test").otherwise("train")).drop("_start")


def walk_forward_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every day by a model refitted on all that was known before it, per symbol.

    A row trains once its outcome, ten rows later, is dated before the day. Days with
    fewer than 100 such rows are left out.
    """
    features = preset_features(spark, data_dir, "core13")
    base = indexed_complete_rows(spark, data_dir, features, {"close": [HORIZON], "date_time": [HORIZON]})
    rows = with_outcomes(base, HORIZON, known=True).withColumn("date", F.to_date("date_time")).select("symbol", "date", "known", "label", *features)
    models = materialize(models_by_day(rows, "label", features))
    scored = rows.join(models, ["symbol", "date"]).withColumn("prediction", weighted_sum(F.col("weights"), features))
    found = evaluate(scored, keys=["symbol", "date", "train_count"])
    return found.select("symbol", "date", "train_count", F.col("count").alias("test_count"), *METRICS)


def segmented_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate models for day and night, and for busy and quiet minutes, next to one model per symbol.

    The train rows are read once: their moments by session and volume together add up to
    those of each grouping and of the whole symbol.
    """
    features = preset_features(spark, data_dir, "core13")
    rows = labelled_rows(spark, data_dir, HORIZON, list(dict.fromkeys([*features, "volume"])))
    middle = materialize(exact_median(rows.where("split = 'train'"), "volume", ["symbol"]))
    day = F.hour("date_time").between(8, 19)
    busy = F.coalesce(F.col("volume") > F.col("median"), F.lit(False))
    rows = rows.join(middle, "symbol", "left").select(
        "symbol", "split", "label", *features,
        F.when(day, "day").otherwise("night").alias("session"), F.when(busy, "busy").otherwise("quiet").alias("activity"),
    )

    def grouped(df: DataFrame, *more: Column) -> DataFrame:
        kinds = [F.struct(F.lit("session").alias("grouping"), F.col("session").alias("segment")), F.struct(F.lit("volume").alias("grouping"), F.col("activity").alias("segment"))]
        return df.select("*", F.explode(F.array(*kinds, *more)).alias("_g")).select("*", "_g.*").drop("_g", "session", "activity")

    cells = moments(rows.where("split = 'train'"), ["label", *features], ["symbol", "session", "activity"])
    whole = F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("segment"))
    models = materialize(solve(merged(grouped(cells, whole), ["symbol", "grouping", "segment"]), ["symbol", "grouping", "segment"]))
    own = models.where("grouping <> 'all'").drop("n").withColumnRenamed("weights", "own")
    shared = models.where("grouping = 'all'").select("symbol", F.col("weights").alias("shared"))
    scored = grouped(rows).join(own, ["symbol", "grouping", "segment"], "left").join(shared, "symbol", "left")
    test = F.col("split") == "test"
    metrics = []
    for model in ("own", "shared"):
        prediction = F.when(test, weighted_sum(F.col(model), features))
        right = F.when(prediction.isNotNull(), (F.signum(prediction) == F.signum("label")).cast("double"))
        metrics += [F.avg(right).alias(f"{model}_sign_accuracy"), F.avg(F.pow(prediction - F.col("label"), 2)).alias(f"{model}_mse")]
    counts = [F.count_if(F.col("split") == split).alias(f"{split}_count") for split in ("train", "test")]
    return scored.groupBy("symbol", "grouping", "segment").agg(*counts, *metrics)


def compare_fits(rows: DataFrame, features: Sequence[str], fits: dict[str, DataFrame], train_mse: bool = False) -> DataFrame:
    """Counts of each symbol's splits, and each fit's metrics on its test rows (``{fit}_{metric}``).

    ``fits``: weights per symbol, intercept first, for ``features``. ``train_mse`` adds the
    error on the train rows.
    """
    table = rows.groupBy("symbol").agg(*[F.count_if(F.col("split") == split).alias(f"{split}_count") for split in ("train", "test")])
    for name, weights in fits.items():
        scored = rows.join(materialize(weights), "symbol").withColumn("prediction", weighted_sum(F.col("weights"), features))
        found = evaluate_splits(scored, keys=["symbol"])
        shown = {"train_mse": f"{name}_train_mse"} if train_mse else {}
        shown |= {f"test_{m}": f"{name}_{m}" for m in METRICS}
        table = table.join(found.select("symbol", *[F.col(m).alias(out) for m, out in shown.items()]), "symbol", "left")
    return table


def market_feature_experiment(spark: SparkSession, data_dir: str, leader: str = "KORAVIUSDT") -> DataFrame:
    """Whether the last day's move of the leading pair improves the linear forecast of the others.

    The leader's price at a minute's end is that of its last trade before it.
    """
    features = preset_features(spark, data_dir, "core13")
    rows = with_outcomes(indexed_complete_rows(spark, data_dir, features, {"close": [HORIZON]}), HORIZON).where(F.col("symbol") != leader)
    rows = rows.select("symbol", "date_time", "label", *features)
    ends = materialize(rows.select((F.col("date_time") + F.expr("interval 1 minute")).alias("end")).distinct())
    ends = ends.select("end", (F.col("end") - F.expr("interval 1 day")).alias("day_before"))
    trades = read_trades(spark, data_dir).where(F.col("symbol") == leader).select(F.col("ts").cast("timestamp_ntz").alias("ts"), "trade_id", "price")
    asked = ends.select(F.explode(F.array("end", "day_before")).alias("at")).distinct()
    prices = materialize(last_before(asked, trades, "price", tie=["trade_id"]))
    now, before = prices.select(F.col("at").alias("end"), F.col("price").alias("now")), prices.select(F.col("at").alias("day_before"), F.col("price").alias("before"))
    moves = ends.join(now, "end").join(before, "day_before").select((F.col("end") - F.expr("interval 1 minute")).alias("date_time"), bps(F.col("now"), F.col("before")).alias("market_chg"))
    left = split_by_time(rows.join(materialize(moves.where("market_chg is not null")), "date_time"))
    columns = ["label", *features, "market_chg"]
    found = materialize(moments(left.where("split = 'train'"), columns, ["symbol"]))
    base = solve(found, ["symbol"], used=range(len(columns) - 1))
    base = base.withColumn("weights", F.concat("weights", F.array(F.lit(0.0))))
    market = solve(found, ["symbol"], optional=[len(columns) - 1])
    return compare_fits(left, columns[1:], {"base": base, "market": market})


def long_window_experiment(spark: SparkSession, data_dir: str, rows_back: int = 1440) -> DataFrame:
    """Whether features over the last day of bars improve the forecast, next to the same ones over an hour."""
    features = preset_features(spark, data_dir, "core13")
    own = OwnFeatures()
    for name, definition in {
        "high_of_day": Rolling("max", "high", rows_back), "low_of_day": Rolling("min", "low", rows_back), "before": Earlier("close", rows_back),
        **{f"{value}_{stat}": Rolling(stat, value, rows_back) for value in ("close", "volume") for stat in ("mean", "std")},
        "day_draw_down": Formula(("close", "high_of_day"), bps), "day_draw_up": Formula(("close", "low_of_day"), bps), "day_price_chg": Formula(("close", "before"), bps),
        "day_chg_std": Rolling("std", "close_pct", rows_back),
        **{f"day_z_{'price' if value == 'close' else value}": Formula((value, f"{value}_mean", f"{value}_std"), lambda x, mean, std: safe_div(x - mean, std)) for value in ("close", "volume")},
    }.items():
        own.register(name, definition)
    longer = [f.replace("60m_", "day_") for f in features if f.startswith("60m_")]
    # The long features go through the feature pass as columns of the bars, so that no table is joined to them.
    bars = own.add_to(indexed_bars(spark, data_dir).withColumn("place", F.col("t")), longer).withColumnRenamed("place", "t")
    base = indexed_complete_rows(spark, data_dir, [*features, *longer], {"close": [HORIZON]}, bars)
    rows = with_outcomes(base, HORIZON).select("symbol", "date_time", "label", *features, *longer).na.drop(subset=longer)
    rows = split_by_time(rows)
    columns = ["label", *features, *longer]
    found = materialize(moments(rows.where("split = 'train'"), columns, ["symbol"]))
    base = solve(found, ["symbol"], used=range(len(features) + 1))
    base = base.withColumn("weights", F.concat("weights", F.array_repeat(F.lit(0.0), len(longer))))
    return compare_fits(rows, columns[1:], {"base": base, "long": solve(found, ["symbol"])}, train_mse=True)


def forecast_against_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tells the direction of the next move better where the MACD crossover fires: it or the linear forecast.

    Both are judged on the same test rows. A symbol whose fit is singular has null counts of right ones.
    """
    features = preset_features(spark, data_dir, "core13")
    names = [*FEATURE_NAMES, "crossover"]
    base = indexed_complete_rows(spark, data_dir, [*features, "crossover"], {"close": [1, HORIZON]}, names=names)
    tables = []
    for horizon in (1, HORIZON):
        rows = labelled_rows(spark, data_dir, horizon, [*features, "crossover"], base=base)
        models = materialize(solve(moments(rows.where("split = 'train'"), ["label", *features], ["symbol"]), ["symbol"]).drop("n"))
        test = rows.where("split = 'test'").join(models, "symbol", "left")
        fires, way = F.col("crossover") != 0, F.signum("label")
        forecast, crossover = F.signum(weighted_sum(F.col("weights"), features)) == way, F.col("crossover") == way
        outcomes = {
            "both_right": forecast & crossover, "only_forecast_right": forecast & ~crossover,
            "only_crossover_right": ~forecast & crossover, "both_wrong": ~forecast & ~crossover,
        }
        fitted = F.count("weights") > 0
        tables.append(test.groupBy("symbol", F.lit(horizon).alias("horizon")).agg(
            F.count("*").alias("test_count"), F.count_if(fires).alias("compared_count"),
            *[F.when(fitted, F.count_if(fires & outcome)).alias(name) for name, outcome in outcomes.items()],
        ))
    return tables[0].unionByName(tables[1])


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether trading on the stored one-row forecasts would have earned money in the test period, day by day, at 10 bps a change."""
    return daily_balances(scored_linear(spark, data_dir, "lin_small8_h1").where("split = 'test'"))


def tune_crossover_spans(
    spark: SparkSession, data_dir: str, fast: Sequence[int] = (12, 60, 240), slow: Sequence[int] = (26, 130, 1000), signal: Sequence[int] = (9, 45),
) -> DataFrame:
    """How often MACD crossovers of other spans are right about the close ten bars later, on earlier and on later bars.

    The spans with the most right signals less wrong ones on a symbol's earlier bars are its best.
    """
    bars = store_indexed(clean(spark, data_dir, traded_only=False), later={"close": [HORIZON]})
    bars = forward_direction(bars, (HORIZON,), prefix="way_").withColumnRenamed(f"way_{HORIZON}", "way")
    split = F.when(F.col("way").isNotNull(), F.when(F.col("date_time") >= F.col("_start"), "test").otherwise("train"))
    rows = bars.join(first_test_times(bars.where("way is not null")), "symbol").select("symbol", "t", "close", "way", split.alias("split"))
    # One column for each pair of spans and not one row: the bars are shuffled once for all means and once for all signals.
    rows = exponential_means(rows, {f"mean_{span}": ("close", span) for span in sorted({*fast, *slow})})
    pairs = [(a, b) for a in fast for b in slow if a < b]
    rows = rows.select("symbol", "t", "close", "way", "split", *[(F.col(f"mean_{a}") - F.col(f"mean_{b}")).alias(f"line_{a}_{b}") for a, b in pairs])
    triples = [(a, b, span) for a, b in pairs for span in signal]
    rows = exponential_means(rows, {f"signal_{a}_{b}_{span}": (f"line_{a}_{b}", span) for a, b, span in triples})
    side = lambda gap: F.when(F.abs(gap) < 1e-12 * F.abs("close"), 0.0).otherwise(F.signum(gap)).cast("tinyint")
    sides = F.array(*[side(F.col(f"line_{a}_{b}") - F.col(f"signal_{a}_{b}_{span}")) for a, b, span in triples])
    rows = materialize(rows.select("symbol", "t", "way", "split", sides.alias("sides")))
    before = rows.select("symbol", (F.col("t") + 1).alias("t"), F.col("sides").alias("before"))
    turns = rows.where("split is not null").join(before, ["symbol", "t"], "left")
    turn = lambda k: F.when(F.col("t") < 2, 0.0).otherwise(F.signum(F.col("sides")[k] - F.col("before")[k]))
    spans = [F.struct(F.lit(a).alias("fast_span"), F.lit(b).alias("slow_span"), F.lit(span).alias("signal_span"), turn(k).alias("turn")) for k, (a, b, span) in enumerate(triples)]
    turns = turns.select("symbol", "way", "split", F.inline(F.array(*spans)))
    keys = ["symbol", "fast_span", "slow_span", "signal_span"]
    counts = []
    for part in ("train", "test"):
        fired = (F.col("split") == part) & (F.col("turn") != 0)
        counts += [F.count_if(fired).alias(f"{part}_signals"), F.count_if(fired & (F.col("turn") == F.col("way"))).alias(f"{part}_right")]
    found = turns.groupBy(*keys).agg(*counts)
    ranked = Window.partitionBy("symbol").orderBy((2 * F.col("train_right") - F.col("train_signals")).desc(), *keys[1:])
    return found.withColumn("best", F.row_number().over(ranked) == 1)
