"""Refits by day, models of segments, as-of prices and medians against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import as_float

from barwise.operators.asof import last_before
from barwise.operators.backtest import daily_balances
from barwise.operators.metrics import correlation_matrix, exact_median
from barwise.plans import comparisons
from barwise.plans import features as catalogue
from barwise.plans.common import indexed_bars, indexed_complete_rows, preset_features


@pytest.fixture(scope="module")
def base(spark, small_dir):
    """Complete feature rows in order, with each row's outcome ten rows later."""
    rows = indexed_complete_rows(spark, small_dir).toPandas().sort_values(["symbol", "u"])
    ahead = rows.groupby("symbol")[["close", "date_time"]].shift(-10)
    rows["label"] = (ahead["close"] / rows["close"] - 1) * 10000
    rows["known"] = ahead["date_time"].dt.date
    rows["date"] = rows["date_time"].dt.date
    return rows.dropna(subset=["label"])


def fit(rows, features):
    x = rows[features].to_numpy()
    if len(x) <= len(features) or (x == x[0]).all(0).any():
        return None
    mean, scale = x.mean(0), x.std(0)
    w = np.linalg.lstsq(np.column_stack([np.ones(len(x)), (x - mean) / scale]), rows["label"].to_numpy(), rcond=None)[0]
    return lambda r: w[0] + (r[features].to_numpy() - mean) / scale @ w[1:]


def metrics(rows, model):
    if model is None or not len(rows):
        return None, None
    p, y = model(rows), rows["label"].to_numpy()
    return (np.sign(p) == np.sign(y)).mean(), ((p - y) ** 2).mean()


def same(found, expected):
    return found is None if expected is None else found == pytest.approx(expected, rel=1e-6)


def test_every_day_equals_a_refit_from_scratch(spark, small_dir, base):
    features = preset_features(spark, small_dir, "core13")
    found = {(r["symbol"], r["date"]): r for r in comparisons.walk_forward_experiment(spark, small_dir).collect()}
    expected = {}
    for (symbol, day), rows in base.groupby(["symbol", "date"]):
        train = base[(base["symbol"] == symbol) & (base["known"] < day)]
        if len(train) >= 100:
            expected[symbol, day] = (len(train), len(rows), *metrics(rows, fit(train, features)))
    assert set(found) == set(expected) and expected
    for key, (train, test, accuracy, mse) in expected.items():
        assert (found[key]["train_count"], found[key]["test_count"]) == (train, test)
        assert same(found[key]["mse"], mse), key
        assert same(found[key]["sign_accuracy"], accuracy), key


def test_segment_models_equal_separate_fits(spark, small_dir, base):
    features = preset_features(spark, small_dir, "core13")
    found = {(r["symbol"], r["grouping"], r["segment"]): r for r in comparisons.segmented_experiment(spark, small_dir).collect()}
    seen = set()
    for symbol, rows in base.groupby("symbol"):
        cut = int(len(rows) * 0.6)
        test = np.arange(len(rows)) >= cut
        middle = rows["volume"][~test].median()
        shared = fit(rows[~test], features)
        session = np.where(rows["date_time"].dt.hour.between(8, 19), "day", "night")
        for grouping, segments in (("session", session), ("volume", np.where(rows["volume"] > middle, "busy", "quiet"))):
            for segment in set(segments):
                at = segments == segment
                row = found[symbol, grouping, segment]
                seen.add((symbol, grouping, segment))
                assert (row["train_count"], row["test_count"]) == ((at & ~test).sum(), (at & test).sum())
                for name, model in (("own", fit(rows[at & ~test], features)), ("shared", shared)):
                    assert same(row[f"{name}_mse"], metrics(rows[at & test], model)[1])
    assert seen == set(found)


def test_market_feature_uses_the_last_trade_before_each_minute_ends(spark, small_dir, base):
    features = preset_features(spark, small_dir, "core13")
    leader = "KORAVIUSDT"
    trades = pd.read_parquet(os.path.join(small_dir, "trades.parquet"))
    trades = trades[trades["symbol"] == leader].sort_values(["ts", "trade_id"])
    times, prices = trades["ts"].dt.tz_localize(None).to_numpy("datetime64[us]"), trades["price"].to_numpy()

    def price(at):
        k = np.searchsorted(times, at.to_numpy("datetime64[us]"), side="left") - 1
        return np.where(k >= 0, prices[k.clip(0)], np.nan)

    rows = base[base["symbol"] != leader].copy()
    end = rows["date_time"] + pd.Timedelta(minutes=1)
    rows["market_chg"] = (price(end) / price(end - pd.Timedelta(days=1)) - 1) * 10000
    rows = rows.dropna(subset=["market_chg"])
    found = {r["symbol"]: r for r in comparisons.market_feature_experiment(spark, small_dir).collect()}
    assert set(found) == set(rows["symbol"])
    for symbol, part in rows.groupby("symbol"):
        cut = int(len(part) * 0.6)
        train, test, row = part[:cut], part[cut:], found[symbol]
        varies = train["market_chg"].nunique() > 1
        assert (row["train_count"], row["test_count"]) == (cut, len(part) - cut)
        assert same(row["base_mse"], metrics(test, fit(train, features))[1])
        assert same(row["market_mse"], metrics(test, fit(train, [*features, "market_chg"] if varies else features))[1])


def test_last_value_before_a_time(spark):
    pick = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    at = lambda: start + dt.timedelta(minutes=pick.choice([0, 1, 5, 59, 60, 61, 300, 3000, 9000]))
    events = [(pick.choice("aaaaab"), at(), i, None if i % 9 == 0 else float(i)) for i in range(200)]
    events += events[:20]
    times = [(key, start + dt.timedelta(minutes=m)) for key in "abc" for m in (-5, 0, 1, 2, 60, 61, 62, 5000, 20000)]
    df = spark.createDataFrame(events, "k string, ts timestamp_ntz, id int, price double")
    found = last_before(spark.createDataFrame(times, "k string, at timestamp_ntz"), df, "price", ["k"], tie=["id"]).collect()
    assert len(found) == len(times)
    for row in found:
        past = [e[1:] for e in events if e[0] == row["k"] and e[1] < row["at"] and e[3] is not None]
        assert row["price"] == (max(past)[2] if past else None)


def test_median_of_groups_of_any_size(spark):
    pick = random.Random(3)
    groups = {"one": [4.0], "two": [1.0, 2.0], "ties": [5.0] * 900 + [1.0, 9.0], "long": [pick.gauss(0, 1) for _ in range(20_001)], "even": [float(i) for i in range(5000)]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k string, v double").repartition(5)
    assert {r["k"]: r["median"] for r in exact_median(df, "v", ["k"]).collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_correlation_of_many_columns(spark):
    x = np.random.default_rng(1).standard_normal((300, 200)).cumsum(1)
    df = spark.createDataFrame([(row,) for row in x.tolist()], "x array<double>").select(*[F.col("x")[i].alias(f"c{i}") for i in range(200)])
    found = correlation_matrix(df, df.columns).toPandas().pivot(index="feature_a", columns="feature_b", values="abs_corr")
    assert np.allclose(found.loc[df.columns, df.columns], np.abs(np.corrcoef(x.T)), atol=1e-9)
    assert as_float(correlation_matrix(df.limit(0), df.columns[:2]).count()) == 0


def test_forecast_and_crossover_are_judged_on_the_same_rows(spark, small_dir, base):
    features = preset_features(spark, small_dir, "core13")
    signals = catalogue.macd_crossover(spark, small_dir).toPandas()
    rows = base.merge(signals, on=["symbol", "date_time"])
    found = {r["symbol"]: r for r in comparisons.forecast_against_crossover(spark, small_dir).where("horizon = 10").collect()}
    assert set(found) == set(rows["symbol"])
    for symbol, part in rows.sort_values(["symbol", "u"]).groupby("symbol"):
        cut = int(len(part) * 0.6)
        model, test, row = fit(part[:cut], features), part[cut:], found[symbol]
        fired = test[test["signal"] != 0]
        assert (row["test_count"], row["compared_count"]) == (len(test), len(fired))
        if model is None:
            assert row["both_right"] is None and row["both_wrong"] is None
            continue
        way = np.sign(fired["label"])
        forecast, crossover = np.sign(model(fired)) == way, fired["signal"] == way
        expected = [(forecast & crossover).sum(), (forecast & ~crossover).sum(), (~forecast & crossover).sum(), (~forecast & ~crossover).sum()]
        assert [row[c] for c in ("both_right", "only_forecast_right", "only_crossover_right", "both_wrong")] == expected


def test_balances_equal_a_walk_from_row_to_row(spark):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1, 20)
    rows = [(key, start + dt.timedelta(minutes=37 * i), pick.choice([-2.0, 0.0, None, 1.5, 1.5]), pick.gauss(3, 30)) for key, n in (("a", 400), ("b", 1), ("c", 60)) for i in range(n)]
    expected = {}
    for key in "abc":
        own = [r for r in rows if r[0] == key]
        held = balance = height = fall = 0.0
        for i, (_, at, prediction, move) in enumerate(own):
            wanted = float(np.sign(prediction or 0))
            cost = 10 * (abs(wanted - held) + (abs(wanted) if i == len(own) - 1 else 0))
            held, balance = wanted, balance + wanted * move - cost
            fall, height = max(fall, height - balance), max(height, balance)
            n, gross, costs = expected.get((key, at.date()), (0, 0, 0))[:3]
            expected[key, at.date()] = (n + 1, gross + wanted * move, costs + cost, balance, fall)
    df = spark.createDataFrame(rows, "symbol string, date_time timestamp_ntz, prediction double, label double").repartition(4)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in daily_balances(df).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert daily_balances(df.limit(0)).count() == 0


def test_tuned_spans_equal_a_serial_count(spark, small_dir):
    bars = indexed_bars(spark, small_dir, traded_only=False).toPandas().sort_values(["symbol", "t"])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in comparisons.tune_crossover_spans(spark, small_dir).collect()}
    seen = set()
    for symbol, part in bars.groupby("symbol"):
        close = part["close"].reset_index(drop=True)
        way = np.sign(close.shift(-10) / close - 1)
        n = int(way.notna().sum())
        mean = lambda values, span: values.ewm(span=span, adjust=True).mean()
        counted = {}
        for fast, slow, signal in itertools.product((12, 60, 240), (26, 130, 1000), (9, 45)):
            if fast < slow and n:
                line = mean(close, fast) - mean(close, slow)
                gap = line - mean(line, signal)
                turn = np.sign(np.sign(gap.where(gap.abs() >= 1e-12 * close.abs(), 0)).diff())
                turn[:2] = 0
                counts = []
                for rows in (slice(0, int(0.6 * n)), slice(int(0.6 * n), n)):
                    counts += [(turn[rows] != 0).sum(), ((turn[rows] != 0) & (turn[rows] == way[rows])).sum()]
                counted[symbol, fast, slow, signal] = tuple(counts)
        best = min(counted, key=lambda k: (counted[k][0] - 2 * counted[k][1], k), default=None)
        for key, counts in counted.items():
            assert found[key] == (*counts, key == best), key
            seen.add(key)
    assert seen == set(found)
