"""Windows and exponential means of any length, and own features, against serial versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

import serial
from bars_fixture import BAR_SCHEMA, bar_rows
from conftest import assert_close_lists

from barwise.operators import long_windows
from barwise.operators.long_windows import Rolling, exponential_mean, rolling
from barwise.operators.own_features import Earlier, Exponential, Formula, OwnFeatures
from barwise.session import materialize

STATS = {"mean": serial._mean, "sum": sum, "min": min, "max": max, "std": serial._std}


@pytest.fixture(scope="module")
def series(spark):
    """Values with gaps, a flat stretch and a long run without any value."""
    pick = random.Random(12)
    x = [None if pick.random() < 0.02 else 50_000 + pick.gauss(0, 1) for _ in range(4000)]
    x[1000:1400] = [0.1] * 400
    x[2500:3300] = [None] * 800
    data = {"a": x, "b": [1.0, 2.0, None, 4.0], "c": [None, None]}
    rows = [(k, t, v) for k, values in data.items() for t, v in enumerate(values)]
    return data, spark.createDataFrame(rows, "symbol string, t long, x double").repartition(5)


def columns(df, name):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["symbol"], r["t"])):
        found.setdefault(r["symbol"], []).append(r[name])
    return found


def test_windows_of_any_length(series):
    data, df = series
    wanted = {f"{stat}_{rows}": Rolling(stat, "x", rows) for stat in STATS for rows in (2, 7, 300, 1440)}
    found = rolling(df, wanted).cache()
    for name, w in wanted.items():
        got = columns(found, name)
        for key, values in data.items():
            assert_close_lists(got[key], serial.rolling(values, w.rows, STATS[w.statistic]), label=f"{name} {key}")
    with pytest.raises(ValueError, match="statistics"):
        rolling(df, {"y": Rolling("median", "x", 5)})


@pytest.mark.parametrize("span", [2, 9, 130, 1000])
def test_exponential_means_of_any_span(series, span, monkeypatch):
    monkeypatch.setattr(long_windows, "BLOCK_ROWS", 512)
    data, df = series
    alpha = 2 / (span + 1)
    adjusted = columns(exponential_mean(df, "x", "y", span=span), "y")
    recursive = columns(exponential_mean(df, "x", "y", alpha=alpha, recursive=True), "y")
    for key, values in data.items():
        # With the shortest span the serial sums die out in the long run without values, through which the mean stays.
        parts = [values] if span > 2 else [values[:2500], values[3300:]]
        expected = [serial.ewm_adjusted(part, span) for part in parts]
        between = [expected[0][-1]] * (len(values) - sum(map(len, parts)))
        assert_close_lists(adjusted[key], expected[0] + between + sum(expected[1:], []), label=f"adjusted {key}")
        assert_close_lists(recursive[key], serial.ewm_recursive(values, alpha, 1), label=f"recursive {key}")


def test_own_features_build_on_each_other(spark):
    rows = bar_rows("AAA", 700, seed=3) + bar_rows("BBB", 40, seed=4)
    own = OwnFeatures()
    own.register("turn", Formula(("RSI", "back"), lambda a, b: a - b))
    own.register("back", Earlier("RSI", 5))
    own.register("RSI", Rolling("mean", "rsi", 300))
    own.register("slow", Exponential("close", 50))
    found = own.add_to(spark.createDataFrame(rows, BAR_SCHEMA).repartition(3), ["turn", "slow", "rsi"]).collect()
    assert len(found) == len(rows)
    for symbol in ("AAA", "BBB"):
        bars = [r for r in rows if r[0] == symbol]
        base = serial.features(*[list(c) for c in zip(*bars)][2:])
        mean = serial.rolling(base["rsi"], 300, serial._mean)
        turn = [None if t < 5 or mean[t - 5] is None else mean[t] - mean[t - 5] for t in range(len(mean))]
        got = sorted((r for r in found if r["symbol"] == symbol), key=lambda r: r["date_time"])
        assert_close_lists([r["turn"] for r in got], turn, label="turn")
        assert_close_lists([r["rsi"] for r in got], base["rsi"], label="rsi")
        assert_close_lists([r["slow"] for r in got], serial.ewm_adjusted([r[5] for r in bars], 50), label="slow")


def test_wrong_definitions_are_refused():
    own = OwnFeatures({"a": Earlier("b", 1), "b": Earlier("a", 1), "c": Earlier("Close", 1)})
    for names, message in ((["a"], "themselves"), (["c"], "unknown"), (["d"], "unknown")):
        with pytest.raises(ValueError, match=message):
            own.steps(names)
    for name in ("a", "rsi", "close"):
        with pytest.raises(ValueError, match="already"):
            own.register(name, Earlier("close", 1))


def test_many_means_share_one_stored_table(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(long_windows, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    monkeypatch.setattr(long_windows, "BLOCK_ROWS", 64)
    values = pd.DataFrame({"symbol": "AAA", "t": range(300), "x": [None if k % 7 == 3 or 100 < k < 240 else float(k * k % 31) for k in range(300)]})
    df = spark.createDataFrame(values.astype(object).where(values.notna(), None), "symbol string, t long, x double")
    found = long_windows.exponential_means(df, {"short": ("x", 3), "long": ("x", 500)}).orderBy("t").toPandas()
    for name, span in (("short", 3), ("long", 500)):
        np.testing.assert_allclose(found[name], values["x"].ewm(span=span).mean(), rtol=1e-9)
    assert stored == [["symbol", "t", "x", "_block"]]


def test_long_windows_shuffle_rows_once(series):
    rows = series[1].withColumn("y", series[1]["x"] * 2).localCheckpoint()
    found = rolling(rows, {"mean": Rolling("mean", "x", 1440), "top": Rolling("max", "y", 1440)})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
