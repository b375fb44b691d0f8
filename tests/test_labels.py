"""Look-ahead labels and the chronological split against pandas brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import serial
from bars_fixture import BAR_SCHEMA, bar_rows
from conftest import as_float, assert_close_lists

from barwise.operators.labels import chronological_split, forward_direction, forward_return, forward_returns_long
from barwise.operators.series import row_index
from barwise.plans.common import clean
from barwise.plans.datasets import macd_crossover_benchmark


@pytest.fixture(scope="module")
def bars(spark):
    rows = bar_rows("AAA", 300, seed=5, flat_from=100, flat_len=20) + bar_rows("BBB", 7, seed=6) + bar_rows("CCC", 1, seed=7)
    return spark.createDataFrame(rows, BAR_SCHEMA).repartition(3)


def _sorted(pdf):
    return pdf.sort_values(["symbol", "date_time"]).reset_index(drop=True)


def test_forward_return_matches_shift(bars):
    got = _sorted(forward_return(bars, 10, label="y").select("symbol", "date_time", "y").toPandas())
    base = _sorted(bars.toPandas())
    base["ahead"] = base.groupby("symbol")["close"].shift(-10)
    exp = base.dropna(subset=["ahead"]).copy()
    exp["y"] = (exp["ahead"] / exp["close"] - 1.0) * 10000.0
    exp = _sorted(exp)
    assert list(zip(got.symbol, got.date_time)) == list(zip(exp.symbol, exp.date_time))
    assert_close_lists(list(got.y), list(exp.y), label="y")


def test_forward_returns_long_has_one_row_per_horizon(bars):
    long = forward_returns_long(bars, (1, 5, 10)).toPandas()
    sizes = {"AAA": 300, "BBB": 7, "CCC": 1}
    expected = sum(max(n - h, 0) for n in sizes.values() for h in (1, 5, 10))
    assert len(long) == expected


def test_forward_direction_signs(bars):
    got = _sorted(forward_direction(row_index(bars), (1, 10, 60)).toPandas())
    for h in (1, 10, 60):
        ahead = got.groupby("symbol")["close"].shift(-h)
        for a, c, s in zip(ahead, got["close"], got[f"sign_{h}"]):
            if a is None or (isinstance(a, float) and math.isnan(a)):
                assert pd.isna(s)
            else:
                q = a / c - 1.0
                assert s == (1 if q > 0 else -1 if q < 0 else 0)
    # The flat stretch gives zero moves.
    assert (got["sign_1"] == 0).sum() >= 19


def test_chronological_split_first_share_trains(bars):
    got = _sorted(chronological_split(bars, 0.6).select("symbol", "date_time", "split").toPandas())
    for sym, g in got.groupby("symbol"):
        n = len(g)
        cut = math.floor(n * 0.6)
        assert list(g["split"]) == ["train"] * cut + ["test"] * (n - cut), sym


def test_chronological_split_gap_drops_last_train_rows(bars):
    got = chronological_split(bars, 0.6, gap=10).where("symbol = 'AAA'").toPandas()
    assert (got["split"] == "train").sum() == 180 - 10
    assert (got["split"] == "test").sum() == 120


def test_crossover_benchmark_equals_a_serial_count(spark, small_dir):
    bars = clean(spark, small_dir, traded_only=False).orderBy("date_time").toPandas()
    expected = {}
    for symbol, rows in bars.groupby("symbol"):
        values = [[as_float(x) for x in rows[c]] for c in ("open", "high", "low", "close", "volume")]
        close = values[3]
        fast, slow = serial.ewm_adjusted(close, 12), serial.ewm_adjusted(close, 26)
        line = [a - b for a, b in zip(fast, slow)]
        gap = [a - b for a, b in zip(line, serial.ewm_adjusted(line, 9))]
        side = [0 if abs(g) < 1e-12 * abs(c) else math.copysign(1, g) for g, c in zip(gap, close)]
        signal = [0, 0, *[(b > a) - (b < a) for a, b in zip(side[1:], side[2:])]][: len(close)]
        for h in (1, 10, 60):
            pairs = [(s, (b > a) - (b < a)) for s, a, b in zip(signal, close, close[h:])]
            fired = sum(s != 0 for s, _ in pairs)
            if pairs:
                right, strict = sum(s == y for s, y in pairs), sum(s == y != 0 for s, y in pairs)
                expected[symbol, h] = (len(pairs), fired / len(pairs), *((right / fired, strict / fired) if fired else (None, None)))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in macd_crossover_benchmark(spark, small_dir).collect()}
    assert set(found) == set(expected) and expected
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9), key
