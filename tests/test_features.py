"""The blocked feature pass against a serial, row-by-row version of every feature."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import serial
from bars_fixture import BAR_SCHEMA, bar_rows
from conftest import as_float, assert_close_lists

from barwise.operators.features import (
    FEATURE_NAMES,
    INTERMEDIATE_NAMES,
    FeatureParams,
    add_features,
    feature_frame,
    feature_table,
    resolve_names,
)
from barwise.operators.series import Blocking, row_index
from barwise.plans.common import clean

# Small blocks so that the test series cross several block boundaries.
SMALL_BLOCKS = FeatureParams(blocking=Blocking(block_rows=1100, halo_rows=1024))
ALL_NAMES = list(FEATURE_NAMES) + list(INTERMEDIATE_NAMES)
# The crossover signal has its own test below and the running-total parts are checked
# through obv and adx; every other name has a serial version.
SERIAL_NAMES = [n for n in ALL_NAMES if n not in ("crossover", "obv_step", "dx_seeded", "adx_unmasked", "dx_seen")]


def _compare_with_serial(pdf, names):
    checked = 0
    for sym, g in pdf.groupby("symbol"):
        g = g.sort_values("t")
        assert list(g["t"]) == list(range(len(g))), sym
        cols = {k: [as_float(x) for x in g[k]] for k in ("open", "high", "low", "close", "volume")}
        ref = serial.features(cols["open"], cols["high"], cols["low"], cols["close"], cols["volume"])
        for name in names:
            assert_close_lists(list(g[name]), ref[name], rel=1e-9, label=f"{sym}.{name}")
            checked += 1
    return checked


@pytest.fixture(scope="module")
def built_bars(spark):
    rows = (
        bar_rows("LONG", 2400, seed=1, flat_from=1500, flat_len=80)
        + bar_rows("SHORT", 40, seed=2)
        + bar_rows("ONE", 1, seed=3)
    )
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_every_feature_matches_serial_across_blocks(built_bars):
    pdf = feature_frame(built_bars, SERIAL_NAMES, params=SMALL_BLOCKS).toPandas()
    assert len(pdf) == 2441
    assert _compare_with_serial(pdf, SERIAL_NAMES) == 3 * len(SERIAL_NAMES)


def test_default_blocks_match_small_blocks(built_bars):
    names = ["adx", "obv", "macd", "60m_chg_std"]
    a = feature_frame(built_bars, names).orderBy("symbol", "t").toPandas()
    b = feature_frame(built_bars, names, params=SMALL_BLOCKS).orderBy("symbol", "t").toPandas()
    for n in names:
        assert_close_lists(list(a[n]), list(b[n]), rel=1e-9, label=n)


def test_features_of_real_bars_match_serial(spark, small_dir):
    bars = clean(spark, small_dir)
    pdf = feature_frame(bars, SERIAL_NAMES, params=SMALL_BLOCKS).toPandas()
    assert len(pdf) == bars.count()
    _compare_with_serial(pdf, SERIAL_NAMES)


def test_add_features_order_repeats_and_unknown(built_bars):
    out = add_features(built_bars, ["rsi", "obv", "rsi", "close_to_open"])
    assert out.columns == ["symbol", "date_time", "open", "high", "low", "close", "volume", "rsi", "obv", "close_to_open"]
    assert out.count() == built_bars.count()
    with pytest.raises(ValueError, match="unknown feature"):
        resolve_names(["rsi", "RSI"])


def test_feature_table_drops_incomplete_rows(built_bars):
    table = feature_table(built_bars, FEATURE_NAMES).toPandas()
    assert table[list(FEATURE_NAMES)].notna().all().all()
    # Warm-up rows and the zero-divisor rows of the flat stretch are gone; the one-row
    # series has no complete row.
    assert set(table["symbol"]) == {"LONG"}
    assert len(table) < 2400 - 60


def test_row_index_is_dense_per_series(spark, built_bars):
    shuffled = built_bars.repartition(5)
    pdf = row_index(shuffled).select("symbol", "date_time", "t").toPandas()
    for sym, g in pdf.groupby("symbol"):
        g = g.sort_values("date_time")
        assert list(g["t"]) == list(range(len(g))), sym


def test_crossover_fires_on_divergence_sign_change(built_bars):
    pdf = feature_frame(built_bars, ["divergence", "crossover"]).where(F.col("symbol") == "LONG").orderBy("t").toPandas()
    div = list(pdf["divergence"])
    close = [1.0] * len(div)
    sign = [0.0 if abs(d) < 1e-12 * c else (1.0 if d > 0 else -1.0) for d, c in zip(div, close)]
    for t in range(2, len(div)):
        delta = sign[t] - sign[t - 1]
        expected = 0 if delta == 0 else (1 if delta > 0 else -1)
        assert pdf["crossover"][t] == expected, t


def test_index_mean_survives_runs_without_values_longer_than_the_look_back(spark):
    rows = bar_rows("FLAT", 5200, 5, flat_from=1500, flat_len=2000)
    pdf = feature_frame(spark.createDataFrame(rows, BAR_SCHEMA), ["adx", "ewm_dx"]).toPandas()
    assert pdf["adx"].notna().sum() > 5100
    _compare_with_serial(pdf, ["adx", "ewm_dx"])
