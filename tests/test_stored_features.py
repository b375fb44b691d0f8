"""Feature rows stored in one pass, and the blocks they are computed in, against the step-by-step versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bars_fixture import BAR_SCHEMA, bar_rows

from barwise.operators.features import FEATURE_NAMES, feature_table, store_feature_table
from barwise.operators.series import BLOCK, FRAME_POS, HALO, POS, Blocking, frame_blocks, frame_unnumbered, number_frames, row_index
from barwise.sources.bars import RAW_BAR_SCHEMA, clean_bars, latest_load, valid_lines


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up series: one flat for longer than a block, one flat at first, and a short one."""
    rows = bar_rows("A", 14000, 1, flat_from=3000, flat_len=6000) + bar_rows("B", 9000, 2, flat_from=0, flat_len=5500) + bar_rows("C", 80, 3)
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_raw_lines_get_the_blocks_of_numbered_bars(spark, bars):
    # Made-up loads: every third bar was loaded again later, with another close.
    lines = []
    for k, r in enumerate(bars.collect()):
        for load in range(2 if k % 3 == 0 else 1):
            loaded = dt.datetime(2021, 5, 1 + load)
            lines.append((f"{r.symbol}_{r.date_time:%Y-%m-%d}.csv", k, r.symbol, str(r.date_time), r.open, r.high, r.low, r.close + load, r.volume, loaded))
    raw = spark.createDataFrame(lines, RAW_BAR_SCHEMA)
    layout = Blocking()
    framed = number_frames(latest_load(frame_unnumbered(valid_lines(raw), layout), BLOCK), layout)
    columns = ["symbol", BLOCK, POS, FRAME_POS, HALO, "date_time", "close", "volume"]
    expected = frame_blocks(row_index(clean_bars(raw)), layout).select(columns)
    got = framed.select(columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stored_feature_rows_equal_the_feature_table(spark, bars):
    framed = frame_blocks(row_index(bars), Blocking())
    derived = {"late": (["adx", "macd"], F.col("adx") + F.col("macd")), "total": (["obv"], F.col("obv") * 2)}
    stored = store_feature_table(framed, FEATURE_NAMES, ["date_time", "close", "adx", "rsi"], {"close": [10]}, derived)
    got = stored.toPandas().sort_values(["symbol", "u"]).reset_index(drop=True)
    expected = feature_table(bars).toPandas().sort_values(["symbol", "t"]).reset_index(drop=True)
    assert len(got) == len(expected) > 9000
    assert (got["date_time"] == expected["date_time"]).all()
    assert (got["u"] == expected.groupby("symbol").cumcount()).all()
    expected["late"], expected["total"] = expected["adx"] + expected["macd"], expected["obv"] * 2
    expected["_close_in_10"] = expected.groupby("symbol")["close"].shift(-10)
    for column in ("close", "adx", "rsi", "late", "total", "_close_in_10"):
        np.testing.assert_allclose(got[column].astype(float), expected[column].astype(float), rtol=1e-9, atol=1e-9)
