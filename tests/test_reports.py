"""Checks of input columns, overviews of tables, and files written and read back."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from bars_fixture import BAR_SCHEMA, bar_rows

from barwise.operators.metrics import prediction_extents, series_span
from barwise.plans import datasets, features, ingest
from barwise.plans.common import scored_linear
from barwise.session import new_run_dir
from barwise.sources.bars import require_ohlcv
from barwise.sources.sinks import read_daily_bars, write_daily_bars


@pytest.fixture(scope="module")
def lines(small_dir):
    """The raw bar lines, with their times parsed."""
    table = pd.read_parquet(os.path.join(small_dir, "minute_bars.parquet"))
    return table.assign(at=pd.to_datetime(table["date_time"], format="%Y-%m-%d %H:%M:%S", errors="coerce"))


def test_missing_bar_columns_are_named_and_others_pass(spark):
    bars = spark.createDataFrame(bar_rows("A", 3, 1), BAR_SCHEMA)
    assert require_ohlcv(bars).columns == bars.columns
    with pytest.raises(ValueError, match="close"):
        require_ohlcv(bars.withColumnRenamed("close", "Close"))


def test_inventory_counts_lines_minutes_and_loads(spark, small_dir, lines):
    found = {r["source_file"]: r for r in datasets.file_inventory(spark, small_dir).collect()}
    assert set(found) == set(lines["source_file"])
    for name, part in lines.groupby("source_file"):
        row = found[name]
        assert row["n_lines"] == len(part) and row["loads"] == part["ingested_at"].nunique()
        assert (row["first_time"], row["last_time"]) == (part["at"].min(), part["at"].max())


def test_candles_are_red_only_where_the_price_fell(spark, small_dir):
    candles = features.candlestick_data(spark, small_dir).toPandas()
    assert len(candles) and ((candles["direction"] == "red") == (candles["Open"] > candles["Close"])).all()
    assert set(candles["direction"]) <= {"red", "green"}


def test_first_complete_rows_are_the_earliest(spark, small_dir):
    table = features.build_feature_table(spark, small_dir).toPandas().sort_values(["symbol", "date_time"])
    expected = table.groupby("symbol").head(1000)[["symbol", "date_time", "close", "macd"]]
    found = features.first_complete_rows(spark, small_dir).toPandas().sort_values(["symbol", "date_time"])
    assert found.reset_index(drop=True).equals(expected.reset_index(drop=True))


def test_spans_and_extents(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("a", at(3), 1.0, -5.0), ("a", at(1), 4.0, None), ("b", at(2), None, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, date_time timestamp_ntz, prediction double, label double")
    assert {tuple(r) for r in series_span(df, ["symbol"]).collect()} == {("a", 2, at(1), at(3)), ("b", 1, at(2), at(2))}
    assert tuple(prediction_extents(df).first()) == (1.0, 4.0, -5.0, 2.0)
    assert series_span(df.limit(0), ["symbol"]).count() == 0 and tuple(prediction_extents(df.limit(0)).first()) == (None,) * 4


def test_daily_files_replace_only_the_days_written(spark):
    path = f"{new_run_dir(spark, 'daily_files_test')}/days"
    bars = spark.createDataFrame(bar_rows("A", 200, 1) + bar_rows("007", 90, 2), BAR_SCHEMA)
    write_daily_bars(bars, path)
    later = bars.where("symbol = 'A' and date_time >= '2021-03-02'").withColumn("volume", bars["volume"] + 1)
    write_daily_bars(later, path)
    stored = {(r["symbol"], r["date_time"]): r["volume"] for r in read_daily_bars(spark, path).collect()}
    expected = {(r["symbol"], r["date_time"]): r["volume"] for r in bars.collect()} | {(r["symbol"], r["date_time"]): r["volume"] for r in later.collect()}
    assert stored == pytest.approx(expected)


def test_stored_models_side_by_side(spark, small_dir):
    table = datasets.summarize_experiments(spark, small_dir).toPandas().set_index(["split", "metric"])
    scored = {model: scored_linear(spark, small_dir, model).toPandas() for model in table.columns}
    assert len(table) == 8 and len(scored) == 2
    for model, (split, part) in ((model, group) for model in scored for group in scored[model].groupby("split")):
        p, y = part["prediction"], part["label"]
        expected = {"count": len(part), "sign_accuracy": (np.sign(p) == np.sign(y)).mean(), "correlation": np.corrcoef(p, y)[0, 1], "mse": ((p - y) ** 2).mean()}
        assert {m: table.loc[(split, m), model] for m in expected} == pytest.approx(expected, rel=1e-6)


def test_results_come_back_as_stored(spark, small_dir):
    stored = ingest.results_round_trip(spark, small_dir).collect()
    table = datasets.summarize_experiments(spark, small_dir).toPandas().set_index(["split", "metric"])
    for row in stored:
        assert row["train_mse"] == pytest.approx(table.loc[("train", "mse"), row["experiment"]])
        assert row["test_count"] == table.loc[("test", "count"), row["experiment"]]
    assert {r["experiment"] for r in stored} == set(table.columns)
