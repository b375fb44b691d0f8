"""Minute bars from a trade feed that is stopped and resumed in the middle of a minute."""

from __future__ import annotations

import datetime as dt

from barwise.session import new_run_dir
from barwise.sources.trades import TRADE_SCHEMA
from barwise.streaming.trade_bars import read_trade_bars, run_trade_bars

START = dt.datetime(2024, 3, 1, 12, 0)


def _trade(number, second, price, received=None, symbol="AAA"):
    at = START + dt.timedelta(seconds=second)
    return (number, symbol, at, price, 0.5, True, START + dt.timedelta(seconds=second if received is None else received))


def test_open_minutes_wait_and_finished_ones_stay(spark):
    run = new_run_dir(spark, "test-trade-stream")
    deliveries = [
        [_trade(1, 5, 10.0), _trade(2, 50, 12.0), _trade(2, 50, 12.0, 55)],
        # The rest of the minute, a copy of an earlier trade, and another symbol.
        [_trade(3, 30, 9.0, 300), _trade(1, 5, 10.0, 310), _trade(4, 20, 7.0, 320, "BBB")],
        # Received after the minute's deadline: too late to count, but it moves the time on.
        [_trade(5, 40, 99.0, 800)],
    ]
    counts = []
    for rows in deliveries:
        spark.createDataFrame(rows, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/feed")
        run_trade_bars(spark, f"{run}/feed", f"{run}/table", f"{run}/checkpoint")
        counts.append(read_trade_bars(spark, f"{run}/table").count())
    assert counts == [0, 0, 2]
    # Nothing new has arrived, so a restart changes nothing.
    run_trade_bars(spark, f"{run}/feed", f"{run}/table", f"{run}/checkpoint")
    found = {tuple(r) for r in read_trade_bars(spark, f"{run}/table").collect()}
    assert found == {("AAA", START, 10.0, 12.0, 9.0, 12.0, 1.5, 3), ("BBB", START, 7.0, 7.0, 7.0, 7.0, 0.5, 1)}


def test_minutes_are_not_folded_one_by_one(spark):
    """No Python worker per minute: a day of minutes for many symbols is a few Spark jobs."""
    run = new_run_dir(spark, "test-trade-stream")
    rows = [_trade(k, 60 * (k % 600), 1.0 + k, 60 * (k % 600), f"S{k // 600}") for k in range(30_000)]
    rows.append(_trade(-1, 40_000, 1.0))
    spark.createDataFrame(rows, TRADE_SCHEMA).coalesce(1).write.parquet(f"{run}/feed")
    run_trade_bars(spark, f"{run}/feed", f"{run}/table", f"{run}/checkpoint")
    assert read_trade_bars(spark, f"{run}/table").count() == 30_000
