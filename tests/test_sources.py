"""Bar, trade and kline sources on small made-up inputs with the usual feed faults."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.sources.bars import parse_time
from barwise.sources.klines import parse_pages
from barwise.sources.bars import RAW_BAR_SCHEMA, clean_bars, quarantine_bad_bars
from barwise.sources.klines import KLINE_PAGE_SCHEMA, normalize_klines
from barwise.sources.trades import bars_from_trades, dedupe_trades

T0 = dt.datetime(2021, 5, 1, 0, 0)
T1 = dt.datetime(2021, 5, 2, 0, 0)


def test_clean_bars_keeps_latest_load_and_drops_bad_lines(spark):
    f = "AAA_2021-05-01.csv"
    rows = [
        (f, 2, "AAA", "2021-05-01 00:00:00", 10.0, 11.0, 9.0, 10.5, 3.0, T0),
        (f, 3, "AAA", "2021-05-01 00:01:00", 10.5, 11.0, 10.0, 10.7, 2.0, T0),
        # A later load corrects minute 00:01.
        (f, 3, "AAA", "2021-05-01 00:01:00", 10.5, 11.5, 10.0, 11.2, 4.0, T1),
        (f, 4, "AAA", "2021-05-01 00:02:00", None, 11.0, 10.0, 10.7, 2.0, T0),  # null price
        (f, 5, "AAA", "2021-05-01 00:03:00", 10.5, 11.0, 10.0, 10.7, 0.0, T0),  # did not trade
        (f, 6, "AAA", "01/05/2021 00:04", 10.5, 11.0, 10.0, 10.7, 1.0, T0),  # unreadable time
        ("BBB_2021-05-01.csv", 2, "BBB", "2021-05-01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),
    ]
    raw = spark.createDataFrame(rows, RAW_BAR_SCHEMA)
    got = clean_bars(raw).orderBy("symbol", "date_time").collect()
    assert [(r.symbol, r.date_time.minute, r.close) for r in got] == [("AAA", 0, 10.5), ("AAA", 1, 11.2), ("BBB", 0, 1.0)]
    with_flat = clean_bars(raw, traded_only=False)
    assert with_flat.count() == 4


def test_quarantine_reports_first_rule(spark):
    f = "AAA_2021-05-01.csv"
    rows = [
        (f, 2, "AAA", "2021-05-01 00:00:00", 10.0, 11.0, 9.0, 10.5, 3.0, T0),
        (f, 3, "AAA", "2021-05-01 00:01:00", None, 11.0, 9.0, 10.5, None, T0),
        (f, 4, "AAA", "2021-05-01 00:02:00", 10.0, 11.0, 9.0, 10.5, None, T0),
        (f, 5, "AAA", "2021-05-01 00:03:00", 10.0, 11.0, 9.0, 10.5, -1.0, T0),
        (f, 6, "AAA", "2021-05-01 00:04:00", 0.0, 11.0, 9.0, 10.5, 1.0, T0),
        (f, 7, "AAA", "2021-05-01 00:05:00", 10.0, 9.0, 11.0, 10.5, 1.0, T0),
        (f, 8, "AAA", "2021-05-01 00:06:00", 10.0, 11.0, 9.0, 12.0, 1.0, T0),
        (f, 9, "AAA", "not a time", 10.0, 11.0, 9.0, 10.5, 1.0, T0),
    ]
    got = quarantine_bad_bars(spark.createDataFrame(rows, RAW_BAR_SCHEMA)).orderBy("line_no").collect()
    assert [r.reason for r in got] == [
        None,
        "null_price",
        "null_volume",
        "negative_volume",
        "nonpositive_price",
        "high_below_low",
        "outside_range",
        "bad_time",
    ]
    assert [r.quarantined for r in got] == [False] + [True] * 7


def test_bars_from_trades_match_pandas(spark):
    # Made-up trades; trade 3 is delivered twice, as feeds redeliver.
    trades = [
        (1, "AAA", dt.datetime(2021, 5, 1, 0, 0, 5), 10.0, 1.0, True, T0),
        (2, "AAA", dt.datetime(2021, 5, 1, 0, 0, 50), 12.0, 2.0, False, T0),
        (3, "AAA", dt.datetime(2021, 5, 1, 0, 0, 20), 9.0, 0.5, False, T0),
        (3, "AAA", dt.datetime(2021, 5, 1, 0, 0, 20), 9.0, 0.5, False, T1),
        (4, "AAA", dt.datetime(2021, 5, 1, 0, 3, 0), 11.0, 1.5, True, T0),
        (5, "BBB", dt.datetime(2021, 5, 1, 0, 0, 59), 2.0, 7.0, True, T0),
    ]
    schema = "trade_id bigint, symbol string, ts timestamp_ntz, price double, qty double, buyer_is_maker boolean, received_at timestamp_ntz"
    df = spark.createDataFrame(trades, schema)
    assert dedupe_trades(df).count() == 5
    got = bars_from_trades(df).orderBy("symbol", "date_time").toPandas()
    pdf = pd.DataFrame(trades, columns=df.columns).drop_duplicates(["symbol", "trade_id"])
    pdf["date_time"] = pdf["ts"].dt.floor("min")
    pdf = pdf.sort_values(["ts", "trade_id"])
    exp = (
        pdf.groupby(["symbol", "date_time"])
        .agg(open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"), volume=("qty", "sum"), n_trades=("price", "size"))
        .reset_index()
    )
    assert got[list(exp.columns)].values.tolist() == exp.values.tolist()
    hourly = bars_from_trades(df, "1 hour").where(F.col("symbol") == "AAA").first()
    assert (hourly.open, hourly.close, hourly.volume, hourly.n_trades) == (10.0, 11.0, 5.0, 4)


def _kline(ms, close):
    return [ms, "1.0", "2.0", "0.5", str(close), "3.0", ms + 59999, "3.0", 4, "1.0", "1.0", "0"]


def test_normalize_klines_merges_overlaps_and_counts_bad_pages(spark):
    base = int(dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    page1 = json.dumps([_kline(base, 1.5), _kline(base + 60000, 1.6)])
    page2 = json.dumps([_kline(base + 60000, 1.6), _kline(base + 120000, 1.7)])  # overlaps page 1
    pages = [
        (1, "AAA", "1m", base, T0, page1),
        (2, "AAA", "1m", base + 60000, T0, page2),
        (3, "AAA", "1m", base + 180000, T0, '[[1, "2"'),  # cut-off page, made up for the test
        (4, "AAA", "1m", base + 240000, T0, "[]"),
    ]
    bars, bad = normalize_klines(spark.createDataFrame(pages, KLINE_PAGE_SCHEMA))
    got = bars.orderBy("date_time").collect()
    assert [(r.date_time, r.close) for r in got] == [
        (dt.datetime(2021, 5, 1, 0, 0), 1.5),
        (dt.datetime(2021, 5, 1, 0, 1), 1.6),
        (dt.datetime(2021, 5, 1, 0, 2), 1.7),
    ]
    assert bad.first().bad_pages == 1


def test_select_range_equals_filtered_clean_bars(spark, small_dir):
    from barwise.plans.common import clean
    from barwise.plans.features import select_range

    all_bars = clean(spark, small_dir).toPandas()
    for sym in sorted(all_bars["symbol"].unique()):
        got = select_range(spark, small_dir, sym, "2024-01-01", "2024-12-31").orderBy("date_time").toPandas()
        exp = all_bars[(all_bars.symbol == sym) & (all_bars.date_time.dt.year == 2024)].sort_values("date_time")
        assert list(got["date_time"]) == list(exp["date_time"]), sym
        last = exp["date_time"].max().normalize()
        recent = select_range(spark, small_dir, sym).toPandas()
        assert recent["date_time"].min() >= last - pd.Timedelta(days=180)
        assert len(recent) == int((exp["date_time"] >= last - pd.Timedelta(days=180)).sum())


def test_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2024-03-10 02:30:00", "2024-03-10 03:30:00", "2024-03-10", "2024-13-10 02:30:00", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == [*texts[:2], None, None, None]


def test_text_after_the_klines_makes_a_page_bad(spark):
    kline = '[1704067200000,"1","2","0.5","1.5","10",1704067259999,"15",%s,"5","7","0"]'
    pages = [f"[{kline % 3}]", f"[{kline % 3}]trailing", f"[{kline % 3}", "[]"]
    df = spark.createDataFrame([("A", i, p) for i, p in enumerate(pages)], "symbol string, page_id long, payload string")
    assert [r["klines"] is None for r in parse_pages(df).orderBy("page_id").collect()] == [False, True, True, False]
