"""Bar tables that are repaired, corrected and read from folders, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.plans import features, ingest
from barwise.plans.common import clean
from barwise.session import new_run_dir
from barwise.sources.bars import read_bar_folder
from barwise.sources.klines import KLINE_PAGE_SCHEMA
from barwise.sources.trades import TRADE_SCHEMA
from barwise.streaming.trade_bars import read_late_counts, run_delivery_counts

T0 = dt.datetime(2021, 5, 1)


def test_bar_folder_goes_by_header_and_keeps_repeats(spark, tmp_path):
    (tmp_path / "AbC_2021-05-01.csv").write_text(
        "date_time,open,high,low,close,volume\n"
        "2021-05-01 02:30:00,1.1,2,0.5,,3\n2021-05-01 02:30:00,1.1,2,0.5,,3\nsoon,1,1,1,1,1e-8\n"
        "2021-05-01 02:31:00,1,1,1,1,\n2021-05-01 02:32:00,1,1,1,1,0\n2021-05-01 02:33:00,1,1,1,1,-1\n"
    )
    (tmp_path / "XY_2021-05-01.csv").write_text("volume,close,low,high,open,date_time\r\n7,4,3,5,2,2021-05-01 00:00:00\r\n")
    (tmp_path / "NONE_2021-05-01.csv").write_text("date_time,open,high,low,close,volume\n")
    rows = sorted(map(tuple, read_bar_folder(spark, str(tmp_path)).collect()), key=str)
    minute = dt.datetime(2021, 5, 1, 2, 30)
    line = ("AbC_2021-05-01.csv", "AbC", minute, 1.1, 2.0, 0.5, None, 3.0)
    unread = ("AbC_2021-05-01.csv", "AbC", None, 1.0, 1.0, 1.0, 1.0, 1e-8)
    other = ("XY_2021-05-01.csv", "XY", T0, 2.0, 5.0, 3.0, 4.0, 7.0)
    assert rows == sorted([line, line, unread, other], key=str)


def test_bar_folder_fails_on_a_missing_column(spark, tmp_path):
    (tmp_path / "AB_2021-05-01.csv").write_text("date_time,open,high,low,close\n")
    with pytest.raises(Exception, match="lacks columns: volume"):
        read_bar_folder(spark, str(tmp_path)).collect()


def versions(spark, rows):
    names = "symbol string, date_time timestamp_ntz, open double, high double, low double, close double, volume double, ingested_at timestamp_ntz, line_no int"
    return spark.createDataFrame([(s, T0 + dt.timedelta(minutes=m), c, c, c, c, 1.0, T0 + dt.timedelta(days=d), 1) for s, m, c, d in rows], names)


def test_upsert_rewrites_only_touched_dates_and_replays(spark, tmp_path):
    path = str(tmp_path / "bars")
    day = 24 * 60
    first = versions(spark, [("A", 0, 1.0, 0), ("A", 1, 2.0, 0), ("B", day, 3.0, 0)])
    ingest._write_versions(ingest.merge_latest(first.limit(0).withColumn("seen", F.array("ingested_at")), first), path)
    untouched = sorted(p.name for p in (tmp_path / "bars" / "date=2021-05-02").glob("part-*"))
    updates = versions(spark, [("A", 1, 5.0, 2), ("A", 2, 6.0, 1)])
    for _ in range(2):
        ingest.upsert_bars(spark, path, updates)
        got = spark.read.parquet(path).orderBy("symbol", "date_time").select("symbol", "close", F.size("seen")).collect()
        assert [tuple(r) for r in got] == [("A", 1.0, 1), ("A", 5.0, 2), ("A", 6.0, 1), ("B", 3.0, 1)]
    assert untouched == sorted(p.name for p in (tmp_path / "bars" / "date=2021-05-02").glob("part-*"))


def test_klines_fill_only_minutes_without_a_file_bar(spark, small_dir):
    files = {(r.symbol, r.date_time): r.close for r in clean(spark, small_dir).collect()}
    klines = {(r.symbol, r.date_time): r.close for r in ingest.normalize_klines(spark, small_dir).where("volume > 0").collect()}
    got = {(r.symbol, r.date_time): (r.close, r.origin) for r in ingest.repair_bars_from_klines(spark, small_dir).collect()}
    assert got == {k: (v, "kline") for k, v in klines.items()} | {k: (v, "file") for k, v in files.items()}


def test_daily_feature_table_equals_the_feature_table(spark, small_dir):
    whole, daily = features.build_feature_table(spark, small_dir), features.feature_table_by_day(spark, small_dir)
    key = ["symbol", "date_time"]
    assert daily.where("date <> to_date(date_time)").isEmpty()
    pairs = whole.join(daily, key, "full").select(F.abs(whole["adx"] - daily["adx"]) < 1e-9).collect()
    assert len(pairs) == whole.count() and all(r[0] for r in pairs)


def test_late_deliveries_count_once_after_a_restart(spark, tmp_path):
    def feed(rows):
        out = [(i, s, T0, 1.0, 1.0, True, T0 + dt.timedelta(seconds=sec)) for i, s, sec in rows]
        spark.createDataFrame(out, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        run_delivery_counts(spark, str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))

    feed([(1, "A", 5), (2, "A", 660), (3, "A", 661)])
    feed([(3, "A", 661), (1, "B", 9)])
    run_delivery_counts(spark, str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    got = {r[0]: tuple(r)[1:] for r in read_late_counts(spark, str(tmp_path / "table")).collect()}
    assert got == {"A": (4, 2, 3, 1), "B": (1, 0, 1, 0)}


def _folder_with(spark, rows):
    folder = new_run_dir(spark, "test-bars")
    fields = "source_file string, line_no int, symbol string, date_time string, open double, high double, low double, close double, volume double, ingested_at timestamp"
    spark.createDataFrame(rows, fields).write.parquet(f"{folder}/minute_bars.parquet")
    return folder


def test_empty_bar_tables_and_symbols_of_digits(spark):
    empty = _folder_with(spark, [])
    assert ingest.ingest_bar_files(spark, empty).count() == 0
    assert ingest.upsert_bar_corrections(spark, empty).count() == 0
    line = ("00700_2024-01-02.csv", 1, "00700", "2024-01-02 03:04:00", 1.0, 2.0, 1.0, 2.0, 5.0, dt.datetime(2024, 2, 1))
    assert ingest.ingest_bar_files(spark, _folder_with(spark, [line])).first()["symbol"] == "00700"


def test_klines_without_a_trade_count_reach_the_daily_files(spark):
    folder = new_run_dir(spark, "test-klines")
    klines = '[[60000,"1","2","1","2","5"],[120000,"1","2","1","2","5",0,"1","x"],[180000,"1","2","1","2","5",0,"1",7]]'
    pages = [(1, "AAA", "1m", 0, dt.datetime(2024, 1, 1), klines)]
    spark.createDataFrame(pages, KLINE_PAGE_SCHEMA).write.parquet(f"{folder}/kline_pages.parquet")
    assert ingest.klines_to_daily_files(spark, folder).count() == 3
    assert ingest.normalize_klines(spark, folder).count() == 1
