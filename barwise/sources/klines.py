"""Raw kline pages of an exchange's 1-minute kline endpoint, as fetched and stored.

A payload is a JSON array of positional arrays: open time (epoch ms), open, high,
low, close, volume, close time, quote volume, trade count, taker buy base, taker
buy quote and an ignored field. Pages can repeat, overlap, be empty or be cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.tables import read_table

KLINE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

PAYLOAD_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def read_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_pages", KLINE_PAGE_SCHEMA)


def epoch_ms_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``klines`` parsed; a payload that is not a valid JSON array gives null."""
    # Inside an object, text after the array makes the JSON invalid instead of being skipped.
    whole = F.concat(F.lit('{"k":'), F.col("payload"), F.lit("}"))
    return pages.withColumn("klines", F.from_json(whole, T.StructType([T.StructField("k", PAYLOAD_TYPE)]))["k"])


def klines_from_pages(parsed: DataFrame) -> DataFrame:
    """One typed row per kline of the valid pages; klines with an unparsable field are dropped."""
    k = F.col("_k")
    rows = parsed.where(F.col("klines").isNotNull()).select("symbol", "page_id", "fetched_at", F.explode("klines").alias("_k"))
    typed = rows.select(
        "symbol",
        "page_id",
        "fetched_at",
        epoch_ms_to_time(F.get(k, 0).try_cast("bigint")).alias("date_time"),
        *[F.get(k, i).try_cast("double").alias(n) for i, n in enumerate(["open", "high", "low", "close", "volume"], 1)],
        F.get(k, 8).try_cast("bigint").alias("n_trades"),
    )
    need = ["date_time", "open", "high", "low", "close", "volume"]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def normalize_klines(pages: DataFrame, need_trades: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed 1-minute bars, one per (symbol, minute), and the count of unparsable pages.

    Copies of a kline from overlapping or re-fetched pages carry equal values and
    collapse to one row; zero-volume klines are kept. ``need_trades`` leaves out klines
    without a readable trade count.
    """
    parsed = parse_pages(pages)
    bars = (
        klines_from_pages(parsed)
        .where(F.col("n_trades").isNotNull() | F.lit(not need_trades))
        .groupBy("symbol", "date_time")
        .agg(*[F.min(c).alias(c) for c in ("open", "high", "low", "close", "volume", "n_trades")])
    )
    bad = parsed.agg(F.count_if(F.col("klines").isNull()).alias("bad_pages"))
    return bars, bad
