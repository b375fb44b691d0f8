"""Trade feed: de-duplication and OHLCV bars from individual trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.tables import read_table

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("buyer_is_maker", T.BooleanType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades", TRADE_SCHEMA)


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id); feed redeliveries are exact copies, so any copy may stay."""
    return trades.dropDuplicates(["symbol", "trade_id"])


def bars_from_trades(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and interval from trades; intervals without trades give no row.

    open and close are the prices of the first and last trade by (ts, trade_id); high
    and low the extremes; volume the summed quantity of distinct trades. Plan: one
    exchange hashed on (symbol, interval start). Copies of a trade share its
    interval, so they are collapsed inside that partitioning before the bar
    aggregate, and a busy symbol is spread over all of its intervals.
    """
    bucketed = trades.withColumn("date_time", F.window("ts", interval).start.cast("timestamp_ntz"))
    once = (
        bucketed.repartition("symbol", "date_time")
        .groupBy("symbol", "date_time", "trade_id")
        .agg(F.min("ts").alias("ts"), F.min("price").alias("price"), F.min("qty").alias("qty"))
    )
    order = F.struct("ts", "trade_id")
    return once.groupBy("symbol", "date_time").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    )


# OHLCV bars of distinct trades per symbol and interval, in SQL over the ``trades``
# table; ``{unit}`` is ``minute`` or ``hour``.
TRADE_BARS_SQL = """
with distinct_trades as (
  select symbol, trade_id, min(ts) as ts, min(price) as price, min(qty) as qty
  from trades group by symbol, trade_id
)
select symbol, date_trunc('{unit}', ts) as date_time,
  first(price order by ts, trade_id) as open, max(price) as high, min(price) as low,
  last(price order by ts, trade_id) as close, sum(qty) as volume, count(*) as n_trades
from distinct_trades group by symbol, date_trunc('{unit}', ts)
"""
MINUTE_BARS_FROM_TRADES_SQL = TRADE_BARS_SQL.format(unit="minute")
HOURLY_BARS_FROM_TRADES_SQL = TRADE_BARS_SQL.format(unit="hour")
