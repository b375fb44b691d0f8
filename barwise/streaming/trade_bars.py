"""Minute bars maintained continuously from a trade feed.

The feed delivers trades in ``received_at`` order, possibly more than once and
possibly late. A trade counts toward the bar of its minute only if it is received
no later than ``lateness`` after the minute ends; later deliveries are dropped, and
``run_delivery_counts`` counts them. Copies of a trade (same symbol and trade_id) count once.

Plan: every micro-batch joins the trades of minutes that are still open, as the last
micro-batch left them, and is split again: once the feed is past a minute's deadline no later
delivery can count any more, so its bar is finished; all other trades wait for the next one.
Spark aggregates all minutes together. Both parts are written into folders named by the
micro-batch id, so a batch replayed after a failure overwrites its own output instead of
adding rows: a restart from the checkpoint neither loses nor doubles a bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import materialize
from barwise.sources.trades import TRADE_SCHEMA, bars_from_trades
from barwise.streaming.files import arriving, process_new

BAR_FIELDS = "symbol string, date_time timestamp_ntz, open double, high double, low double, close double, volume double, n_trades bigint"
OPEN_FIELDS = "symbol string, date_time timestamp_ntz, trade_id long, ts timestamp_ntz, price double, qty double"


def _minute() -> Column:
    return F.date_trunc("minute", F.col("ts")).cast("timestamp_ntz")


def _deadline(minute: Column, lateness_minutes: int) -> Column:
    """The last time at which a trade of ``minute`` may be received."""
    return minute + F.expr(f"INTERVAL {lateness_minutes + 1} MINUTES")


def _write_updates(table_dir: str, lateness_minutes: int, feed_delay: str = "1 minute"):
    """Writer of micro-batches; deliveries may be out of order by ``feed_delay``. A row with a null symbol only tells the time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.agg(F.max("received_at").cast("timestamp_ntz").alias("now")).first()["now"]
        trades = batch.where(F.col("symbol").isNotNull()).withColumn("date_time", _minute())
        trades = trades.where(F.col("received_at") <= _deadline(F.col("date_time"), lateness_minutes))
        trades = trades.select("symbol", "date_time", "trade_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "price", "qty")
        if batch_id:
            trades = trades.unionByName(spark.read.schema(OPEN_FIELDS).parquet(f"{table_dir}/open/batch_id={batch_id - 1}"))
        trades = materialize(trades.dropDuplicates(["symbol", "date_time", "trade_id"]))
        over = F.coalesce(_deadline(F.col("date_time"), lateness_minutes) < F.lit(now).cast("timestamp_ntz") - F.expr(f"INTERVAL {feed_delay}"), F.lit(False))
        trades.where(~over).write.mode("overwrite").parquet(f"{table_dir}/open/batch_id={batch_id}")
        bars_from_trades(trades.where(over)).write.mode("overwrite").parquet(f"{table_dir}/bars/batch_id={batch_id}")

    return write


def run_trade_bars(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, lateness_minutes: int = 10
) -> None:
    """Process every trade file now in ``source_dir`` and stop; resumes from ``checkpoint_dir`` when run again.

    What was dropped as late is counted next to the bars; see ``read_late_counts``.
    """
    stream = arriving(spark, TRADE_SCHEMA, source_dir, files_per_batch)
    process_new(stream, _write_updates(table_dir, lateness_minutes), checkpoint_dir)
    run_delivery_counts(spark, source_dir, f"{table_dir}/deliveries", f"{checkpoint_dir}-deliveries", files_per_batch, lateness_minutes)


def read_trade_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """The finished bar table written by ``run_trade_bars``."""
    return spark.read.schema(f"{BAR_FIELDS}, batch_id long").parquet(f"{table_dir}/bars").drop("batch_id")


def _write_deliveries(table_dir: str, lateness_minutes: int):
    late = F.col("received_at") > _deadline(_minute(), lateness_minutes)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where("symbol IS NOT NULL").groupBy("symbol", "trade_id", late.alias("late")).agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return write


def run_delivery_counts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, lateness_minutes: int = 10
) -> None:
    """Count the deliveries of each trade now in ``source_dir`` and stop; resumes from ``checkpoint_dir`` when run again."""
    stream = arriving(spark, TRADE_SCHEMA, source_dir, files_per_batch)
    process_new(stream, _write_deliveries(table_dir, lateness_minutes), checkpoint_dir)


def read_late_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per symbol, deliveries and distinct trades, and how many of each came too late for their bar."""
    stored = spark.read.schema("symbol string, trade_id long, late boolean, n long, batch_id long").parquet(table_dir)
    trades = stored.groupBy("symbol", "trade_id").agg(F.sum("n").alias("n"), F.max("late").alias("late"))
    return trades.groupBy("symbol").agg(
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late_deliveries"),
        F.count(F.lit(1)).alias("trades"),
        F.count_if("late").alias("late_trades"),
    )
