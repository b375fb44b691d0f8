"""Kline pages ingested into the bar table as they are fetched.

Each micro-batch of pages is parsed as in ``normalize_klines``; pages whose
payload is not a JSON array of klines go to a quarantine folder. The batch's bars
are upserted by key: a (symbol, minute) already in the table is left as it is, so
overlapping pages and retries change nothing, and only new keys are appended.

Every batch writes into its own ``batch_id`` folder with overwrite, and the
existing keys it compares against exclude its own and later batch ids, so a
batch replayed after a restart reproduces the same rows instead of doubling or
erasing them. The comparison reads only the existing rows inside the batch's
time range, which the Parquet min/max statistics prune.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources.klines import KLINE_PAGE_SCHEMA, klines_from_pages, parse_pages
from barwise.streaming.files import arriving, process_new

BAR_FIELDS = "symbol string, date_time timestamp_ntz, open double, high double, low double, close double, volume double, n_trades bigint"
VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "n_trades")


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _upsert(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_pages(batch).persist()
        try:
            parsed.where(F.col("klines").isNull()).select("page_id", "symbol", "start_ms", "fetched_at", "payload").write.mode(
                "overwrite"
            ).parquet(f"{table_dir}/quarantine/batch_id={batch_id}")
            bars = (
                klines_from_pages(parsed)
                .where("n_trades IS NOT NULL")
                .groupBy("symbol", "date_time")
                .agg(*[F.min(c).alias(c) for c in VALUE_COLUMNS])
                .persist()
            )
            span = bars.agg(F.min("date_time").alias("lo"), F.max("date_time").alias("hi")).first()
            fresh = bars
            bars_path = f"{table_dir}/bars"
            if span["lo"] is not None and _table_exists(spark, bars_path):
                existing = (
                    spark.read.schema(f"{BAR_FIELDS}, batch_id long")
                    .parquet(bars_path)
                    .where((F.col("batch_id") < batch_id) & F.col("date_time").between(span["lo"], span["hi"]))
                    .select("symbol", "date_time")
                )
                fresh = bars.join(existing, ["symbol", "date_time"], "left_anti")
            fresh.write.mode("overwrite").parquet(f"{bars_path}/batch_id={batch_id}")
            bars.unpersist()
        finally:
            parsed.unpersist()

    return write


def run_kline_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Ingest every page file now in ``source_dir`` and stop; resumes from ``checkpoint_dir`` when run again."""
    process_new(arriving(spark, KLINE_PAGE_SCHEMA, source_dir, files_per_batch), _upsert(table_dir), checkpoint_dir)


def read_ingested_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(f"{BAR_FIELDS}, batch_id long").parquet(f"{table_dir}/bars").drop("batch_id")


def read_quarantined_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    path = os.path.join(table_dir, "quarantine")
    return spark.read.parquet(path)
