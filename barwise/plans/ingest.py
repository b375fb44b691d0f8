"""Named jobs that ingest raw inputs and write or read the pipeline's files.

Jobs that write put their output in a fresh folder below the session's
``spark.checkpoint.dir`` (shared storage on a cluster) and return what they read
back, so the returned rows are the stored data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.models import LinearModel
from barwise.plans.common import BAR_OUT, clean, labelled_rows, preset_features, rows_for_models, scored_linear, stored_linear_model
from barwise.operators.metrics import evaluate_splits
from barwise.session import materialize, new_run_dir
from barwise.sources.backfill import minute_number, missing_minutes
from barwise.sources.bars import bar_rule_violation, parse_time, raw_bar_lines, symbol_from_file
from barwise.sources.klines import normalize_klines as parse_klines
from barwise.sources.klines import read_kline_pages
from barwise.sources.sinks import (
    matrix_as_vectors,
    read_daily_bars,
    read_results,
    read_training_matrix as read_matrix,
    write_bar_table,
    write_daily_bars as write_days,
    write_results,
    write_training_matrix as write_matrix,
)
from barwise.sources.tables import read_table
from barwise.sources.trades import MINUTE_BARS_FROM_TRADES_SQL
from barwise.sources.trades import bars_from_trades as aggregate_trades
from barwise.sources.trades import dedupe_trades as dedupe_feed
from barwise.sources.trades import read_trades

DAY_BARS = (*BAR_OUT, "date")
VALUES = ("open", "high", "low", "close", "volume")


def ingest_bar_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean bars written as a Parquet table partitioned by symbol and date, read back.

    A rerun replaces the touched partitions with identical content.
    """
    path = out_path or f"{new_run_dir(spark, 'ingest_bar_files')}/bars"
    bars = clean(spark, data_dir).select(*DAY_BARS)
    write_bar_table(bars, path)
    return spark.read.schema(bars.schema).parquet(path).select(*DAY_BARS)


def write_daily_bars(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean bars as one headed CSV per symbol and day, read back."""
    path = out_path or f"{new_run_dir(spark, 'write_daily_bars')}/days"
    bars = clean(spark, data_dir)
    write_days(bars, path)
    return read_daily_bars(spark, path).select(*DAY_BARS)


def normalize_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 1-minute bars from raw kline pages; the count of bad pages is written beside them.

    The count goes to the folder ``bad_pages`` of the run, as JSON.
    """
    bars, bad = parse_klines(read_kline_pages(spark, data_dir))
    bad.write.json(f"{new_run_dir(spark, 'normalize_klines')}/bad_pages")
    return bars.select(*BAR_OUT, "n_trades")


def klines_to_daily_files(
    spark: SparkSession, data_dir: str, symbol: str | None = None, start_date=None, end_date=None, out_path: str | None = None
) -> DataFrame:
    """Kline pages of a symbol and date range as typed bars written to one headed file per symbol and day.

    Returns the written files read back. The count of skipped pages is stored as
    ``bad_pages`` next to the files.
    """
    run = out_path or new_run_dir(spark, "klines_to_daily_files")
    pages = read_kline_pages(spark, data_dir)
    if symbol is not None:
        pages = pages.where(F.col("symbol") == symbol)
    bars, bad = parse_klines(pages, need_trades=False)
    bars = bars.withColumn("date", F.to_date("date_time"))
    if start_date is not None:
        bars = bars.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        bars = bars.where(F.col("date") <= F.lit(end_date).cast("date"))
    write_days(bars, f"{run}/days")
    bad.coalesce(1).write.mode("overwrite").json(f"{run}/bad_pages")
    return read_daily_bars(spark, f"{run}/days").select(*DAY_BARS)


def bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute OHLCV bars per symbol from distinct trades."""
    return aggregate_trades(read_trades(spark, data_dir), "1 minute").select(*BAR_OUT, "n_trades")


def hourly_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-hour OHLCV bars per symbol from distinct trades."""
    return aggregate_trades(read_trades(spark, data_dir), "1 hour").select(*BAR_OUT, "n_trades")


# Differences smaller than this share of the bar's value are rounding noise.
NOISE = 1e-9


def bars_against_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """File bars minus the bars rebuilt from trades, for every minute that both sources hold."""
    files, rebuilt = clean(spark, data_dir), aggregate_trades(read_trades(spark, data_dir))

    def difference(name: str):
        gap = files[name] - rebuilt[name]
        return F.when(F.abs(gap) < NOISE * F.abs(files[name]), 0.0).otherwise(gap).alias(f"{name}_diff")

    both = files.join(rebuilt, (files["symbol"] == rebuilt["symbol"]) & (files["date_time"] == rebuilt["date_time"]))
    return both.select(files["symbol"], files["date_time"], *[difference(c) for c in VALUES])


# The same comparison in SQL over ``minute_bars`` and ``trades``.
BARS_AGAINST_TRADES_SQL = f"""
with lines as (
  select split_part(source_file, '_', 1) as pair, try_cast(date_time as timestamp) as minute, * exclude (date_time)
  from minute_bars
  where open is not null and high is not null and low is not null and close is not null and volume > 0
), files as (
  select * from lines where minute is not null
  qualify row_number() over (partition by pair, minute order by ingested_at desc, line_no desc, close desc) = 1
), rebuilt as ({MINUTE_BARS_FROM_TRADES_SQL})
select f.pair as symbol, f.minute as date_time,
  {", ".join(f"case when abs(f.{c} - r.{c}) < {NOISE} * abs(f.{c}) then 0 else f.{c} - r.{c} end as {c}_diff" for c in VALUES)}
from files f join rebuilt r on f.pair = r.symbol and f.minute = r.date_time
"""


def repair_bars_from_klines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean file bars, and traded klines for the minutes that the files lack or hold broken.

    ``origin`` tells ``file`` from ``kline``. The table is written like that of
    ``ingest_bar_files`` and read back.
    """
    path = out_path or f"{new_run_dir(spark, 'repair_bars_from_klines')}/bars"
    klines, _ = parse_klines(read_kline_pages(spark, data_dir))
    as_row = F.struct(*VALUES)
    files = clean(spark, data_dir).select("symbol", "date_time", as_row.alias("file"))
    pages = klines.where("volume > 0").select("symbol", "date_time", as_row.alias("kline"))
    table = files.join(pages, ["symbol", "date_time"], "full").select(
        "symbol",
        "date_time",
        F.coalesce("file", "kline").alias("bar"),
        F.when(F.col("file").isNotNull(), "file").otherwise("kline").alias("origin"),
        F.to_date("date_time").alias("date"),
    ).select("symbol", "date_time", "bar.*", "origin", "date")
    write_bar_table(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*BAR_OUT, "origin")


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade once: feed redeliveries removed."""
    return dedupe_feed(read_trades(spark, data_dir))


def _core13_train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    feats = preset_features(spark, data_dir, "core13")
    rows = labelled_rows(spark, data_dir, 1, feats).where(F.col("split") == "train")
    return rows, feats


def write_training_matrix(
    spark: SparkSession, data_dir: str, out_path: str | None = None, force: bool = False
) -> DataFrame:
    """Train rows of the h = 1 core13 data set as a headerless matrix (label first), read back.

    Without ``force`` an output that is present stays as it is.
    """
    path = out_path or f"{new_run_dir(spark, 'write_training_matrix')}/matrix"
    rows, feats = _core13_train(spark, data_dir)
    write_matrix(rows, path, "label", feats, force=force)
    return read_matrix(spark, path, len(feats))


def read_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A written core13 matrix read back as label plus feature array; no line is lost."""
    path = f"{new_run_dir(spark, 'read_training_matrix')}/matrix"
    rows, feats = _core13_train(spark, data_dir)
    write_matrix(rows, path, "label", feats, force=True)
    return matrix_as_vectors(read_matrix(spark, path, len(feats)), len(feats))


def results_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split metrics of each stored linear model written as one JSON document and read back."""
    path = f"{new_run_dir(spark, 'results_round_trip')}/results"
    models = sorted(row[0] for row in read_table(spark, data_dir, "linear_weights").select("model").distinct().collect())
    base = rows_for_models(spark, data_dir, models)
    parts = [evaluate_splits(scored_linear(spark, data_dir, name, base)).withColumn("experiment", F.lit(name)) for name in models]
    write_results(reduce(DataFrame.unionByName, parts), path)
    return read_results(spark, path)


def model_round_trip(spark: SparkSession, data_dir: str, name: str = "lin_small8_h1") -> DataFrame:
    """A stored linear model saved with its metadata, loaded again and used to score its labelled rows."""
    path = f"{new_run_dir(spark, 'model_round_trip')}/model"
    original = stored_linear_model(spark, data_dir, name)
    original.save(spark, path)
    loaded = LinearModel.load(spark, path)
    rows = labelled_rows(spark, data_dir, int(name.rsplit("_h", 1)[1]), loaded.features)
    return loaded.transform(rows).select("symbol", "date_time", "prediction")


def _typed_versions(raw: DataFrame) -> DataFrame:
    return raw.select(
        symbol_from_file("source_file").alias("symbol"),
        parse_time("date_time").alias("date_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "ingested_at",
        "line_no",
    ).where(F.col("date_time").isNotNull())


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge bar versions into a bar table: per (symbol, minute) the latest ``ingested_at`` wins.

    Ties break on the larger ``line_no``. ``seen`` keeps the distinct load times of
    each minute, so merging the same updates again changes nothing.
    """
    both = stored.select(*stored.columns).unionByName(
        updates.select(*[c for c in updates.columns if c != "seen"]).withColumn("seen", F.array("ingested_at"))
    )
    pick = F.struct("ingested_at", "line_no")
    vals = F.struct("open", "high", "low", "close", "volume", "ingested_at", "line_no")
    merged = both.groupBy("symbol", "date_time").agg(
        F.max_by(vals, pick).alias("_v"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen")
    )
    return merged.select("symbol", "date_time", "_v.*", "seen")


def upsert_bars(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge bar versions into the table at ``path``, partitioned by date; only dates in ``updates`` are rewritten.

    Merging the same updates again changes nothing.
    """
    updates = updates.withColumn("date", F.to_date("date_time"))
    touched = _read_versions(spark, path, updates).join(updates.select("date").distinct(), "date", "left_semi")
    # Stored first: the write below replaces the partitions that this reads.
    _write_versions(materialize(merge_latest(touched.drop("date"), updates.drop("date"))), path)


def _read_versions(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """The stored table at ``path``, also if it has no rows yet; ``versions`` has the columns that were merged into it."""
    fields = T.StructType([versions.schema[c] for c in ("symbol", "date_time", *VALUES, "ingested_at", "line_no")])
    fields.add("seen", T.ArrayType(versions.schema["ingested_at"].dataType)).add("date", "date")
    return spark.read.schema(fields).parquet(path)


def _write_versions(merged: DataFrame, path: str) -> None:
    days = merged.withColumn("date", F.to_date("date_time")).repartition("date", F.pmod(F.xxhash64("symbol"), F.lit(8)))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def upsert_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later loads into a bar table built from the first load of each minute."""
    path = f"{new_run_dir(spark, 'upsert_bar_corrections')}/bars"
    typed = _typed_versions(raw_bar_lines(spark, data_dir))
    first = F.min("ingested_at").over(Window.partitionBy("symbol", "date_time"))
    marked = typed.withColumn("_first", first)
    target = marked.where(F.col("ingested_at") == F.col("_first")).drop("_first")
    source = marked.where(F.col("ingested_at") > F.col("_first")).drop("_first")
    empty = target.limit(0).withColumn("seen", F.array("ingested_at"))
    _write_versions(merge_latest(empty, target), path)
    upsert_bars(spark, path, source)
    return _read_versions(spark, path, source).select(
        "symbol", "date_time", "open", "high", "low", "close", "volume", "ingested_at", F.size("seen").cast("bigint").alias("version")
    )


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes of each listed symbol that the bar files lack, as requests of at most 500 minutes.

    A symbol still listed should have bars up to the latest one of any symbol. A minute
    counts as held if one line for it breaks no bar rule.
    """
    lines = raw_bar_lines(spark, data_dir)
    latest = lines.agg(minute_number(F.max(parse_time("date_time")))).first()[0]
    listed, delisted = (F.col(c).cast("timestamp_ntz") for c in ("listed_at", "delisted_at"))
    instant = F.expr("interval 1 microsecond")
    periods = read_table(spark, data_dir, "symbols").select(
        "symbol", (minute_number(listed - instant) + 1).alias("first"), F.coalesce(minute_number(delisted - instant), F.lit(latest).cast("long")).alias("last"),
    )
    valid = lines.where(bar_rule_violation(lines).isNull()).select(symbol_from_file("source_file").alias("symbol"), parse_time("date_time").alias("at"))
    return missing_minutes(valid.where(F.second("at") == 0).select("symbol", minute_number(F.col("at")).alias("minute")), periods)


# The same requests in SQL over ``symbols`` and ``minute_bars``.
PLAN_BACKFILL_SQL = """
with lines as (
  select split_part(source_file, '_', 1) as pair, try_cast(date_time as timestamp) as minute, * exclude (date_time) from minute_bars
), held as (
  select distinct pair, minute from lines
  where least(open, high, low, close) > 0 and open is not null and high is not null and low is not null and close is not null
    and volume >= 0 and high >= low and open between low and high and close between low and high
), expected as (
  select symbol, unnest(generate_series(
    date_trunc('minute', listed_at + interval '59.999999 seconds'),
    coalesce(delisted_at - interval 1 microsecond, (select max(minute) from lines)), interval 1 minute)) as minute
  from symbols
), missing as (
  select e.*, epoch(minute) // 60 - row_number() over (partition by symbol order by minute) as run
  from expected e where not exists (from held h where h.pair = e.symbol and h.minute = e.minute)
), numbered as (
  select *, (row_number() over (partition by symbol, run order by minute) - 1) // 500 as page from missing
)
select symbol, min(minute) as start_time, max(minute) as end_time, count(*) as minutes from numbered group by symbol, run, page
"""
