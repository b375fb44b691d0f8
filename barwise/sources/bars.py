"""Bar files: raw lines, clean bars and quality checks.

A bar file is one CSV per symbol and day, ``{symbol}_{YYYY-MM-DD}.csv``, with the
header ``date_time,open,high,low,close,volume``. Files arrive in any order, may be
loaded twice, and single minutes may be corrected by a later load. The raw form
keeps one row per file line (``source_file``, ``line_no``, ``ingested_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.tables import read_table

BAR_COLUMNS = ("date_time", "open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def parse_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp; unparseable text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, text).try_cast("timestamp_ntz")


def symbol_from_file(file_col) -> Column:
    """The symbol is the file-name text before the first underscore."""
    file_col = F.col(file_col) if isinstance(file_col, str) else file_col
    base = F.regexp_extract(file_col, r"([^/]*)$", 1)
    return F.substring_index(base, "_", 1)


def raw_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``minute_bars`` table, read with its fixed schema."""
    return read_table(spark, data_dir, "minute_bars", RAW_BAR_SCHEMA)


def read_bars(raw: DataFrame) -> DataFrame:
    """Every raw line typed: symbol from the file name, date_time parsed, nothing dropped."""
    missing = [c for c in ("source_file", "line_no", *BAR_COLUMNS) if c not in raw.columns]
    if missing:
        raise ValueError(f"bar input lacks columns: {', '.join(missing)}")
    return raw.select(
        "source_file",
        "line_no",
        symbol_from_file("source_file").alias("symbol"),
        parse_time("date_time").alias("date_time"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def read_bar_folder(spark: SparkSession, path: str) -> DataFrame:
    """Traded bars of a folder of headed CSV files, one per symbol and day; the symbol comes from the file name.

    Columns go by each file's own header, in any order; a file that lacks a bar column
    fails the read. A file holds one day of minutes, so each is read as a whole, without
    a shuffle. Repeated lines stay, and empty prices are null.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.split(F.regexp_replace("value", '["\\uFEFF]', ""), r"\r?\n").alias("_lines"),
    )
    header = F.transform(F.split(F.get("_lines", F.lit(0)), ","), F.trim)
    missing = F.array_except(F.array(*[F.lit(c) for c in BAR_COLUMNS]), header)
    problem = F.concat(F.lit("bar file "), "source_file", F.lit(" lacks columns: "), F.array_join(missing, ", "))
    checked = F.when(F.size(missing) == 0, header).otherwise(F.raise_error(problem))
    data = F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0)))
    # The filter makes files without data lines pass the check too.
    lines = files.where(F.size(checked) > 0).select("source_file", header.alias("_header"), F.explode(data).alias("_line"))

    def value(name: str) -> Column:
        place = F.array_position("_header", F.lit(name)).cast("int") - 1
        return F.trim(F.get(F.split("_line", ","), place))

    bars = lines.select(
        "source_file",
        symbol_from_file("source_file").alias("symbol"),
        parse_time(value("date_time")).alias("date_time"),
        *[value(c).try_cast("double").alias(c) for c in BAR_COLUMNS[1:]],
    )
    return filter_traded(bars)


def require_ohlcv(df: DataFrame) -> DataFrame:
    """Fail unless the six bar columns exist (exact, case-sensitive names); pass all columns through."""
    missing = [c for c in BAR_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"bar input lacks required columns: {', '.join(missing)}")
    return df


def filter_traded(df: DataFrame) -> DataFrame:
    """Keep bars with volume strictly above zero; null, zero and negative volume are dropped."""
    return df.where(F.col("volume") > 0)


def valid_lines(raw: DataFrame, traded_only: bool = True) -> DataFrame:
    """Typed raw lines with their ``date``, without those that have no price or time (and, with ``traded_only``, volume above zero)."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    if traded_only:
        cond = cond & (F.col("volume") > 0)
    return (
        raw.where(cond)
        .select(
            symbol_from_file("source_file").alias("symbol"),
            parse_time("date_time").alias("date_time"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "ingested_at",
            "line_no",
        )
        .where(F.col("date_time").isNotNull())
        .withColumn("date", F.to_date("date_time"))
    )


def latest_load(lines: DataFrame, within: str) -> DataFrame:
    """One line per symbol, ``within`` and minute: that of the latest load, ties broken by larger ``line_no`` and then larger close.

    The other values only make the choice the same wherever copies of the lines are.
    """
    latest = Window.partitionBy("symbol", within, "date_time").orderBy(
        *[F.col(c).desc() for c in ("ingested_at", "line_no", "close")], "open", "high", "low", "volume"
    )
    return (
        lines.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("symbol", "date_time", "open", "high", "low", "close", "volume", within)
    )


def clean_bars(raw: DataFrame, traded_only: bool = True) -> DataFrame:
    """One typed bar per (symbol, minute): the latest load of each minute wins.

    Rows with a null price (and, with ``traded_only``, volume not above zero) are
    dropped first. Among the remaining copies of a minute the row with the latest
    ``ingested_at`` is kept, ties broken by larger ``line_no`` and then larger close.

    Plan: one hash exchange on (symbol, date). All copies of a minute share a day,
    so the de-duplication runs inside that partitioning, and so does the row index
    that follows (``row_index`` buckets by the same ``date`` column). A day holds at
    most 1,440 minute bars, so no partition grows with the length of a series.
    """
    return latest_load(valid_lines(raw, traded_only).repartition("symbol", "date"), "date")


QUARANTINE_RULES = (
    "null_price",
    "null_volume",
    "negative_volume",
    "nonpositive_price",
    "high_below_low",
    "outside_range",
    "bad_time",
)


def bar_rule_violation(df: DataFrame) -> Column:
    """The first bar rule a raw line breaks, in ``QUARANTINE_RULES`` order, else null."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    null_price = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    nonpos = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)
    outside = (o > h) | (o < lo) | (c > h) | (c < lo)
    return (
        F.when(null_price, "null_price")
        .when(v.isNull(), "null_volume")
        .when(v < 0, "negative_volume")
        .when(nonpos, "nonpositive_price")
        .when(h < lo, "high_below_low")
        .when(outside, "outside_range")
        .when(parse_time(F.col("date_time")).isNull(), "bad_time")
    )


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Raw lines with ``reason`` (first rule broken, or null) and ``quarantined``; judged line by line."""
    return raw.withColumn("reason", bar_rule_violation(raw)).withColumn("quarantined", F.col("reason").isNotNull())


def file_inventory(raw: DataFrame) -> DataFrame:
    """One row per source file: lines, distinct minutes, first and last bar time, distinct loads."""
    t = parse_time("date_time")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("date_time").alias("n_distinct_minutes"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count_distinct("ingested_at").alias("loads"),
    )


def explore_bar_data(raw: DataFrame) -> DataFrame:
    """Per symbol: files, raw lines, traded lines, clean bars, first and last clean bar time."""
    sym = symbol_from_file("source_file")
    lines = raw.groupBy(sym.alias("symbol")).agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("volume") > 0).alias("n_traded"),
    )
    bars = clean_bars(raw).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )
    return lines.join(bars, "symbol", "left").select(
        "symbol",
        "n_files",
        "n_lines",
        "n_traded",
        F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
        "first_time",
        "last_time",
    )


def select_range(bars: DataFrame, symbol: str, start_date=None, end_date=None) -> DataFrame:
    """Clean bars of one symbol with start_date <= date <= end_date.

    Defaults: end_date is the symbol's last bar date and start_date is 180 days
    before it. The defaults are derived by a one-row aggregate joined back, so no
    value travels through the driver.
    """
    one = bars.where(F.col("symbol") == F.lit(symbol))
    d = F.to_date("date_time")
    if end_date is not None and start_date is not None:
        return one.where(d.between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    bounds = one.groupBy("symbol").agg(F.max(d).alias("_last"))
    end = F.lit(end_date).cast("date") if end_date is not None else F.col("_last")
    start = F.lit(start_date).cast("date") if start_date is not None else F.date_sub(end, 180)
    return one.join(F.broadcast(bounds), "symbol").where(d.between(start, end)).drop("_last")


# Raw bar lines that traded, in SQL over the ``minute_bars`` table.
TRADED_LINES_SQL = "select * from minute_bars where volume > 0"
