"""Which minutes a bar table lacks, as requests for fetching them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most minutes that one page of klines holds.
PAGE_MINUTES = 500
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def minute_number(time: Column) -> Column:
    """The number of the minute that ``time`` (without zone) lies in."""
    return F.floor(F.timestamp_diff("SECOND", F.expr(EPOCH), time) / 60)


def minute_time(number: Column) -> Column:
    return F.timestamp_add("MINUTE", number.cast("int"), F.expr(EPOCH))


def missing_minutes(held: DataFrame, periods: DataFrame, page: int = PAGE_MINUTES) -> DataFrame:
    """Unbroken runs of minutes that a symbol should have and doesn't, cut into requests of at most ``page`` minutes.

    held: symbol, minute (number; repeats are harmless). periods: symbol, first, last
    (numbers, both included), one row per symbol; an empty or unknown period gives nothing.
    Gaps are found inside days; a short row per day tells the next one where the last
    bar before it stands, so a symbol with most bars spreads over its days.

    Returns symbol, start_time, end_time, minutes.
    """
    periods = periods.where("first <= last")
    known = held.join(periods, "symbol").where("minute between first and last").select("symbol", "minute")
    # The minute after a period closes its last gap.
    known = known.union(periods.select("symbol", F.col("last") + 1)).distinct().withColumn("day", F.floor(F.col("minute") / 1440))
    by_day = Window.partitionBy("symbol").orderBy("day")
    days = known.groupBy("symbol", "day").agg(F.max("minute").alias("end"))
    days = days.join(periods, "symbol").select("symbol", "day", F.coalesce(F.lag("end").over(by_day), F.col("first") - 1).alias("before"))
    previous = F.coalesce(F.lag("minute").over(Window.partitionBy("symbol", "day").orderBy("minute")), "before")
    gaps = known.join(days, ["symbol", "day"]).select("symbol", (previous + 1).alias("from"), (F.col("minute") - 1).alias("to")).where("from <= to")
    cut = gaps.select("symbol", "to", F.explode(F.sequence("from", "to", F.lit(page).cast("long"))).alias("start"))
    end = F.least(F.col("start") + page - 1, "to")
    return cut.select("symbol", minute_time(F.col("start")).alias("start_time"), minute_time(end).alias("end_time"), (end - F.col("start") + 1).alias("minutes"))
