"""The last known value of an event series at given times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    times: DataFrame, events: DataFrame, value: str, keys: Sequence[str] = (), at: str = "at", time: str = "ts", tie: Sequence[str] = (), out: str | None = None,
) -> DataFrame:
    """``times`` (keys, ``at``) with the ``value`` of the last event strictly before ``at``, null before the first.

    Events at the same time count in the order of ``tie``; events without a time or value
    don't count. Work is cut into hours: inside an hour the values run on from event to
    event, and a table with one row per key and hour carries the last value to later hours.
    A series that holds most events therefore spreads over its hours.
    """
    keys, out = list(keys), out or value
    hour = lambda c: F.date_trunc("hour", c)
    # One event for each time is enough, and repeated deliveries disappear.
    last = F.max_by(value, F.struct(*tie)) if tie else F.max(value)
    moments = events.where(F.col(value).isNotNull() & F.col(time).isNotNull()).groupBy(*keys, F.col(time).alias("_at")).agg(last.alias("_value"))
    asked = times.select(*keys, F.col(at).alias("_at")).distinct()
    both = moments.select(*keys, "_at", "_value", F.lit(1).alias("_kind")).unionByName(
        asked.select(*keys, "_at", F.lit(None).cast(events.schema[value].dataType).alias("_value"), F.lit(0).alias("_kind"))
    ).withColumn("_hour", hour(F.col("_at")))

    # A question comes before an event of the same time, so it doesn't see it.
    so_far = Window.partitionBy(*keys, "_hour").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_kind = 0")
    ends = both.groupBy(*keys, "_hour").agg(F.max_by("_value", F.when(F.col("_kind") == 1, F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_hour", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = inside.join(carried, [*keys, "_hour"]).select(*keys, F.col("_at").alias(at), F.coalesce("_value", "_carried").alias(out))
    return times.join(found, [*keys, at], "left")
