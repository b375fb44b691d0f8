"""Simulated trading on forecasts, for series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize


def daily_balances(
    rows: DataFrame, prediction: str = "prediction", earned: str = "label", fee: float = 10.0, keys: Sequence[str] = ("symbol",), time: str = "date_time",
) -> DataFrame:
    """What a trader who follows the sign of ``prediction`` earns, per series and day.

    A position is held from its row to the next one and earns position * ``earned``. Every
    unit of change costs ``fee``, on the row where the position changes; the last position
    is closed at the cost of the last row. A null prediction means no position.

    Returns keys, date, row_count, gross_bps, cost_bps, balance_bps (all earned minus all
    costs up to the day's end) and drawdown_bps (the greatest fall of the balance below an
    earlier height, from 0 on). Rows are followed inside a day; days then pass on
    their last position, balance and greatest height.
    """
    keys = [*keys]
    rows = rows.select(*keys, F.to_date(time).alias("date"), F.col(time).alias("_at"), F.coalesce(F.signum(prediction), F.lit(0.0)).alias("_held"), F.col(earned).alias("_move"))
    rows = materialize(rows)
    by_day = Window.partitionBy(*keys).orderBy("date")
    ends = rows.groupBy(*keys, "date").agg(F.max("_at").alias("_end"), F.max_by("_held", "_at").alias("_last"))
    ends = ends.select(
        *keys, "date", F.lag("_last", 1, 0.0).over(by_day).alias("_before"), F.when(F.lead("date").over(by_day).isNull(), F.col("_end")).alias("_close"),
    )
    in_day = Window.partitionBy(*keys, "date").orderBy("_at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    changed = F.abs(F.col("_held") - F.coalesce(F.lag("_held").over(in_day), "_before")) + F.when(F.col("_at") == F.col("_close"), F.abs("_held")).otherwise(0.0)
    rows = rows.join(ends, [*keys, "date"]).withColumn("_cost", fee * changed).withColumn("_gross", F.col("_held") * F.col("_move"))
    rows = rows.withColumn("_balance", F.sum(F.col("_gross") - F.col("_cost")).over(so_far)).withColumn("_height", F.max("_balance").over(so_far))
    days = rows.groupBy(*keys, "date").agg(
        F.count("*").alias("row_count"), F.sum("_gross").alias("gross_bps"), F.sum("_cost").alias("cost_bps"),
        F.max("_balance").alias("_high"), F.min("_balance").alias("_low"), F.max(F.col("_height") - F.col("_balance")).alias("_fall"),
    )
    until, earlier = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("gross_bps") - F.col("cost_bps")
    days = days.withColumn("balance_bps", F.sum(net).over(until)).withColumn("_start", F.coalesce(F.sum(net).over(earlier), F.lit(0.0)))
    height = F.greatest(F.lit(0.0), F.max(F.col("_start") + F.col("_high")).over(earlier))
    days = days.withColumn("_fall", F.greatest("_fall", height - F.col("_start") - F.col("_low")))
    return days.select(*keys, "date", "row_count", "gross_bps", "cost_bps", "balance_bps", F.max("_fall").over(until).alias("drawdown_bps"))
