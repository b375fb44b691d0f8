"""Labels, signals and the chronological split.

Labels look ahead, so they are built with equi-joins on (key, position) rather
than ``lead`` over a whole-series window: the row at position u is joined to the
row at u + h. The join keys are unique per row, so the exchange is even however
long a series is. Rows from ``store_indexed`` may bring the later values along; then
nothing is joined.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.scalar import bps, ratio_change, sign_int
from barwise.operators.series import POS, later_name, row_index


def lead_values(
    df: DataFrame, value: str, steps: Sequence[int], keys: Sequence[str] = ("symbol",), pos: str = POS, prefix: str = "_lead_"
) -> DataFrame:
    """Add ``{prefix}{h}`` = value at position pos + h of the same series (null past the end).

    The later rows are copied once per step with their position moved back by h,
    grouped on the target position and joined to the rows: one exchange of the rows
    and one of the copies, both hashed on (keys, position).
    """
    keys = list(keys)
    steps = list(steps)
    if all(later_name(value, h) in df.columns for h in steps):
        return df.withColumns({f"{prefix}{h}": F.col(later_name(value, h)) for h in steps})
    ahead = (
        df.select(*keys, F.col(pos).alias("_src"), F.col(value).alias("_v"))
        .withColumn("_h", F.explode(F.array(*[F.lit(h) for h in steps])))
        .select(*keys, (F.col("_src") - F.col("_h")).alias(pos), "_h", "_v")
        .where(F.col(pos) >= 0)
    )
    picked = ahead.groupBy(*keys, pos).agg(*[F.max(F.when(F.col("_h") == h, F.col("_v"))).alias(f"{prefix}{h}") for h in steps])
    return df.join(picked, [*keys, pos], "left")


def forward_return(
    rows: DataFrame,
    horizon: int,
    keys: Sequence[str] = ("symbol",),
    pos: str = "u",
    label: str | None = None,
    order: str = "date_time",
) -> DataFrame:
    """Add ``{h}m_fwd_chg`` = bps(close[u+h], close[u]) and drop rows without u + h.

    Positions ``u`` count the given rows (for example complete feature rows), so the
    horizon counts surviving rows. ``u`` is computed when absent.
    """
    label = label or f"{horizon}m_fwd_chg"
    if pos not in rows.columns:
        rows = row_index(rows, keys, order=order, out=pos)
    out = lead_values(rows, "close", [horizon], keys, pos, prefix="_fc_")
    return out.where(F.col(f"_fc_{horizon}").isNotNull()).withColumn(label, bps(F.col(f"_fc_{horizon}"), F.col("close"))).drop(
        f"_fc_{horizon}"
    )


def forward_returns_long(
    rows: DataFrame, horizons: Sequence[int] = (1, 5, 10), keys: Sequence[str] = ("symbol",), pos: str = "u"
) -> DataFrame:
    """One row per (row, horizon) with ``fwd_chg`` in bps; rows without u + h are absent."""
    keys = list(keys)
    if pos not in rows.columns:
        rows = row_index(rows, keys, out=pos)
    led = lead_values(rows, "close", horizons, keys, pos, prefix="_fc_")
    sizes = [c for c in (f"{pos}_rows",) if c in rows.columns]
    stacked = led.select(
        *keys,
        "date_time",
        pos,
        *sizes,
        "close",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_fc_{h}").alias("_f")) for h in horizons])).alias("_x"),
    )
    return stacked.where(F.col("_x._f").isNotNull()).select(
        *keys, "date_time", pos, *sizes, F.col("_x.horizon").alias("horizon"), bps(F.col("_x._f"), F.col("close")).alias("fwd_chg")
    )


def forward_direction(
    rows: DataFrame, horizons: Sequence[int] = (1, 10, 60), keys: Sequence[str] = ("symbol",), pos: str = POS, prefix: str = "sign_"
) -> DataFrame:
    """``{prefix}{h}`` = sign(close[t+h] / close[t] - 1) as -1, 0 or 1; null for the last h rows."""
    led = lead_values(rows, "close", horizons, keys, pos, prefix="_fd_")
    for h in horizons:
        led = led.withColumn(f"{prefix}{h}", sign_int(ratio_change(F.col(f"_fd_{h}"), F.col("close")))).drop(f"_fd_{h}")
    return led


def chronological_split(
    rows: DataFrame,
    ratio: float = 0.6,
    keys: Sequence[str] = ("symbol",),
    pos: str = "u",
    gap: int = 0,
    out: str = "split",
    sizes: DataFrame | Column | None = None,
) -> DataFrame:
    """Per series, positions u < floor(n * ratio) are ``train``, the rest ``test``; no shuffle of rows.

    ``n`` is the row count of the series, computed in double arithmetic as
    floor(n * ratio); callers that know it pass ``sizes``, a table (keys, n) or a column
    of the rows, and spare a pass over the rows. With ``gap`` > 0, the last ``gap`` train rows are dropped so
    that train labels cannot reach into the test period.
    """
    keys = list(keys)
    if pos not in rows.columns:
        rows = row_index(rows, keys, out=pos)
    if isinstance(sizes, Column):
        rows = rows.withColumn("_n", sizes)
    else:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) if sizes is None else sizes
        rows = rows.join(sizes.select(*keys, F.col("n").alias("_n")), keys)
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(ratio)))
    out_df = rows.withColumn(out, F.when(F.col(pos) < cut, F.lit("train")).otherwise(F.lit("test")))
    if gap:
        out_df = out_df.where(~((F.col(out) == "train") & (F.col(pos) >= cut - gap)))
    return out_df.drop("_n")


def signal_metrics(
    df: DataFrame, prediction: str, labels: dict[int, str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Per (keys, horizon) over rows with a label: how often the signal fires and how often it is right.

    ``prediction_accuracy`` counts rows where prediction equals label, including flat
    rows without a signal, over rows with a signal, so it can exceed 1;
    ``strict_accuracy`` counts only rows with a signal. Zero denominators give null.
    """
    keys = list(keys)
    long = df.select(
        *keys,
        F.col(prediction).alias("_p"),
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("_y")) for h, c in labels.items()])).alias("_x"),
    ).select(*keys, "_p", F.col("_x.horizon").alias("horizon"), F.col("_x._y").alias("_y"))
    long = long.where(F.col("_y").isNotNull())
    p, y = F.col("_p"), F.col("_y")
    fired = F.count_if(p != 0)
    return long.groupBy(*keys, "horizon").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.try_divide(fired, F.count(F.lit(1))).alias("prediction_frequency"),
        F.try_divide(F.count_if(p == y), fired).alias("prediction_accuracy"),
        F.try_divide(F.count_if((p != 0) & (p == y)), fired).alias("strict_accuracy"),
    )


def candle_direction(open_col: Column | str = "open", close_col: Column | str = "close") -> Column:
    """``red`` when open > close, else ``green`` (a tie is green)."""
    o = F.col(open_col) if isinstance(open_col, str) else open_col
    c = F.col(close_col) if isinstance(close_col, str) else close_col
    return F.when(o > c, F.lit("red")).otherwise(F.lit("green"))
