"""Window statistics of any length, at a constant cost a row.

A series is cut into chunks as long as the window. The last n rows before any position are
then the end of one chunk and the start of the next, and running statistics of both kinds,
one from the front and one from the back of each chunk, combine into that of the window.

Exponential means run inside blocks; each block passes its state on to the next one, so
they remember the whole series whatever their span. The table that carries the state has one
short row per block.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.series import POS
from barwise.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("mean", "sum", "min", "max", "std")
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Rolling:
    """``statistic`` (see STATISTICS) of the column ``of`` over ``rows`` rows, the current one included."""

    statistic: str
    of: str
    rows: int


def _summary(column: str, w) -> Column:
    c = F.col(column)
    return F.struct(
        F.count(c).over(w).alias("n"), F.avg(c).over(w).alias("mean"), (F.var_pop(c).over(w) * F.count(c).over(w)).alias("square"),
        F.min(c).over(w).alias("low"), F.max(c).over(w).alias("high"),
    )


def _statistic(kind: str, rows: int, a: Column, b: Column) -> Column:
    """The statistic of both summaries together; ``b`` may be null where ``a`` covers the window."""
    alone = b["n"].isNull()
    mean = F.when(alone, a["mean"]).otherwise((a["mean"] * a["n"] + b["mean"] * b["n"]) / rows)
    low, high = F.least(a["low"], b["low"]), F.greatest(a["high"], b["high"])
    step = a["mean"] - b["mean"]
    square = F.when(alone, a["square"]).otherwise(a["square"] + b["square"] + step * step * a["n"] * b["n"] / rows)
    found = {
        "mean": mean, "sum": mean * rows, "min": low, "max": high,
        # Equal values have no deviation, whatever rounding says.
        "std": F.when(F.lit(rows > 1), F.when(low == high, 0.0).otherwise(F.sqrt(square / max(rows - 1, 1)))),
    }[kind]
    return F.when(a["n"] + F.coalesce(b["n"], F.lit(0)) == rows, found)


def rolling(df: DataFrame, wanted: dict[str, Rolling], keys: Sequence[str] = ("symbol",), pos: str = POS) -> DataFrame:
    """``df`` with one column for each of ``wanted``, null unless all values in the window are present.

    ``pos``: dense position in the series, from 0.
    """
    keys = list(keys)
    for rows in sorted({r.rows for r in wanted.values()}):
        asked = {out: r for out, r in wanted.items() if r.rows == rows}
        if rows < 1 or any(r.statistic not in STATISTICS for r in asked.values()):
            raise ValueError(f"windows need at least one row and one of these statistics: {', '.join(STATISTICS)}")
        columns = sorted({r.of for r in asked.values()})
        i, own = F.col(pos) % rows, F.col("_copy") == 0
        # Each chunk gets a copy of the one before it, of which only the values asked for are sent.
        copies = F.when(i > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        placed = df.withColumn("_copy", F.explode(copies)).withColumn("_chunk", F.expr(f"{pos} div {rows}") + F.col("_copy"))
        placed = placed.select(
            *[F.col(f"`{c}`") if c in (*keys, pos, *columns) else F.when(own, F.col(f"`{c}`")).alias(c) for c in df.columns], "_copy", "_chunk"
        ).repartition(*keys, "_chunk")
        # Copies are summed up from the back of their chunk, a chunk's own rows from its front.
        run = Window.partitionBy(*keys, "_chunk", "_copy").orderBy(F.when(own, F.col(pos)).otherwise(-F.col(pos)))
        summed = placed.select("*", *[_summary(c, run).alias(f"_f{k}") for k, c in enumerate(columns)])
        # The window starts in the copied chunk, except for the last row of a chunk.
        start = Window.partitionBy(*keys, "_chunk").orderBy(pos)
        both = summed.select("*", *[F.when(i < rows - 1, F.lag(f"_f{k}", rows - 1).over(start)).alias(f"_b{k}") for k in range(len(columns))]).where(own)
        found = {out: _statistic(r.statistic, rows, F.col(f"_f{columns.index(r.of)}"), F.col(f"_b{columns.index(r.of)}")) for out, r in asked.items()}
        df = both.select(*[F.col(f"`{c}`") for c in df.columns], *[c.alias(out) for out, c in found.items()])
    return df


def exponential_means(df: DataFrame, wanted: dict[str, tuple[str, float]], keys: Sequence[str] = ("symbol",), pos: str = POS) -> DataFrame:
    """``df`` with an adjusted exponential mean for each of ``wanted`` (column and span), all found together.

    The rows are stored once: one pass sums up each block, another adds the running sums
    inside a block to what the earlier blocks pass on.
    """
    keys = list(keys)
    if any(span <= 1 for _, span in wanted.values()):
        raise ValueError("an exponential mean needs a span above 1")
    rates = [-math.log1p(-2 / (span + 1)) for _, span in wanted.values()]
    size = max(1, min(BLOCK_ROWS, int(500 / max(rates))))
    rows = materialize(df.withColumn("_block", F.expr(f"{pos} div {size}")))
    j = F.col(pos) % size
    sums, weights = {}, {}
    for k, ((value, _), rate) in enumerate(zip(wanted.values(), rates)):
        growth = F.exp(j * rate)
        sums[f"_sum{k}"] = F.sum(F.col(value).cast("double") * growth)
        weights[f"_weight{k}"] = F.sum(F.when(F.col(value).isNotNull(), growth))
    blocks = rows.groupBy(*keys, "_block").agg(*[c.alias(name) for name, c in (sums | weights).items()])
    fields = T.StructType([df.schema[key] for key in keys]).add("_block", "long")
    for k in range(len(rates)):
        fields.add(f"_start{k}", "double").add(f"_earlier{k}", "double")

    def carry(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("_block")
        found = table[[*keys, "_block"]].copy()
        for k, rate in enumerate(rates):
            mean, weight, passed = np.nan, 0.0, []
            end, step = math.exp(-rate * (size - 1)), math.exp(-rate * size)
            for block_sum, block_weight in zip(table[f"_sum{k}"], table[f"_weight{k}"]):
                passed.append((mean, weight))
                weight *= step
                if not np.isnan(block_weight):
                    total = block_sum * end + (mean * weight if weight else 0.0)
                    weight += block_weight * end
                    mean = total / weight
            found[[f"_start{k}", f"_earlier{k}"]] = np.array(passed, float)
        return found

    run = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    # Placed first, so that the weighted values are made after the shuffle and not sent with the rows.
    rows = rows.repartition(*keys, "_block").select("*", *[c.over(run).alias(name) for name, c in (sums | weights).items()])
    rows = rows.join(blocks.groupBy(*keys).applyInPandas(carry, fields), [*keys, "_block"])
    means = []
    for k, (out, rate) in enumerate(zip(wanted, rates)):
        # Until the block has a value of its own, the mean of the earlier blocks stands.
        decay, start = F.exp(-j * rate), F.col(f"_start{k}")
        earlier = F.col(f"_earlier{k}") * F.exp(-(j + 1) * rate)
        total = F.col(f"_sum{k}") * decay + F.when(earlier > 0, start * earlier).otherwise(0.0)
        weight = F.col(f"_weight{k}")
        means.append(F.when(weight.isNotNull(), total / (weight * decay + earlier)).otherwise(F.nanvl(start, F.lit(None))).alias(out))
    return rows.select(*df.columns, *means)


def exponential_mean(
    df: DataFrame, value: str, out: str, *, span: float | None = None, alpha: float | None = None, recursive: bool = False,
    keys: Sequence[str] = ("symbol",), pos: str = POS,
) -> DataFrame:
    """``df`` with the exponential mean of ``value`` over its whole series, for any ``span`` or ``alpha`` = 2 / (span + 1).

    Adjusted: weights fall by 1 - alpha a row and are divided by their sum. ``recursive``:
    the mean starts at the first value; a value that comes g rows after the last one moves
    it by alpha / (alpha + (1 - alpha)^g) of the difference. A missing value repeats the mean.
    """
    keys = list(keys)
    alpha = 2 / (span + 1) if alpha is None else alpha
    if not 0 < alpha < 1:
        raise ValueError("an exponential mean needs a span above 1 or an alpha between 0 and 1")
    if not recursive:
        return exponential_means(df, {out: (value, 2 / alpha - 1)}, keys, pos)
    rate = -math.log1p(-alpha)
    size = max(1, min(BLOCK_ROWS, int(500 / rate)))
    run = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    x, present = F.col(value).cast("double"), F.col(value).isNotNull()
    rows = df.withColumn("_block", F.expr(f"{pos} div {size}")).withColumn("_j", F.col(pos) % size)
    before = F.last(F.when(present, F.col(pos)), ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_gap", F.when(present, F.col(pos) - before))
    faded = F.exp(-F.col("_gap") * rate)
    # The first value of a block waits for what the earlier blocks pass on.
    rows = rows.withColumn("_kept", F.coalesce(F.ln(faded / (faded + alpha)), F.lit(0.0))).withColumn("_log", F.sum("_kept").over(run))
    moved = F.when(F.col("_gap").isNotNull(), x * alpha / (faded + alpha) * F.exp(-F.col("_log")))
    rows = rows.withColumn("_sum", F.coalesce(F.sum(moved).over(run), F.lit(0.0)))
    rows = rows.withColumn("_first", F.first(F.when(present, x), ignorenulls=True).over(run))
    at = F.when(present, F.col(pos))
    state = [F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.min_by(x, at).alias("first"), F.max_by("_log", pos).alias("log"), F.max_by("_sum", pos).alias("sum")]
    rows = materialize(rows)
    blocks = rows.groupBy(*keys, "_block").agg(*state)
    names = ["_start", "_earlier"]
    fields = T.StructType([df.schema[key] for key in keys]).add("_block", "long")
    for name in names:
        fields.add(name, "double")

    def carry(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("_block")
        found = []
        mean, last = np.nan, np.nan
        for row in table.itertuples(index=False):
            start = row.first
            if not np.isnan(mean) and not np.isnan(row.first):
                left = math.exp(-rate * (row.first_at - last))
                start = (left * mean + alpha * row.first) / (left + alpha)
            found.append((start, mean))
            if not np.isnan(row.first):
                mean, last = math.exp(row.log) * (start + row.sum), row.last_at
        return table[[*keys, "_block"]].assign(**dict(zip(names, np.array(found, float).T)))

    carried = blocks.groupBy(*keys).applyInPandas(carry, fields)
    rows = rows.join(carried, [*keys, "_block"])
    # NaN marks a state that no value has reached yet.
    here = F.exp("_log") * (F.col("_start") + F.col("_sum"))
    mean = F.nanvl(F.when(F.col("_first").isNotNull(), here).otherwise(F.col("_earlier")), F.lit(None))
    return rows.select(*df.columns, mean.alias(out))
