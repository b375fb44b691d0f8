"""Ordered-series primitives: row index, blocked frames and window statistics.

A series is the rows sharing the key columns, ordered by ``date_time``. Windows
count rows, never minutes, so every frame here is a ``rowsBetween`` frame.

Long series. ``Window.partitionBy(symbol)`` would run one symbol in one task, and
one symbol may hold a third of all rows. Instead:

* ``row_index`` numbers rows with per-(key, day) counts: the small count table gets
  running totals, is joined back, and a row number inside each day finishes the
  position. Days are bounded (at most 1,440 minute bars), so no task grows with a
  series.
* ``store_indexed`` gives the same positions to rows that are stored anyway. Only short
  tables are joined to the stored rows, so wide rows are not shuffled for a number.
* ``frame_blocks`` cuts positions into blocks of ``block_rows`` and copies the last
  ``halo_rows`` of each block into the next one as look-back. Windows then run per
  (key, block); the copies are dropped afterwards. Every finite window up to the
  halo length is exact.
* ``frame_unnumbered`` does the same for raw lines, which have no positions yet and may
  be copies, so they are shuffled once and not for cleaning, numbering and blocks.
* Exponential means have infinite memory but their weights fall below 2**-53
  after a few hundred rows, so a 1,024-row halo reproduces the full-history value
  to double precision. Inside a frame they are ratios of running sums weighted by
  ``d ** (c - j)``, centred on the frame middle ``c`` so that no weight overflows.
* Running totals that never forget (on-balance volume, the count of values seen)
  add the totals of earlier blocks, carried by ``carry_block_totals``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.session import materialize

POS = "t"
BLOCK = "_block"
HALO = "_halo"
FRAME_POS = "_j"

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing
CURRENT = Window.currentRow


@dataclass(frozen=True)
class Blocking:
    """Block layout for long series.

    ``block_rows`` rows per block; the last ``halo_rows`` rows of each block are
    also copied into the next block as look-back. The halo must cover the longest
    finite window (60 rows) and the decay of every exponential mean used.
    """

    block_rows: int = 4096
    halo_rows: int = 1024

    @property
    def frame_rows(self) -> int:
        return self.block_rows + self.halo_rows

    def validate(self) -> None:
        if self.halo_rows < 64:
            raise ValueError("halo_rows must be at least 64 to cover 60-row windows")
        if self.block_rows - self.halo_rows < 64:
            raise ValueError("block_rows must exceed halo_rows by at least 64")

    def check_decay(self, d: float) -> None:
        """Fail if an exponential mean with decay ``d`` cannot be computed exactly in this layout."""
        rate = -math.log(d)
        if self.frame_rows / 2 * rate > 600:
            raise ValueError(
                f"decay {d:.6f} overflows a {self.frame_rows}-row frame; use smaller block_rows"
            )
        if self.halo_rows * rate < 40:
            raise ValueError(f"decay {d:.6f} needs a halo longer than {self.halo_rows} rows")


def _keyed(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def row_index(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: str = "date_time",
    bucket: str = "date",
    out: str = POS,
) -> DataFrame:
    """Dense 0-based position of each row within its series, for series of any length.

    ``bucket`` is a column that is constant over runs of consecutive rows (the day by
    default; it is derived from ``order`` when absent). Counts per (keys, bucket) form a
    small table whose running totals give each bucket's first position; a row number
    inside the bucket adds the rest. ``order`` must be unique within a series.
    """
    keys = list(keys)
    if bucket not in df.columns:
        df = df.withColumn(bucket, F.to_date(order))
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = _keyed(keys).orderBy(bucket).rowsBetween(UNBOUNDED_PRECEDING, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, bucket).orderBy(order)
    return (
        df.join(offsets, [*keys, bucket])
        .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_offset")
    )


def later_name(column: str, steps: int) -> str:
    """Column of ``store_indexed`` that holds ``column`` of the row ``steps`` positions later."""
    return f"_{column}_in_{steps}"


def store_indexed(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: str = "date_time",
    bucket: str = "date",
    out: str = POS,
    later: dict[str, Sequence[int]] | None = None,
) -> DataFrame:
    """``df`` stored once, with the position ``out`` (see ``row_index``) and the row count ``{out}_rows`` of its series.

    ``later`` names columns and steps whose values that many rows later are wanted next to
    each row, as ``later_name``; they are null past the end of the series. They are found
    inside the bucket, and beyond its end among the first rows of the buckets after it.
    Rows already partitioned by (keys, bucket) are not shuffled.
    """
    keys = list(keys)
    if bucket not in df.columns:
        df = df.withColumn(bucket, F.to_date(order))
    within = Window.partitionBy(*keys, bucket).orderBy(order)
    wanted = [(column, h) for column, steps in (later or {}).items() for h in steps]
    ahead = [F.lead(column, h).over(within).alias(later_name(column, h)) for column, h in wanted]
    rows = materialize(df.select("*", F.row_number().over(within).alias("_k"), *ahead))
    return number_stored(rows, keys, bucket, out, later)


def number_stored(
    rows: DataFrame, keys: Sequence[str], bucket: str, out: str = POS, later: dict[str, Sequence[int]] | None = None
) -> DataFrame:
    """The positions and later values of ``store_indexed`` for stored rows that are numbered in each bucket by ``_k``.

    The numbers have no gaps but may start anywhere. Later values inside the bucket are there already.
    """
    keys = list(keys)
    wanted = [(column, h) for column, steps in (later or {}).items() for h in steps]
    before = _keyed(keys).orderBy(bucket).rowsBetween(UNBOUNDED_PRECEDING, -1)
    counts = rows.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"), F.min("_k").alias("_least"))
    # Stored, the short tables have a known size, so Spark can broadcast them instead of shuffling the rows.
    offsets = materialize(
        counts.select(*keys, bucket, "_least", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), F.sum("_n").over(_keyed(keys)).alias(f"{out}_rows"))
    )
    rows = rows.join(offsets, [*keys, bucket]).withColumn("_k", F.col("_k") - F.col("_least")).drop("_least")
    rows = rows.withColumn(out, (F.col("_offset") + F.col("_k")).cast("bigint"))
    if wanted:
        columns = sorted({column for column, _ in wanted})
        first = rows.where(F.col("_k") < max(h for _, h in wanted))
        first = materialize(first.select(*keys, F.col(out).alias("_at"), *[F.col(c).alias(f"_first_{c}") for c in columns]))
        for h in sorted({h for _, h in wanted}):
            rows = rows.join(first.withColumn(out, F.col("_at") - h).drop("_at"), [*keys, out], "left")
            found = {later_name(c, h): F.coalesce(later_name(c, h), f"_first_{c}") for c, steps in later.items() if h in steps}
            rows = rows.withColumns(found).drop(*[f"_first_{c}" for c in columns])
    return rows.drop("_offset", "_k")


def frame_blocks(df: DataFrame, blocking: Blocking, pos: str = POS) -> DataFrame:
    """Assign rows to blocks and copy each block's last ``halo_rows`` rows into the next block.

    Adds ``_block`` (the frame a row copy belongs to), ``_halo`` (true for look-back
    copies) and ``_j`` (position within the frame, 0 at its first row).
    """
    blocking.validate()
    b, h = blocking.block_rows, blocking.halo_rows
    own = F.expr(f"{pos} div {b}")
    copies = F.when((F.col(pos) % b) >= b - h, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(BLOCK, own + F.col("_copy"))
        .withColumn(HALO, F.col("_copy") == 1)
        .withColumn(FRAME_POS, F.col(pos) - F.greatest(F.col(BLOCK) * b - h, F.lit(0)))
        .drop("_copy")
    )


def frame_unnumbered(
    df: DataFrame, blocking: Blocking, keys: Sequence[str] = ("symbol",), order: str = "date_time", bucket: str = "date"
) -> DataFrame:
    """The copies of ``frame_blocks`` for rows without positions, of which several may share a place in the series.

    Positions count the distinct values of ``order``. Only these are gathered to find where
    blocks and look-backs begin, so the rows themselves are shuffled once, to their blocks.
    Adds ``_block``, by which and the keys rows are partitioned; when one is left for each place, ``number_frames`` adds the rest.
    """
    blocking.validate()
    b, h = blocking.block_rows, blocking.halo_rows
    keys = list(keys)
    times = materialize(df.groupBy(*keys, bucket).agg(F.sort_array(F.collect_set(order)).alias("_times")))
    before = _keyed(keys).orderBy(bucket).rowsBetween(UNBOUNDED_PRECEDING, -1)
    offsets = times.select(*keys, bucket, F.size("_times").alias("_n"))
    offsets = offsets.select(*keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Each block has two parts; the second is copied into the next block.
    part = lambda position: 2 * F.floor(position / b) + (position % b >= b - h).cast("bigint")
    begins = lambda _, i: (i > 0) & (part(F.col("_offset") + i) > part(F.col("_offset") + i - 1))
    cuts = materialize(times.join(offsets, [*keys, bucket]).select(*keys, bucket, part(F.col("_offset")).alias("_part"), F.filter("_times", begins).alias("_cuts")))
    columns = [c for c in df.columns if c != bucket]
    placed = df.join(cuts, [*keys, bucket]).select(*columns, (F.col("_part") + F.size(F.filter("_cuts", lambda cut: cut <= F.col(order)))).alias("_part"))
    own = F.expr("_part div 2")
    blocks = F.when(F.col("_part") % 2 == 1, F.array(own, own + 1)).otherwise(F.array(own))
    return placed.select(*columns, F.explode(blocks).alias(BLOCK)).repartition(*keys, BLOCK)


def number_frames(df: DataFrame, blocking: Blocking, keys: Sequence[str] = ("symbol",), order: str = "date_time") -> DataFrame:
    """Add the position ``t``, ``_halo`` and ``_j`` (see ``frame_blocks``) to rows with ``_block``, one for each place."""
    first = F.greatest(F.col(BLOCK) * blocking.block_rows - blocking.halo_rows, F.lit(0))
    df = df.withColumn(FRAME_POS, (F.row_number().over(block_window(keys, order)) - 1).cast("bigint")).withColumn(POS, first + F.col(FRAME_POS))
    return df.withColumn(HALO, F.col(POS) < F.col(BLOCK) * blocking.block_rows)


def block_window(keys: Sequence[str], pos: str = POS) -> WindowSpec:
    """Rows of one (key, block) frame in position order."""
    return Window.partitionBy(*keys, BLOCK).orderBy(pos)


def series_window(keys: Sequence[str], order: str = "date_time") -> WindowSpec:
    """Whole-series window, for short series or when the series is already bounded."""
    return _keyed(list(keys)).orderBy(order)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED_PRECEDING, CURRENT)


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), CURRENT)


def running_count(x: Column, w: WindowSpec) -> Column:
    """Count of present values of ``x`` from the first row of the window to the current row."""
    return F.count(x).over(running(w))


def full(x: Column, n: int, agg: Callable[[Column], Column], w: WindowSpec, present: Column | None = None) -> Column:
    """``agg`` over the last ``n`` rows, null unless all ``n`` values are present.

    ``present`` is the ``running_count`` of ``x`` from an earlier stage. With it the
    count of the last ``n`` rows is a difference of two running counts, one row
    each, instead of a sliding count that Spark re-aggregates over the frame for
    every row; the result is the same.
    """
    frame = last_rows(w, n)
    if present is None:
        count = F.count(x).over(frame)
    else:
        count = present - F.coalesce(F.lag(present, n).over(w), F.lit(0))
    return F.when(count == n, agg(x).over(frame))


def shift(x: Column, n: int, w: WindowSpec) -> Column:
    """The value ``n`` rows earlier (``n`` > 0) or later (``n`` < 0)."""
    return F.lag(x, n).over(w) if n >= 0 else F.lead(x, -n).over(w)


def diff(x: Column, w: WindowSpec) -> Column:
    """x[t] - x[t-1]."""
    return x - F.lag(x, 1).over(w)


def pct_change(x: Column, n: int, w: WindowSpec) -> Column:
    """x[t] / x[t-n] - 1, null on a zero or missing earlier value."""
    return F.try_divide(x, F.lag(x, n).over(w)) - F.lit(1.0)


def cumulative_sum(x: Column, w: WindowSpec) -> Column:
    """Running sum that skips nulls; rows whose own value is null stay null."""
    return F.when(x.isNotNull(), F.sum(x).over(running(w)))


def span_decay(span: float) -> float:
    """Decay factor d = 1 - 2 / (span + 1) of a span-parameterised exponential mean."""
    return 1.0 - 2.0 / (span + 1.0)


def ewm_adjusted(x: Column, d: float, w: WindowSpec, blocking: Blocking, j: str = FRAME_POS) -> Column:
    """Adjusted exponential mean: sum(d**(t-i) x_i) / sum(d**(t-i)) over all earlier present x_i.

    There is no warm-up: the first present value is its own mean. Missing values
    are left out of both sums, so a missing row repeats the previous mean. Inside a
    blocked frame the weights are ``d ** (c - j)`` with ``c`` the frame middle; the
    common factor cancels in the ratio.
    """
    blocking.check_decay(d)
    c = blocking.frame_rows / 2.0
    wt = F.pow(F.lit(d), F.lit(c) - F.col(j))
    run = running(w)
    return F.try_divide(F.sum(x * wt).over(run), F.sum(F.when(x.isNotNull(), wt)).over(run))


def ewm_recursive(
    df: DataFrame,
    x: str,
    alpha: float,
    w: WindowSpec,
    blocking: Blocking,
    out: str,
    pos: str = POS,
) -> DataFrame:
    """Recursive exponential mean over present values, without the ``min_periods`` mask.

    y starts at the first present x. A present x that arrives g rows after the
    previous present one gives y = (d**g * y + a * x) / (d**g + a), with a = alpha
    and d = 1 - a; a missing x repeats y. Written as y = A * y + (1 - A) * x with
    A = d**g / (d**g + a), the chain is a product of the A's: inside a frame,
    y_k = exp(L_k) * sum_i c_i x_i exp(-L_i) with L the running sum of log A and
    c_i = 1 - A_i (1 for the first value). Both exponentials are centred on the
    frame middle, which keeps them finite.
    """
    d = 1.0 - alpha
    blocking.check_decay(d)
    lnd = math.log(d)
    m = blocking.frame_rows / 2.0 * lnd
    xc = F.col(x)
    present = xc.isNotNull()
    prev_t = F.last(F.when(present, F.col(pos)), ignorenulls=True).over(w.rowsBetween(UNBOUNDED_PRECEDING, -1))
    df = df.withColumn("_ewr_g", F.when(present, F.col(pos) - prev_t))
    g = F.col("_ewr_g")
    dg = F.pow(F.lit(d), g)
    df = df.withColumn(
        "_ewr_lna", F.when(present & g.isNotNull(), g * F.lit(lnd) - F.ln(dg + F.lit(alpha))).when(present, F.lit(0.0))
    ).withColumn("_ewr_c", F.when(present & g.isNotNull(), F.lit(alpha) / (dg + F.lit(alpha))).when(present, F.lit(1.0)))
    df = df.withColumn("_ewr_l", F.sum("_ewr_lna").over(running(w)))
    df = df.withColumn(
        "_ewr_s", F.sum(F.col("_ewr_c") * xc * F.exp(F.lit(m) - F.col("_ewr_l"))).over(running(w))
    )
    y_here = F.when(present, F.exp(F.col("_ewr_l") - F.lit(m)) * F.col("_ewr_s"))
    df = df.withColumn(out, F.last(y_here, ignorenulls=True).over(running(w)))
    return df.drop("_ewr_g", "_ewr_lna", "_ewr_c", "_ewr_l", "_ewr_s")


def carry_block_totals(
    df: DataFrame, keys: Sequence[str], totals: dict[str, Column], suffix: str = "_before",
    latest: dict[str, Column] | None = None,
) -> DataFrame:
    """Per (key, block), the sum of each expression over all earlier blocks' own rows.

    Expressions in ``latest`` carry their last present value instead, null if there is none.

    ``df`` holds blocked rows (halo copies included or not). The block totals form a
    table of one row per block, whose running totals are joined back on (keys,
    block); the join lets adaptive execution broadcast that table when it is small.
    """
    keys = list(keys)
    per_block = df.where(~F.col(HALO)).groupBy(*keys, BLOCK).agg(
        *[F.sum(e).alias(n) for n, e in totals.items()],
        *[F.max_by(e, F.when(e.isNotNull(), F.col(POS))).alias(n) for n, e in (latest or {}).items()],
    )
    before = _keyed(keys).orderBy(BLOCK).rowsBetween(UNBOUNDED_PRECEDING, -1)
    return per_block.select(
        *keys, BLOCK, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n + suffix) for n in totals],
        *[F.last(n, ignorenulls=True).over(before).alias(n + suffix) for n in latest or ()],
    )
