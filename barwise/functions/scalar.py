"""Scalar Column helpers.

Spark runs with ANSI mode on, where a plain division by zero raises even for
doubles. Every ratio here therefore goes through ``try_divide`` and yields null
instead of an error or an infinity: x/0, 0/0 and log(0) are all null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(a, b) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(_c(a), _c(b))


def ratio_change(a, b) -> Column:
    """a / b - 1, the raw relative change (null on a zero or null divisor)."""
    return safe_div(a, b) - F.lit(1.0)


def bps(a, b) -> Column:
    """(a / b - 1) * 10000: the change from b to a in basis points."""
    return ratio_change(a, b) * F.lit(10000.0)


def clip_below_zero(x) -> Column:
    """max(x, 0) that keeps a null input null (``greatest`` would give 0)."""
    x = _c(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def clip_at_zero(x) -> Column:
    """min(x, 0) that keeps a null input null."""
    x = _c(x)
    return F.when(x > 0, F.lit(0.0)).otherwise(x)


def sign_int(x) -> Column:
    """-1, 0 or 1 as an integer; null stays null."""
    return F.signum(_c(x)).cast("int")


def nan_to_null(x) -> Column:
    """Spark treats NaN as a value that equals itself; turn it into null on input."""
    x = _c(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
