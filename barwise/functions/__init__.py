"""Null-safe scalar column helpers shared by every operator."""

from barwise.functions.scalar import (
    bps,
    clip_at_zero,
    clip_below_zero,
    nan_to_null,
    ratio_change,
    safe_div,
    sign_int,
)

__all__ = [
    "bps",
    "clip_at_zero",
    "clip_below_zero",
    "nan_to_null",
    "ratio_change",
    "safe_div",
    "sign_int",
]
