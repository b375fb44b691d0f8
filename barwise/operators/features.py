"""The 25 bar features and the named-feature registry.

All features look back and include the current row; windows count rows. Each
ratio is null on a zero or missing divisor, so no feature is ever infinite or NaN.

The features are computed together in one blocked pass (see ``series``): one hash
exchange on (key, block), then a chain of ``Window`` nodes that share that
partitioning and order, separated by plain projections because window expressions
cannot nest. Catalyst prunes every window expression whose feature is not
requested, so asking for two features costs two features.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.scalar import bps, clip_below_zero, ratio_change, safe_div
from barwise.operators.series import (
    BLOCK,
    FRAME_POS,
    HALO,
    POS,
    UNBOUNDED_FOLLOWING,
    UNBOUNDED_PRECEDING,
    Blocking,
    block_window,
    carry_block_totals,
    ewm_adjusted,
    ewm_recursive,
    frame_blocks,
    full,
    later_name,
    number_stored,
    row_index,
    running,
    running_count,
    span_decay,
)
from barwise.session import materialize
from barwise.sources.bars import require_ohlcv

# The feature catalogue, in its alphabetical catalogue order.
FEATURE_NAMES = (
    "15m_chg_std",
    "15m_draw_down",
    "15m_draw_up",
    "15m_price_chg",
    "15m_z_price",
    "15m_z_volume",
    "1m_price_chg",
    "5m_smoothed_volume_chg",
    "60m_chg_std",
    "60m_draw_down",
    "60m_draw_up",
    "60m_price_chg",
    "60m_z_price",
    "60m_z_volume",
    "adx",
    "close_to_high",
    "close_to_low",
    "close_to_open",
    "fso",
    "log_volume",
    "macd",
    "obv",
    "rsi",
    "sso",
    "volume_chg",
)

# Intermediate series that can be requested like features.
INTERMEDIATE_NAMES = (
    "prev_close",
    "close_diff",
    "close_pct",
    "true_range",
    "plus_dm",
    "minus_dm",
    "plus_di",
    "minus_di",
    "dx",
    "ewm_dx",
    "macd_line",
    "signal",
    "divergence",
    "ewm_12",
    "ewm_26",
    "crossover",
    "mean_15",
    "sum_15",
    "min_15",
    "max_15",
    "std_15",
    "mean_60",
    "sum_60",
    "min_60",
    "max_60",
    "std_60",
    "obv_step",
    "dx_seeded",
    "adx_unmasked",
    "dx_seen",
)

NEEDS_CARRY = {"obv", "adx", "ewm_dx", "dx_seen", "adx_unmasked"}
NEEDS_ADX_CHAIN = {"adx", "ewm_dx", "plus_di", "minus_di", "dx", "dx_seeded", "adx_unmasked", "dx_seen"}


@dataclass(frozen=True)
class FeatureParams:
    """Parameters of the feature pass; the defaults are the catalogue's fixed settings."""

    blocking: Blocking = field(default_factory=Blocking)
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    adx_period: int = 15
    adx_min_periods: int = 15


def available_features() -> list[str]:
    """Every name ``add_features`` accepts: catalogue features and intermediates."""
    return [*FEATURE_NAMES, *INTERMEDIATE_NAMES]


def resolve_names(names: Iterable[str]) -> list[str]:
    """Distinct names in first-request order; fails on any unknown (case-sensitive) name."""
    known = set(available_features())
    out: list[str] = []
    unknown = []
    for n in names:
        if n not in known:
            unknown.append(n)
        elif n not in out:
            out.append(n)
    if unknown:
        raise ValueError(f"unknown feature names: {', '.join(map(str, unknown))}")
    return out


def _stage_windows(df: DataFrame, keys: Sequence[str], p: FeatureParams, want: set[str]) -> DataFrame:
    """All feature columns on blocked rows (halo copies still present)."""
    bl = p.blocking
    w = block_window(keys)
    close, high, low, volume = (F.col(c) for c in ("close", "high", "low", "volume"))

    # Running counts of the bar columns, for the presence checks of the rolling windows.
    df = df.select("*", *[running_count(F.col(c), w).alias(f"_rc_{c}") for c in ("close", "high", "low", "volume")])
    rc = {c: F.col(f"_rc_{c}") for c in ("close", "high", "low", "volume")}

    # Window stage 1: lags, rolling extremes and moments of the bar columns, fast EWMs.
    s = df.select(
        "*",
        F.lag(close, 1).over(w).alias("_pc"),
        F.lag(high, 1).over(w).alias("_ph"),
        F.lag(low, 1).over(w).alias("_pl"),
        F.lag(volume, 1).over(w).alias("_pv"),
        F.lag(close, 15).over(w).alias("_c15"),
        F.lag(close, 60).over(w).alias("_c60"),
        full(high, 15, F.max, w, rc["high"]).alias("_hmax15"),
        full(low, 15, F.min, w, rc["low"]).alias("_lmin15"),
        full(high, 60, F.max, w, rc["high"]).alias("_hmax60"),
        full(low, 60, F.min, w, rc["low"]).alias("_lmin60"),
        full(close, 15, F.avg, w, rc["close"]).alias("mean_15"),
        full(close, 15, F.sum, w, rc["close"]).alias("sum_15"),
        full(close, 15, F.min, w, rc["close"]).alias("min_15"),
        full(close, 15, F.max, w, rc["close"]).alias("max_15"),
        full(close, 15, F.stddev_samp, w, rc["close"]).alias("std_15"),
        full(close, 60, F.avg, w, rc["close"]).alias("mean_60"),
        full(close, 60, F.sum, w, rc["close"]).alias("sum_60"),
        full(close, 60, F.min, w, rc["close"]).alias("min_60"),
        full(close, 60, F.max, w, rc["close"]).alias("max_60"),
        full(close, 60, F.stddev_samp, w, rc["close"]).alias("std_60"),
        full(volume, 15, F.avg, w, rc["volume"]).alias("_vmean15"),
        full(volume, 15, F.stddev_samp, w, rc["volume"]).alias("_vstd15"),
        full(volume, 60, F.avg, w, rc["volume"]).alias("_vmean60"),
        full(volume, 60, F.stddev_samp, w, rc["volume"]).alias("_vstd60"),
        ewm_adjusted(close, span_decay(p.macd_fast), w, bl).alias("ewm_12"),
        ewm_adjusted(close, span_decay(p.macd_slow), w, bl).alias("ewm_26"),
    )

    pc = F.col("_pc")
    s = s.select(
        "*",
        pc.alias("prev_close"),
        (close - pc).alias("close_diff"),
        ratio_change(close, pc).alias("close_pct"),
        ratio_change(volume, F.col("_pv")).alias("volume_chg"),
        bps(close, pc).alias("1m_price_chg"),
        bps(close, F.col("_c15")).alias("15m_price_chg"),
        bps(close, F.col("_c60")).alias("60m_price_chg"),
        bps(close, F.col("_hmax15")).alias("15m_draw_down"),
        bps(close, F.col("_lmin15")).alias("15m_draw_up"),
        bps(close, F.col("_hmax60")).alias("60m_draw_down"),
        bps(close, F.col("_lmin60")).alias("60m_draw_up"),
        safe_div(close - F.col("mean_15"), F.col("std_15")).alias("15m_z_price"),
        safe_div(close - F.col("mean_60"), F.col("std_60")).alias("60m_z_price"),
        safe_div(volume - F.col("_vmean15"), F.col("_vstd15")).alias("15m_z_volume"),
        safe_div(volume - F.col("_vmean60"), F.col("_vstd60")).alias("60m_z_volume"),
        bps(close, high).alias("close_to_high"),
        bps(close, low).alias("close_to_low"),
        bps(close, F.col("open")).alias("close_to_open"),
        F.ln(volume).alias("log_volume"),
        (safe_div(F.lit(100.0) * (close - F.col("_lmin15")), F.col("_hmax15") - F.col("_lmin15")) - F.lit(50.0)).alias(
            "fso"
        ),
        clip_below_zero(high - F.col("_ph")).alias("plus_dm"),
        clip_below_zero(F.col("_pl") - low).alias("minus_dm"),
        F.greatest(high - low, high - pc, low - pc).alias("true_range"),
        (F.col("ewm_12") - F.col("ewm_26")).alias("macd_line"),
    )
    s = s.withColumn("_obv_vol", volume * F.signum(F.col("close_pct"))).withColumn("obv_step", F.col("_obv_vol"))

    changed = ("close_pct", "volume_chg", "fso", "true_range", "plus_dm", "minus_dm")
    s = s.select("*", *[running_count(F.col(c), w).alias(f"_rc_{c}") for c in changed])
    rc = {c: F.col(f"_rc_{c}") for c in changed}

    # Window stage 2: statistics of the one-row changes, slow oscillator, signal line, directional sums.
    r = F.col("close_pct")
    n = p.adx_period
    s = s.select(
        "*",
        full(r, 15, F.stddev_samp, w, rc["close_pct"]).alias("15m_chg_std"),
        full(r, 60, F.stddev_samp, w, rc["close_pct"]).alias("60m_chg_std"),
        full(clip_below_zero(r), 15, F.avg, w, rc["close_pct"]).alias("_gain"),
        full(clip_below_zero(-r), 15, F.avg, w, rc["close_pct"]).alias("_loss"),
        full(F.col("volume_chg"), 5, F.avg, w, rc["volume_chg"]).alias("5m_smoothed_volume_chg"),
        full(F.col("fso"), 3, F.avg, w, rc["fso"]).alias("sso"),
        full(F.col("true_range"), n, F.sum, w, rc["true_range"]).alias("_s_tr"),
        full(F.col("plus_dm"), n, F.sum, w, rc["plus_dm"]).alias("_s_pdm"),
        full(F.col("minus_dm"), n, F.sum, w, rc["minus_dm"]).alias("_s_mdm"),
        ewm_adjusted(F.col("macd_line"), span_decay(p.macd_signal), w, bl).alias("signal"),
        F.sum(F.when(~F.col(HALO), F.col("_obv_vol"))).over(running(w)).alias("_obv_run"),
    )
    g, lo = F.col("_gain"), F.col("_loss")
    s = s.withColumn("rsi", F.lit(100.0) * safe_div(g, g + lo) - F.lit(50.0))
    s = s.withColumn("divergence", F.col("macd_line") - F.col("signal")).withColumn("macd", F.col("divergence"))
    if "crossover" in want:
        # Sign of the divergence, with |divergence| < 1e-12 |close| counted as 0 so that rounding
        # noise on flat prices does not fire; the signal is the sign of its change from t-1.
        div = F.col("divergence")
        s = s.withColumn(
            "_div_sign", F.when(F.abs(div) < F.lit(1e-12) * F.abs(close), F.lit(0.0)).otherwise(F.signum(div))
        )
        s = s.withColumn(
            "crossover",
            F.when(F.col(POS) < 2, F.lit(0)).otherwise(
                F.signum(F.col("_div_sign") - F.lag("_div_sign", 1).over(w)).cast("int")
            ),
        )
    if not (want & NEEDS_ADX_CHAIN):
        return s

    # Window stage 3: the non-recursive smoothing S[t] - S[t-1] / n + x[t] (S[t] where S[t-1] is missing).
    def smooth(sum_col: str, x: str) -> Column:
        sc = F.col(sum_col)
        return sc - F.coalesce(F.lag(sc, 1).over(w) / F.lit(float(n)) - F.col(x), F.lit(0.0))

    s = s.select(
        "*",
        smooth("_s_tr", "true_range").alias("_sm_tr"),
        smooth("_s_pdm", "plus_dm").alias("_sm_pdm"),
        smooth("_s_mdm", "minus_dm").alias("_sm_mdm"),
    )
    s = s.withColumn("plus_di", safe_div(F.lit(100.0) * F.col("_sm_pdm"), F.col("_sm_tr"))).withColumn(
        "minus_di", safe_div(F.lit(100.0) * F.col("_sm_mdm"), F.col("_sm_tr"))
    )
    pdi, mdi = F.col("plus_di"), F.col("minus_di")
    s = s.withColumn("dx", safe_div(F.lit(100.0) * F.abs(pdi - mdi), F.abs(pdi + mdi)))

    # Window stage 4: seed positions n .. 2n-1 with the mean of their present dx. These
    # positions lie in block 0, whose frame starts at the series start.
    seed_rows = F.col(POS).between(n, 2 * n - 1)
    whole = w.rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    s = s.withColumn("_seed", F.avg(F.when(seed_rows, F.col("dx"))).over(whole))
    s = s.withColumn("_dx_seeded", F.when(seed_rows, F.col("_seed")).otherwise(F.col("dx")))
    s = s.withColumn("dx_seeded", F.col("_dx_seeded"))
    s = ewm_recursive(s, "_dx_seeded", 1.0 / n, w, bl, "_adx_raw")
    own_count = lambda x: F.count(F.when(~F.col(HALO), F.col(x))).over(running(w))
    s = s.withColumn("_dx_run", own_count("_dx_seeded"))
    if "ewm_dx" in want:
        s = ewm_recursive(s, "dx", 1.0 / n, w, bl, "_ewm_raw").withColumn("_plain_run", own_count("dx"))
    return s


def feature_frame(
    bars: DataFrame,
    names: Sequence[str] = FEATURE_NAMES,
    keys: Sequence[str] = ("symbol",),
    params: FeatureParams | None = None,
    with_block: bool = False,
) -> DataFrame:
    """Bars with the position ``t`` and the requested feature columns, one row per input bar.

    ``bars`` needs the six bar columns and the keys, with (keys, date_time) unique.
    A ``t`` column is computed when absent. ``with_block`` keeps the column ``_block``; the
    rows are partitioned by it and the keys.
    """
    p = params or FeatureParams()
    require_ohlcv(bars)
    names = resolve_names(names)
    want = set(names)
    keys = list(keys)
    base_cols = [c for c in bars.columns if c != POS]
    indexed = bars if POS in bars.columns else row_index(bars, keys)
    framed = frame_blocks(indexed, p.blocking)
    staged = _stage_windows(framed, keys, p, want)
    own = staged.where(~F.col(HALO))

    if want & NEEDS_CARRY:
        totals = {"_obv_vol": F.col("_obv_vol")}
        if want & NEEDS_ADX_CHAIN:
            totals["_dx_cnt"] = F.col("_dx_seeded").isNotNull().cast("bigint")
        # A mean over a run without values longer than the look-back repeats the last one from before it.
        latest = {"_adx_raw": F.col("_adx_raw")} if want & NEEDS_ADX_CHAIN else {}
        if "ewm_dx" in want:
            totals["_plain_cnt"] = F.col("dx").isNotNull().cast("bigint")
            latest["_ewm_raw"] = F.col("_ewm_raw")
        carried = carry_block_totals(staged, keys, totals, latest=latest)
        own = own.join(carried, [*keys, BLOCK])
        own = own.withColumn("obv", F.when(F.col("_obv_vol").isNotNull(), F.col("_obv_vol_before") + F.col("_obv_run")))
        if want & NEEDS_ADX_CHAIN:
            seen = F.col("_dx_cnt_before") + F.col("_dx_run")
            own = own.withColumn("dx_seen", seen)
            own = own.withColumn("adx_unmasked", F.coalesce("_adx_raw", "_adx_raw_before"))
            own = own.withColumn("adx", F.when(seen >= p.adx_min_periods, F.col("adx_unmasked")))
        if "ewm_dx" in want:
            plain = F.col("_plain_cnt_before") + F.col("_plain_run") >= p.adx_min_periods
            own = own.withColumn("ewm_dx", F.when(plain, F.coalesce("_ewm_raw", "_ewm_raw_before")))

    return own.select(*base_cols, POS, *names, *([BLOCK] if with_block else []))


def add_features(
    bars: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = ("symbol",),
    params: FeatureParams | None = None,
) -> DataFrame:
    """Add named features in first-request order, skipping repeats and failing on unknown names.

    Nulls from warm-up and zero divisors are kept and no row is dropped.
    """
    return feature_frame(bars, names, keys, params).drop(POS)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in ``columns`` when given)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def feature_table(
    bars: DataFrame,
    names: Sequence[str] = FEATURE_NAMES,
    keys: Sequence[str] = ("symbol",),
    params: FeatureParams | None = None,
    with_block: bool = False,
) -> DataFrame:
    """Complete feature rows: all requested features present. Keeps ``t`` for labelling."""
    names = resolve_names(names)
    return feature_frame(bars, names, keys, params, with_block).na.drop(how="any", subset=list(names))


def store_feature_table(
    framed: DataFrame,
    names: Sequence[str],
    columns: Sequence[str],
    later: dict[str, Sequence[int]] | None = None,
    derived: dict[str, tuple[Sequence[str], Column]] | None = None,
    keys: Sequence[str] = ("symbol",),
    params: FeatureParams | None = None,
    out: str = "u",
) -> DataFrame:
    """``columns`` of the rows of ``feature_table``, stored once with their position ``out`` (see ``store_indexed``, also for ``later``).

    ``framed`` holds bars in blocks. ``derived`` names values to store in place of the
    features that they need: each has a list of these and an expression. The features are
    computed in one pass: the last row of each block is stored even if it is incomplete, as
    it holds the totals that later blocks need.
    """
    p = params or FeatureParams()
    keys, names, derived = list(keys), resolve_names(names), derived or {}
    want = set(names)
    if want & NEEDS_CARRY - {"obv", "adx"}:
        raise ValueError(f"not available here: {', '.join(sorted(want & NEEDS_CARRY - {'obv', 'adx'}))}")
    w = block_window(keys)
    own = _stage_windows(framed, keys, p, want).where(~F.col(HALO))
    complete = F.lit(True)
    for n in names:
        if n != "adx":
            complete = complete & F.col("_obv_vol" if n == "obv" else n).isNotNull()
    # Until the totals of earlier blocks are added, these two hold what their own block knows.
    carried = {n: F.col(c) for n, c in (("obv", "_obv_run"), ("adx", "_adx_raw")) if n in want}
    if "adx" in want:
        carried |= {"_seen": F.least("_dx_run", F.lit(p.adx_min_periods)), "_known": F.col("_adx_raw").isNotNull()}
    own = own.withColumns({"_complete": complete, "_last": F.lead(POS).over(w).isNull(), **carried}).where("_complete or _last")
    own = own.withColumns({name: F.lit(None).cast("double") if "obv" in needed else value for name, (needed, value) in derived.items()})
    kept = list(dict.fromkeys([*keys, BLOCK, *columns]))
    # A feature that only derived values need is stored where one of them has to wait for earlier blocks.
    waiting: dict[str, Column] = {}
    for name, (needed, _) in derived.items():
        for n in needed:
            if n not in kept:
                waiting[n] = waiting.get(n, F.col("_last")) | F.col(name).isNull()
    ahead = [F.lead(F.when(F.col("_complete"), F.col(c)), h).over(w).alias(later_name(c, h)) for c, steps in (later or {}).items() for h in steps]
    rows = materialize(own.select(
        *kept, *derived, *[F.when(cond, F.col(n)).alias(n) for n, cond in waiting.items()],
        "_complete", "_last", *[c for c in carried if c.startswith("_")], F.row_number().over(w).alias("_k"), *ahead,
    ))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(UNBOUNDED_PRECEDING, -1)
    totals = {}
    if "obv" in rows.columns:
        totals["obv"] = F.coalesce(F.sum("obv").over(before), F.lit(0.0))
    if "adx" in rows.columns:
        totals["adx"] = F.last("adx", ignorenulls=True).over(before)
    if "adx" in want:
        totals |= {"_seen": F.coalesce(F.sum("_seen").over(before), F.lit(0)), "_known": F.coalesce(F.max("_known").over(before), F.lit(False))}
    if totals:
        earlier = materialize(rows.where("_last").select(*keys, BLOCK, *[total.alias(f"{n}_before") for n, total in totals.items()]))
        rows = rows.join(earlier, [*keys, BLOCK])
    if "adx" in want:
        rows = rows.where((F.col("_seen_before") + F.col("_seen") >= p.adx_min_periods) & (F.col("_known_before") | F.col("_known")))
    final = {"obv": lambda: F.col("obv_before") + F.col("obv"), "adx": lambda: F.coalesce("adx", "adx_before")}
    rows = rows.where("_complete").withColumns({n: value() for n, value in final.items() if n in totals})
    rows = rows.withColumns({name: F.coalesce(name, value) for name, (_, value) in derived.items()})
    later_columns = [later_name(c, h) for c, steps in (later or {}).items() for h in steps]
    return number_stored(rows.select(*kept, *derived, "_k", *later_columns), keys, BLOCK, out, later)
