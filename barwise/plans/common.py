"""Building blocks shared by the named jobs: clean bars, feature rows, labels and scores."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.features import FEATURE_NAMES, feature_frame, feature_table, store_feature_table
from barwise.operators.labels import chronological_split, forward_return
from barwise.operators.models import LinearModel
from barwise.operators.series import BLOCK, POS, Blocking, frame_blocks, frame_unnumbered, number_frames, store_indexed
from barwise.sources.bars import clean_bars, latest_load, raw_bar_lines, valid_lines
from barwise.sources.tables import read_table

BAR_OUT = ("symbol", "date_time", "open", "high", "low", "close", "volume")


def clean(spark: SparkSession, data_dir: str, traded_only: bool = True) -> DataFrame:
    """Clean bars of the ``minute_bars`` table (see ``clean_bars``)."""
    return clean_bars(raw_bar_lines(spark, data_dir), traded_only=traded_only)


def indexed_bars(spark: SparkSession, data_dir: str, traded_only: bool = True) -> DataFrame:
    """Clean bars with their series position ``t``, stored once in the checkpoint folder.

    The feature pass reads its input in two branches (the blocked windows and the
    per-block running totals); reading stored bars spares both branches the
    de-duplication and the numbering of the raw lines.
    """
    return store_indexed(clean(spark, data_dir, traded_only)).drop(f"{POS}_rows")


def framed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars in the blocks of the feature pass; the raw lines are shuffled once for it."""
    lines = frame_unnumbered(valid_lines(raw_bar_lines(spark, data_dir)), Blocking())
    return number_frames(latest_load(lines, BLOCK), Blocking())


def features_of(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Every clean bar with ``t`` and the named features (nulls kept)."""
    return feature_frame(indexed_bars(spark, data_dir), names)


def complete_rows(spark: SparkSession, data_dir: str, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Clean bars whose requested features are all present."""
    return feature_table(indexed_bars(spark, data_dir), names)


def preset_features(spark: SparkSession, data_dir: str, preset: str) -> list[str]:
    """Feature names of a preset in position order (a fixed, short list)."""
    rows = (
        read_table(spark, data_dir, "feature_sets")
        .where(F.col("preset") == preset)
        .select("position", "feature")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown feature preset {preset}")
    return [r["feature"] for r in rows]


def indexed_complete_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = (*BAR_OUT[2:], *FEATURE_NAMES), later: dict[str, Sequence[int]] | None = None,
    bars: DataFrame | None = None, names: Sequence[str] = FEATURE_NAMES, models: Sequence[LinearModel] = (),
) -> DataFrame:
    """Complete all-feature rows with their position ``u`` among complete rows, stored once.

    Labels, splits and every experiment start from these rows. Of the features and bar
    values only close and ``columns`` are stored, and the forecasts of ``models`` under
    their names; ``later`` is that of ``store_indexed``. ``bars``, if given, have positions.
    """
    framed = framed_bars(spark, data_dir) if bars is None else frame_blocks(bars, Blocking())
    derived = {model.name: (model.features, model.prediction()) for model in models}
    return store_feature_table(framed, names, ["symbol", "date_time", "close", *columns], later, derived).drop(BLOCK)


def labelled_size(horizon: int) -> Column:
    """How many rows of a row's series have a row ``horizon`` positions later."""
    return F.col("u_rows") - horizon


def labelled_rows(
    spark: SparkSession,
    data_dir: str,
    horizon: int,
    features: Sequence[str] = FEATURE_NAMES,
    ratio: float = 0.6,
    base: DataFrame | None = None,
) -> DataFrame:
    """Complete all-feature rows with the forward return ``label`` over ``horizon`` rows and the split.

    The complete rows are those with all 25 features present, so every preset
    labels the same rows. ``base`` is the result of ``indexed_complete_rows`` when
    the caller already has it.
    """
    rows = base if base is not None else indexed_complete_rows(spark, data_dir, features, {"close": [horizon]})
    lab = forward_return(rows, horizon, pos="u", label="label")
    split = chronological_split(lab, ratio, pos="u", sizes=labelled_size(horizon))
    return split.select("symbol", "date_time", "u", "close", "label", "split", *[c for c in features if c != "close"])


def model_horizon(name: str) -> int:
    """Horizon of a stored model named ``{kind}_{preset}_h{horizon}``."""
    m = re.search(r"_h(\d+)$", name)
    if not m:
        raise ValueError(f"model name {name} does not end in _h<horizon>")
    return int(m.group(1))


def stored_linear_model(spark: SparkSession, data_dir: str, name: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, data_dir, "linear_weights"), name)


def rows_for_models(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """``indexed_complete_rows`` with the forecasts of the stored linear models ``names``, so that they share one feature pass."""
    models = [stored_linear_model(spark, data_dir, name) for name in names]
    return indexed_complete_rows(spark, data_dir, (), {"close": sorted({model_horizon(name) for name in names})}, models=models)


def scored_linear(spark: SparkSession, data_dir: str, name: str, base: DataFrame | None = None) -> DataFrame:
    """Labelled rows of the model's horizon scored with a stored linear model; ``base``: the result of ``rows_for_models``."""
    base = rows_for_models(spark, data_dir, [name]) if base is None else base
    rows = labelled_rows(spark, data_dir, model_horizon(name), [name], base=base)
    return rows.select("symbol", "date_time", "split", "label", F.col(name).alias("prediction"))


def drop_pos(df: DataFrame) -> DataFrame:
    return df.drop(POS)
