"""From raw documents to a training mix, in five stages.

Documents of poor quality go first, then near copies and documents that hold benchmark
questions; personal data is masked in what is left, and sources are mixed to their target
weights. Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``data_dir``
holds the tables ``labels`` and ``benchmark``. Callers write a stage's rows before they
pass them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import cotraining, mixing, sanitising, simhash_trees, templates
from barwise.session import materialize

#: Lists of at most so many document ids are sent to every executor.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those in ``ids`` (doc_id)."""
    ids = materialize(ids.select("doc_id").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return cotraining.keep_good(docs, cotraining.good_labels(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash_trees.near_duplicates(docs, shingle=3, radius=2)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without(docs, templates.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring their lengths up to date."""
    return sanitising.sanitise(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix wants it: one row per copy, numbered from 1 in ``copy``, which replaces a column of that name."""
    docs = docs.drop("copy")
    wanted = mixing.mix(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(wanted, "doc_id").select(*docs.columns, "copy")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
