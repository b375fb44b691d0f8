"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of their hashed n-grams of one to three characters. The
regression learns by follow-the-regularised-leader steps with an elastic-net penalty,
which keeps most weights at zero. A temperature fitted on texts kept from training turns
its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2**16
UNKNOWN = "und"
#: Training runs in so many tasks, whose weights are averaged.
LEARNERS = 4
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams, and how often each occurs."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    gram, found = np.zeros(len(signs), np.uint64), []
    for n in range(3):
        gram = (gram[: len(signs) - n] + signs[n:]) * MIX[n]
        gram ^= gram >> np.uint64(31)
        found.append((gram >> np.uint64(8)) % np.uint64(BUCKETS))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[buckets]
    return buckets, values / max(np.sqrt((values**2).sum()), 1e-9)


def ftrl(texts: list[str], targets: np.ndarray, classes: int, idf: np.ndarray, *, epochs: int = 5, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (bucket by class) after some passes over the texts."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))
    solve = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    vectors = [vector(text, idf) for text in texts]
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            at, x = vectors[i]
            w = solve(z[at], n[at])
            p = np.exp((s := x @ w) - s.max())
            slope = np.outer(x, p / p.sum() - (np.arange(classes) == targets[i]))
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return solve(z, n)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts`` (text) each bucket occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[ngram_counts(text)[0]] += 1
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    result = np.zeros(BUCKETS)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def train(labelled: DataFrame, *, per_language: int = 1000) -> tuple[list[str], Callable[[str], np.ndarray]]:
    """Learn from ``labelled`` (doc_id, text, lang; rows with nulls are ignored).

    N-gram frequencies come from all rows. The weights come from about ``per_language``
    documents of each language, chosen by a hash of doc_id; a fifth of these only serve
    to fit the temperature.

    Returns the languages and a function from a text to their probabilities.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if len(names) < 2:
        return names, lambda text: np.ones(len(names))
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(labelled))) + 1
    shares = labelled.sparkSession.createDataFrame([(k, min(1.0, per_language / n)) for k, n in sizes.items()], "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5 * LEARNERS))
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn < F.col("share")).select("text", "lang", "doc_id", (part % (LEARNERS + 1)).cast("int").alias("part"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = ftrl(list(rows["text"]), np.searchsorted(names, rows["lang"]), len(names), idf)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    learnt = sample.where(F.col("part") < LEARNERS).groupBy("part").applyInPandas(learn, "weights binary").collect()
    weights = sum((np.frombuffer(r["weights"], np.float32).reshape(BUCKETS, -1) for r in learnt), np.zeros((BUCKETS, len(names)), np.float32)) / max(len(learnt), 1)

    def scores(text: str) -> np.ndarray:
        at, x = vector(text, idf)
        return x @ weights[at]

    @F.pandas_udf("array<double>")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(scores)

    kept = sample.where(F.col("part") == LEARNERS).select("lang", scored("text").alias("s")).collect()
    heat = 1.0
    if kept:
        s, y = np.array([r["s"] for r in kept]), np.searchsorted(names, [r["lang"] for r in kept])

        # No finite sample shows that errors never happen: one more text of each language counts as mistaken.
        doubt = len(names) / (len(y) + len(names))

        def loss(t: float) -> float:
            right = (1 - doubt) * s[np.arange(len(y)), y] + doubt * s.mean(1)
            return float(np.mean(np.logaddexp.reduce(s / t, axis=1) - right / t))

        heat = min(np.geomspace(0.02, 20, 120), key=loss)

    def probabilities(text: str) -> np.ndarray:
        s = scores(text) / heat
        p = np.exp(s - s.max())
        return p / p.sum()

    return names, probabilities


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The likeliest language of each text and its probability: doc_id, lang_pred, score.

    docs: doc_id, text. Null texts and texts without a letter are ``und`` with score 0, as
    is everything if ``labelled`` names no language.
    """
    names, probabilities = train(labelled)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [probabilities(t) if t is not None and names else None for t in texts]
        return pd.DataFrame({
            "lang_pred": [UNKNOWN if p is None else names[int(p.argmax())] for p in found],
            "score": [0.0 if p is None else float(p.max()) for p in found],
        })

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", predict(readable).alias("found")).select("doc_id", "found.*")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them, by checksum of doc_id, never trains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
