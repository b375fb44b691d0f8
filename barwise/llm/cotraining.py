"""Document quality by co-training two classifiers.

One view sees a document's words, the other its page metadata: source, language, length
and layout figures. Both learn from the labelled documents; then each hands the other the
unlabelled documents it is surest about, with its own verdict as label, and both learn
again. A calibration on labelled documents that neither has seen turns the two margins
into one probability for every document.

Either view is a set of hashed signs, so one learner serves both. Texts are read once for
training: what the views see of them is stored, and every round judges the stored signs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

#: Words stay apart from the signs around them: "word,###" gives "word" and ",###".
TOKEN = re.compile(rb"[^\s0-9a-z\x80-\xff]*[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
SIGNS = 2**18
VIEWS = ("text_view", "page_view")
#: One sign per step of each layout figure: log of the length, share of symbols, share of distinct words, log of words per line, word length.
STEPS = np.array([2, 40, 20, 2, 4])



def numbers(signs) -> np.ndarray:
    """Sorted distinct places of the hashed signs; the first place is kept for the constant term."""
    found = np.fromiter(map(crc32, signs), np.int64, len(signs))
    return np.unique(found % (SIGNS - 1) + 1).astype(np.int32)


def views(text: str | None, source: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """What each view sees of a document. Nulls count as empty."""
    raw = (text or "").encode().lower()
    tokens = TOKEN.findall(raw)
    distinct, n = set(tokens), max(len(tokens), 1)
    size = max(len(raw), 1)
    symbols = size - len(raw.translate(None, bytes(c for c in range(33, 127) if not chr(c).isalnum())))
    figures = np.array([np.log(size), symbols / size, len(distinct) / n, np.log(n / (raw.count(b"\n") + 1)), size / n])
    steps = np.floor(figures * STEPS).astype(int)
    page = [f"source {source or ''}", f"lang {lang or ''}", *[f"{k} {step}" for k, step in enumerate(steps)]]
    return numbers(distinct), numbers([sign.encode() for sign in page])


def learn(seen: list[np.ndarray], good: np.ndarray, *, epochs: int = 3, rate: float = 3.0, l1: float = 0.0007, batch: int = 64) -> np.ndarray:
    """Weight of each sign, by follow-the-regularised-leader steps that leave most weights at zero.

    ``l1`` is the penalty a row: a sign needs evidence from a fixed share of the rows.
    """
    z, n = np.zeros(SIGNS), np.zeros(SIGNS)
    order = np.random.default_rng(5)
    free = np.full(SIGNS, l1 * len(seen) * epochs)
    free[0] = 0
    for _ in range(epochs):
        deal = order.permutation(len(seen))
        for first in range(0, len(deal), batch):
            rows = deal[first : first + batch]
            at = np.concatenate([np.append(0, seen[i]) for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(seen[i]) + 1 for i in rows])
            places, where = np.unique(at, return_inverse=True)
            w = solved(z[places], n[places], free[places], rate)
            margin = np.bincount(row, w[where], len(rows))
            slope = np.bincount(where, (1 / (1 + np.exp(-margin.clip(-30, 30))) - good[rows])[row], len(places))
            grown = n[places] + slope**2
            z[places] += slope - (np.sqrt(grown) - np.sqrt(n[places])) / rate * w
            n[places] = grown
    return solved(z, n, free, rate).astype(np.float32)


def solved(z: np.ndarray, n: np.ndarray, l1: np.ndarray, rate: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate))


def margins(weights: np.ndarray, seen: pd.Series) -> np.ndarray:
    return np.array([weights[0] + weights[signs].sum() for signs in seen])


def calibrated(rows: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Constant and weight of each view's margin, by Newton steps."""
    x, w = np.column_stack([np.ones(len(rows)), rows / 10]), np.zeros(rows.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + len(x) * penalty * np.eye(len(w))
        w = w - np.linalg.solve(bend, x.T @ (p - good) + len(x) * penalty * w)
    return w / np.append(1, np.full(rows.shape[1], 10))


def with_signs(docs: DataFrame) -> DataFrame:
    """doc_id and the signs that each view sees in the document."""

    @F.pandas_udf("text_view array<int>, page_view array<int>")
    def seen(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([views(*row) for row in zip(text, source, lang)], columns=VIEWS)

    return docs.select("doc_id", seen("text", "source", "lang").alias("seen")).select("doc_id", "seen.*")


def share(column: str, seed: int) -> Column:
    """A fixed number in [0, 1) for each document, to deal documents without regard to order."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1_000_000)) / 1_000_000


def fitted(lessons: DataFrame) -> dict[str, np.ndarray]:
    """Both views' weights from a bounded table of lessons: view, doc_id, signs, label."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        return pd.DataFrame({"view": rows["view"][:1], "w": [learn(list(rows["signs"]), rows["label"].to_numpy()).tobytes()]})

    return {r["view"]: np.frombuffer(r["w"], np.float32) for r in lessons.groupBy("view").applyInPandas(run, "view string, w binary").collect()}


def verdicts(stored: DataFrame, models: dict[str, np.ndarray], surest: float) -> DataFrame:
    """doc_id and, for each view, its label where it is sure, for all ``stored`` documents."""
    least = np.log(surest / (1 - surest))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {"doc_id": batch["doc_id"]}
            for view in VIEWS:
                m = margins(models[view], batch[view])
                found[view] = np.where(np.abs(m) >= least, m > 0, np.nan)
            yield pd.DataFrame(found)

    judged = stored.select("doc_id", *VIEWS).mapInPandas(judge, "doc_id long, text_view double, page_view double")
    return judged.select("doc_id", *[F.nanvl(view, F.lit(None)).alias(view) for view in VIEWS])


def trained(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, rounds: int = 2, surest: float = 0.95,
) -> Callable[..., Column]:
    """Train on the labelled part of ``docs``; the returned function scores any documents.

    docs: doc_id, text, source, lang. labels: doc_id, good (boolean); rows with a null are
    ignored, and a document labelled both ways isn't good. In each round both views judge
    all unlabelled documents, and each passes on verdicts of at least ``surest``
    probability. A view learns from at most about ``sample_rows`` labelled documents and as
    many of these verdicts, chosen by a hash of doc_id. If ``docs`` hold no labels of both
    kinds (an empty table, or labels of other documents), there is nothing to learn: every
    document then scores 1.

    The function takes the columns text, source and lang and gives the probability of being good.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull()).select("doc_id", F.col("good").cast("double").alias("label"))
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    stored = materialize(with_signs(docs.where("doc_id is not null")))
    # Only ids meet in large joins; signs are looked up for bounded samples, so they are never shuffled.
    known = materialize(stored.select("doc_id").join(known, "doc_id"))
    sizes = known.agg(F.count("*").alias("n"), F.sum("label").alias("good")).first()
    if not sizes["good"] or sizes["good"] == sizes["n"]:
        return lambda text, source, lang: F.lit(1.0)

    labelled = materialize(stored.join(F.broadcast(known.where(share("doc_id", 1) < sample_rows / sizes["n"])), "doc_id"))
    first, rest = labelled.where(share("doc_id", 2) < 0.75), labelled.where(share("doc_id", 2) >= 0.75)
    first = first if first.select("label").distinct().count() == 2 else labelled
    rest = rest if rest.select("label").distinct().count() == 2 else labelled

    def lessons(rows: DataFrame, taker: str, label: str = "label") -> DataFrame:
        return rows.where(F.col(label).isNotNull()).select(F.lit(taker).alias("view"), "doc_id", F.col(taker).alias("signs"), F.col(label).alias("label"))

    own = lessons(first, VIEWS[0]).unionByName(lessons(first, VIEWS[1]))
    models = fitted(own)
    for k in range(rounds):
        sure = verdicts(stored, models, surest).where(F.coalesce(*VIEWS).isNotNull())
        sure = materialize(sure.join(known.select("doc_id"), "doc_id", "left_anti"))
        n = sure.agg(*[F.count(view).alias(view) for view in VIEWS]).first()
        chosen = sure.select("doc_id", *[F.when(share("doc_id", 10 + k) < sample_rows / max(n[view], 1), F.col(view)).alias(f"by_{view}") for view in VIEWS])
        handed = stored.join(F.broadcast(chosen.where(F.coalesce("by_text_view", "by_page_view").isNotNull())), "doc_id")
        models = fitted(own.unionByName(lessons(handed, "page_view", "by_text_view")).unionByName(lessons(handed, "text_view", "by_page_view")))

    held = rest.select("label", *VIEWS).toPandas()
    joint = calibrated(np.column_stack([margins(models[view], held[view]) for view in VIEWS]), held["label"].to_numpy())

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        seen = pd.DataFrame([views(*row) for row in zip(text, source, lang)], columns=VIEWS)
        both = joint[0] + sum(joint[k] * margins(models[view], seen[view]) for k, view in enumerate(VIEWS, 1))
        return pd.Series(1 / (1 + np.exp(-both.clip(-30, 30))))

    return score


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5, with all their columns."""
    return docs.where(trained(docs, labels)("text", "source", "lang") >= 0.5)


def good_labels(spark, data_dir: str) -> DataFrame:
    """A labelled document is good if its quality is good and it isn't toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping (0.5 or more)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    score = trained(docs, good_labels(spark, data_dir))("text", "source", "lang")
    return docs.select("doc_id", score.alias("score")).withColumn("keep", F.col("score") >= 0.5)
