"""Ranked lexical search for many items at once, with shared partial scores.

Items ask for overlapping sets of terms. Pairs of terms, or of sets found before, that
several items share are mined first; together they form a graph in which each set is the
sum of two smaller ones. For a block of documents every set's partial scores are added up
once, however many items use it, and an item combines the few sets it is made of.

The texts are split once. What documents hold of the asked terms is stored in packed rows
of many documents; corpus figures and scores come from these.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.terms import words
from barwise.session import materialize

#: So many items are searched in one pass; more items take more passes.
PASS_ITEMS = 2_000
#: Partial scores of so many documents are held at once.
BLOCK_DOCS = 256
PACKED = "docs array<long>, sizes array<long>, ends array<long>, terms array<int>, counts array<int>"


@dataclass
class SharedSums:
    """``leaves``: (term, times). Each of ``pairs`` adds up two earlier nodes. ``items``: the nodes of each item."""

    leaves: list[tuple[int, int]]
    pairs: list[tuple[int, int]]
    items: list[list[int]]

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Scores (item, document) from the terms' parts (term, document)."""
        nodes = np.empty((len(self.leaves) + len(self.pairs), parts.shape[1]), "i8")
        terms, times = np.array(self.leaves).T
        np.multiply(parts[terms], times[:, None], out=nodes[: len(terms)])
        for k, (a, b) in enumerate(self.pairs, len(terms)):
            np.add(nodes[a], nodes[b], out=nodes[k])
        return np.stack([nodes[item].sum(0) for item in self.items])


def shared_sums(items: list[Counter]) -> SharedSums:
    """Mine the sets that items share: in each round the pairs of nodes that most items hold, no node in two pairs."""
    leaves = sorted({leaf for item in items for leaf in item.items()})
    number = {leaf: k for k, leaf in enumerate(leaves)}
    held, pairs = [{number[leaf] for leaf in item.items()} for item in items], []
    while True:
        common = Counter(pair for nodes in held for pair in combinations(sorted(nodes), 2))
        taken = {}
        for pair, n in sorted(common.items(), key=lambda found: (-found[1], found[0])):
            if n < 2:
                break
            if pair[0] not in taken and pair[1] not in taken:
                taken[pair[0]] = taken[pair[1]] = pair
        if not taken:
            return SharedSums(leaves, pairs, [sorted(nodes) for nodes in held])
        for pair in sorted(set(taken.values())):
            for nodes in held:
                if nodes.issuperset(pair):
                    nodes.difference_update(pair)
                    nodes.add(len(leaves) + len(pairs))
            pairs.append(pair)


def packed_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Documents with at least one word, many to a row: ids, word counts, and the asked terms with their counts."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sizes, ends, terms, counts = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                if found:
                    asked = Counter(map(number.get, found))
                    asked.pop(None, None)
                    terms += asked
                    counts += asked.values()
                    ids.append(doc_id)
                    sizes.append(len(found))
                    ends.append(len(terms))
            yield pd.DataFrame({"docs": [ids], "sizes": [sizes], "ends": [ends], "terms": [terms], "counts": [counts]})

    return materialize(docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(pack, PACKED))


def corpus_figures(packed: DataFrame, terms: int) -> np.ndarray:
    """For each term the number of documents that hold it, then the number of documents and of all their words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms + 2, "i8")
        for batch in batches:
            for sizes, found in zip(batch["sizes"], batch["terms"]):
                total[:terms] += np.bincount(found.astype("i8"), minlength=terms)
                total[terms:] += len(sizes), int(sizes.sum())
        yield pd.DataFrame({"i": np.arange(terms + 2), "n": total})

    sums = packed.mapInPandas(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(terms + 2, "i8")
    total[sums["i"]] = sums["n"]
    return total


def best(scores: np.ndarray, docs: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores above 0 with their documents, equal scores by document."""
    found = np.flatnonzero(scores > 0)
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    found = found[np.lexsort((docs[found], -scores[found]))][:top]
    return scores[found], docs[found]


def search_pass(docs: DataFrame, texts: dict[int, str], top: int) -> DataFrame:
    """item_id, doc_id, score: every task's best documents for each item."""
    asked = {item: Counter(found) for item, text in texts.items() if (found := words(text))}
    number = {term: k for k, term in enumerate(sorted({term for terms in asked.values() for term in terms}))}
    schema = "item_id long, doc_id long, score long"
    if not asked:
        return docs.sparkSession.createDataFrame([], schema)
    item_ids = np.array(list(asked))
    plan = shared_sums([Counter({number[term]: n for term, n in terms.items()}) for terms in asked.values()])
    packed = packed_terms(docs, number)
    *held, n_docs, n_words = corpus_figures(packed, len(number)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(item_ids)
        for row in (row for batch in batches for row in batch.itertuples()):
            lengths = 25 + 75 * row.sizes * n_docs // n_words if len(row.docs) else row.sizes
            parts = weights[row.terms] * (1_000_000_000 * row.counts.astype("i8") // (1000 * row.counts.astype("i8") + 8 * np.repeat(lengths, np.diff(row.ends, prepend=0))))
            for first in range(0, len(row.docs), BLOCK_DOCS):
                ends = row.ends[first : first + BLOCK_DOCS]
                start = row.ends[first - 1] if first else 0
                block = np.zeros((len(weights), len(ends)), "i8")
                block[row.terms[start : ends[-1]], np.repeat(np.arange(len(ends)), np.diff(ends, prepend=start))] = parts[start : ends[-1]]
                found = plan.scores(block)
                least = np.array([scores[-1] if len(scores) == top else 1 for scores, _ in kept])
                for k in np.flatnonzero((found >= least[:, None]).any(1)):
                    new = found[k] >= least[k]
                    kept[k] = best(np.append(kept[k][0], found[k][new]), np.append(kept[k][1], row.docs[first : first + BLOCK_DOCS][new]), top)
        sizes = [len(scores) for scores, _ in kept]
        yield pd.DataFrame({"item_id": np.repeat(item_ids, sizes), "doc_id": np.concatenate([d for _, d in kept]), "score": np.concatenate([s for s, _ in kept])})

    return packed.mapInPandas(score, schema)


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item, by weighted term frequencies in whole numbers.

    docs: doc_id, text. items: item_id, text; different texts of one item count as one long
    text. Missing texts have no terms, and rows without an id are left out. A term counts as
    often as the item repeats it. Each of several rows with one doc_id is ranked. Items that
    share no term with a document, and empty tables, give no rows. Other columns are ignored.

    Returns item_id, rank (from 1), doc_id, score (above 0); equal scores by doc_id.
    """
    items = items.where("item_id is not null").select("item_id", "text").distinct()
    texts = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    passes = max(1, math.ceil(texts.count() / PASS_ITEMS))
    found = None
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        rows = search_pass(docs, {r["item_id"]: r["text"] for r in part.collect()}, top)
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


#: The same ranking, term by term, over the tables ``documents`` and ``benchmark``.
DOCUMENTS_FOR_BENCHMARK_ITEMS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), tf AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), sizes AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY ALL
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
