"""SimHash document fingerprints, and the search for all fingerprints close to given ones.

A document's terms are its words and its pairs of neighbouring words. Each term votes with
its weight for or against every bit, so texts that share much of their weight agree in most
bits. Long words weigh more than short ones, which are mostly grammar, and repeats add
less and less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

BITS = 128
BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
PAIR, LANE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint(text: str) -> bytes:
    """The 128 bits as 16 bytes; all zero for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return bytes(BITS // 8)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    terms = np.concatenate([hashes, (hashes[:-1] * PAIR) ^ (hashes[1:] >> np.uint64(1))])
    weights = np.concatenate([lengths, (lengths[:-1] + lengths[1:]) // 2])
    terms, first, repeats = np.unique(terms, return_index=True, return_counts=True)
    weights = np.minimum(weights[first], 12) * (8 * (1 + np.log2(repeats))).astype(np.int64)
    other = (terms ^ (terms >> np.uint64(29))) * LANE
    octets = np.stack([terms, other ^ (other >> np.uint64(32))], axis=1).view(np.uint8).reshape(-1, 16) + np.arange(0, 4096, 256)
    # Sums of whole numbers below 2**53 are exact in any order.
    votes = np.bincount(octets.ravel(), np.repeat(weights, 16), minlength=4096).reshape(16, 256) @ BIT_TABLE
    return np.packbits(votes.ravel() * 2 > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine similarity of the weighted terms: 1 for equal fingerprints, about 0 for unrelated texts."""
    return max(0.0, float(np.cos(np.pi * (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / BITS)))


def compare(doc_id: int, text: str, own: bytes, after: str, next_print: bytes) -> tuple:
    """One result row: ``text`` against the text whose last third is replaced by the beginning of ``after``."""
    replaced = len(text) // 3
    edited = text[: len(text) - replaced] + after[:replaced]
    changed = fingerprint(edited) if edited != text else own
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), digest, own.hex(), changed.hex(), likeness(own, changed), likeness(own, next_print)


def compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the following one; the rows at both ends also pass on their texts."""
    names = [*(c.split()[0] for c in RESULT.split(", ")), "text", "end"]
    held = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = fingerprint(text)
            if held:
                rows.append((*compare(*held, text, own), None, None))
            else:
                rows.append((doc_id, len(text), None, own.hex(), None, None, None, text, "first"))
            held = doc_id, text, own
        yield pd.DataFrame(rows, columns=names)
    if held:
        yield pd.DataFrame([(held[0], len(held[1]), None, held[2].hex(), None, None, None, held[1], "last")], columns=names)


def robustness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they respond to an edit and to an unrelated text.

    docs: doc_id (unique), text; null text counts as empty. The edited text has its last
    third replaced by as much (or all) of the next document's beginning, in descending
    order of doc_id; the first document follows the last. A single document follows itself.

    Documents are sorted over all tasks, each of which compares neighbours as they pass by.
    Only the rows at the ends of tasks are left for a second, small step.
    """
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(F.desc("doc_id"))
    ordered = ordered.sortWithinPartitions(F.desc("doc_id"))
    done = materialize(ordered.mapInPandas(compare_neighbours, RESULT + ", text string, end string"))

    ends = done.where("end IS NOT NULL")
    first = ends.where("end = 'first'")
    # One short row per end of a task, ordered as the documents; the first of a task precedes its last.
    downward = Window.orderBy(F.desc("doc_id"), "end")
    follows = ends.select("doc_id", "end", F.lead("doc_id").over(downward).alias("next_id")).where("end = 'last'")
    follows = follows.crossJoin(F.broadcast(first.agg(F.max("doc_id").alias("top"))))
    follows = follows.select("doc_id", F.coalesce("next_id", "top").alias("next_id"))
    following = first.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_print"))
    open_rows = ends.where("end = 'last'").join(follows, "doc_id").join(following, "next_id")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            columns = b["doc_id"], b["text"], map(bytes.fromhex, b["fingerprint"]), b["next_text"], map(bytes.fromhex, b["next_print"])
            yield pd.DataFrame([compare(*row) for row in zip(*columns)], columns=[c.split()[0] for c in RESULT.split(", ")])

    closing = open_rows.select("doc_id", "text", "fingerprint", "next_text", "next_print").mapInPandas(finish, RESULT)
    return done.where("end IS NULL").select(*closing.columns).unionByName(closing)


def differing_bits(a: str, b: str) -> Column:
    """Bits in which two hexadecimal fingerprints differ."""
    half = lambda name, at: F.conv(F.substring(name, at, 16), 16, -10).cast("long")
    return sum((F.bit_count(half(a, at).bitwiseXOR(half(b, at))) for at in (1, 17)), F.lit(0))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits (29 or fewer).

    queries: query_id, fingerprint. prints: doc_id, fingerprint. The bits are cut into
    radius + 2 blocks, of which two at least must be equal. So there is one table for each
    choice of two blocks, keyed by these, and only rows with a common key are compared.

    Returns query_id, doc_id, distance.
    """
    edges = [BITS // 4 * i // (radius + 2) for i in range(radius + 3)]

    def keys(name: str) -> Column:
        block = [F.substring(name, a + 1, b - a) for a, b in zip(edges, edges[1:])]
        return F.array(*[F.concat_ws(":", F.lit(f"{i}-{j}"), block[i], block[j]) for i, j in combinations(range(radius + 2), 2)])

    # Equal fingerprints are compared once, however many documents share them.
    left = queries.select(F.col("fingerprint").alias("query_print")).distinct()
    left = left.select("query_print", F.explode(keys("query_print")).alias("key"))
    right = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys("fingerprint")).alias("key"))
    near = left.join(right, "key").select("query_print", "fingerprint").distinct().withColumn("distance", differing_bits("query_print", "fingerprint"))
    asked = queries.select("query_id", F.col("fingerprint").alias("query_print"))
    near = near.where(F.col("distance") <= radius).join(asked, "query_print").join(prints.select("doc_id", "fingerprint"), "fingerprint")
    return near.select("query_id", "doc_id", "distance")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return robustness(spark.read.parquet(f"{data_dir}/documents.parquet"))
