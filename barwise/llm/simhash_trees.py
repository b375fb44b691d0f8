"""Near-duplicate documents by 64-bit SimHash and vantage-point trees.

Every document gets a fingerprint from its word shingles. Distinct fingerprints are
dealt into shards by a vantage-point tree: a node sends those close to its vantage
fingerprint one way and the rest the other way. By the triangle inequality, two
fingerprints within the radius can only be parted if the nearer one lies within the
radius of the cut, so these are sent both ways and every close pair meets in a shard.
Each shard searches on with a tree of its own. The tree steers only who meets whom:
it is built from a bounded sample, and the result doesn't depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.links import smallest_reachable
from barwise.session import materialize

SHARD_ROWS = 8192
SAMPLE_ROWS = 65536
LEAF_ROWS = 256
BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = max(len(words) - shingle, 0)
    starts = (ends - lengths)[: last + 1].tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(line[a:b], 42) for a, b in zip(starts, stops)], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BIT_TABLE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def shingle_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as a signed number) of every document."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def plan_tree(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage fingerprints and cuts (a median distance) of a complete tree, in heap order."""
    vantage, cut = np.zeros(2**levels - 1, np.uint64), np.full(2**levels - 1, 31, np.int64)
    held = {0: sample}
    for node in range(2**levels - 1):
        rows = held.pop(node, sample[:0])
        if len(rows):
            vantage[node] = rows[0]
            far = distance(rows, rows[0])
            cut[node] = int(np.median(far))
            held[2 * node + 1], held[2 * node + 2] = rows[far <= cut[node]], rows[far > cut[node]]
    return vantage, cut


def deal(prints: np.ndarray, vantage: np.ndarray, cut: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards; rows near a cut appear in the shards on both sides."""
    rows, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    while len(rows) and node[0] < len(vantage):
        far = distance(prints[rows], vantage[node])
        inner, outer = far <= cut[node], far > cut[node] - radius
        rows, node = np.concatenate([rows[inner], rows[outer]]), np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
    return rows, node


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i] in place; a group's label is its smallest row."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label[:] = label[label]


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """The smallest row that each row reaches over steps of at most ``radius`` bits."""
    label, open_sets = np.arange(len(prints)), [np.arange(len(prints))]
    while open_sets:
        rows = open_sets.pop()
        if len(rows) > LEAF_ROWS:
            far = distance(prints[rows], prints[rows[len(rows) // 2]])
            cut = int(np.median(far))
            inner, outer = rows[far <= cut], rows[far > cut - radius]
            if max(len(inner), len(outer)) < 0.9 * len(rows):
                open_sets += [inner, outer]
                continue
        # A leaf, or a knot of fingerprints that no cut parts: compare in square tiles.
        for i in range(0, len(rows), LEAF_ROWS):
            for j in range(i, len(rows), LEAF_ROWS):
                left, right = rows[i : i + LEAF_ROWS], rows[j : j + LEAF_ROWS]
                x, y = np.nonzero(distance(prints[left][:, None], prints[right][None, :]) <= radius)
                apart = left[x] != right[y]
                if apart.any():
                    join_groups(label, left[x[apart]], right[y[apart]])
    return label


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all ``prints`` (node: long, fingerprint: long, both distinct) within ``radius`` bits.

    Each shard returns at most one link per row, to the smallest node of its group.
    """
    total = prints.count()
    levels = max(int(np.ceil(np.log2(max(total, 1) / SHARD_ROWS))), 0)
    share = max(total // SAMPLE_ROWS, 1)
    sampled = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(share)) == 0).select("fingerprint") if levels else None
    sample = np.array([r[0] for r in sampled.collect()], np.int64).view(np.uint64) if levels else np.zeros(0, np.uint64)
    vantage, cut = plan_tree(np.sort(sample)[np.random.default_rng(7).permutation(len(sample))], levels)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, shard = deal(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), vantage, cut, radius)
            yield batch.iloc[rows].assign(shard=shard)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        node = shard["node"].to_numpy()
        root = node[close_groups(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), radius)]
        return pd.DataFrame({"a": node[node != root], "b": root[node != root]})

    dealt = prints.select("node", "fingerprint").mapInPandas(to_shards, "node long, fingerprint long, shard long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    docs: doc_id (unique, not null) and text; other columns are ignored. Null text counts
    as empty. Texts without words have fingerprint zero and link like any other.

    Returns one row per document: doc_id, fingerprint (long), component_id (the smallest
    doc_id of the group).
    """
    marked = materialize(shingle_fingerprints(docs, shingle))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = smallest_reachable(close_links(prints, radius))
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, at most 2 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
