"""Fingerprints, near duplicates and repeated substrings against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from barwise.llm import fingerprints, simhash_trees

SCHEMA = "doc_id long, text string, words string, fingerprint int"


def table(spark, texts):
    """Documents with two columns whose names the operators use inside."""
    return spark.createDataFrame([(3 * i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    parts = ["".join(pick.choice("abcdef gh") for _ in range(n)) for n in (99, 100, 101, 150, 260, 700)]
    noise = lambda: "".join(pick.choice("xyz é") for _ in range(pick.randrange(90)))
    made = ["".join(pick.choice([pick.choice(parts), pick.choice(parts)[pick.randrange(60) :], noise()]) for _ in range(4)) for _ in range(150)]
    return [None, "", " \n", "a" * 110, "a" * 3000, "ab" * 500, "one", "one", *made]


def test_simhash_equals_a_vote_bit_by_bit(texts):
    for text in [*texts, "ÄB\u00a0c D e", "a b", "word " * 30000, "x" * 200000]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash_trees.simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_comparisons(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash_trees, "SHARD_ROWS", 20)
    monkeypatch.setattr(simhash_trees, "LEAF_ROWS", 8)
    prints = [simhash_trees.simhash(t, 3) for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 12) for p in prints]
    found = {r["doc_id"]: r["component_id"] for r in simhash_trees.near_duplicates(table(spark, texts), 3, 12).collect()}
    assert found == {3 * i: 3 * g for i, g in enumerate(group)}


def test_edited_texts_take_their_end_from_the_next_document(spark, texts):
    rows = {r["doc_id"]: r for r in fingerprints.robustness(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        row = rows[3 * i]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["edited_fingerprint"] == fingerprints.fingerprint(edited).hex()
        assert row["n_chars"] == len(text) and 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1


def test_block_tables_find_every_fingerprint_in_the_radius(spark):
    pick = random.Random(9)
    base = [pick.getrandbits(128) for _ in range(20)]
    base[1] = base[0]
    prints = [b ^ sum(1 << k for k in pick.sample(range(128), pick.randrange(7))) for b in base for _ in range(6)]
    rows = spark.createDataFrame([(i, f"{p:032x}") for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    queries = rows.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    found = {tuple(r) for r in fingerprints.within_radius(queries, rows, 4).collect()}
    near = ((i, j, (prints[i] ^ prints[j]).bit_count()) for i in range(0, len(prints), 20) for j in range(len(prints)))
    assert found == {x for x in near if x[2] <= 4}
