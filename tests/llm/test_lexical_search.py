"""Ranked search against its SQL version and a term-by-term count."""

from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from barwise.llm import lexical_search

DOCS = "doc_id long, text string, score int, rank int"


def test_equals_the_sql_version(spark, small_dir):
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    expected = db.sql(lexical_search.DOCUMENTS_FOR_BENCHMARK_ITEMS_SQL).fetchall()
    found = lexical_search.documents_for_benchmark_items(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected


@pytest.mark.parametrize("pass_items", [2000, 2])
def test_equals_a_term_by_term_count(spark, monkeypatch, pass_items):
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", pass_items)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 7)
    pick = random.Random(6)
    pool = ["a", "b", "cc", "é", "x1", "long", "rare"]
    docs = [None, "", "!?", "a", "a", *[" ".join(pick.choices(pool, [9, 8, 5, 3, 2, 1, 0.1], k=pick.randrange(40))) for _ in range(90)], "A-b " * 20_000]
    items = [None, "", "a", "A a b", "a b cc", "b cc a rare", "é x1 a b", "unknown"]
    terms = [(d or "").lower().replace("-", " ").replace("!?", "").split() for d in docs]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    expected = set()
    for item, text in enumerate(items):
        ranked = []
        for doc, held in enumerate(terms):
            score, tf = 0, Counter(held)
            for term in (text or "").lower().split():
                df = sum(term in other for other in terms)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += w * (10**9 * tf[term] // (1000 * tf[term] + 8 * (25 + 75 * len(held) * n // total)))
            ranked += [(-score, doc)] if score else []
        expected |= {(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(ranked)[:10], 1)}
    table = spark.createDataFrame([(i, d, 1, 1) for i, d in enumerate(docs)] + [(None, "a", 1, 1)], DOCS).repartition(4)
    asked = spark.createDataFrame([*enumerate(items), (2, "a"), (None, "a")], "item_id long, text string")
    assert {tuple(r) for r in lexical_search.search(table, asked).collect() if r["doc_id"] is not None} == expected
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_shared_sets_add_up_to_the_items():
    pick = random.Random(1)
    items = [Counter(pick.choices(range(30), k=25)) for _ in range(40)]
    plan = lexical_search.shared_sums(items)
    parts = np.arange(90).reshape(30, 3) ** 2
    assert (plan.scores(parts) == [sum(n * parts[t] for t, n in item.items()) for item in items]).all()
    assert len(plan.pairs) + sum(map(len, plan.items)) < sum(map(len, items))
