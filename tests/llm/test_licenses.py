"""License statements against a search that looks at every block and every word."""

from __future__ import annotations

import random
import re

from barwise.llm import licenses

SCHEMA = "doc_id long, text string, row int, labels string"
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text):
    found = terms(text)
    places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
    step = max(len(terms(t.text)) for t in licenses.TEMPLATES)
    labels, score = {label for _, label in places}, float(bool(places))
    for start in range(0, len(found), step):
        block = set(found[start : start + 2 * step])
        for t in licenses.TEMPLATES:
            share = len(block & set(terms(t.text))) / len(set(terms(t.text)))
            if not t.phrase and share >= t.share:
                labels, score = labels | {t.label}, max(score, share)
    starts = [i for i, _ in places]
    return (
        len(found), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), score,
    )


def test_matches_a_search_of_every_block(spark):
    pick = random.Random(2)
    pool = [w for t in licenses.TEMPLATES for w in terms(t.text)] + ["é", "ÀB", "x_1"]
    texts = [None, "", " !", "Released UNDER the\nMIT-License.", "cc by nc " * 300, "CC by nc", "cc by nc"]
    for _ in range(150):
        parts = []
        for _ in range(pick.randrange(1, 6)):
            source = terms(pick.choice(licenses.TEMPLATES).text)
            dropped = pick.randrange(len(source) * 3)
            parts += [pick.choice(pool) for _ in range(pick.randrange(25))] + [w for i, w in enumerate(source) if i != dropped]
        texts.append(pick.choice([" ", "-", "\n"]).join(parts))
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[3], 1, "x")], SCHEMA)
    found = licenses.licenses(rows.repartition(3)).collect()
    got = sorted((r["doc_id"], tuple(r)[1:]) for r in found if r["doc_id"])
    assert got == [(i, expected(t)) for i, t in enumerate(texts) if i]
    assert {tuple(r)[1:] for r in found if r["doc_id"] == 0} == {expected(None), expected(texts[3])}


def test_empty_table(spark):
    assert licenses.licenses(spark.createDataFrame([], SCHEMA)).count() == 0
