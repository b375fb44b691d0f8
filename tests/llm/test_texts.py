"""Quality, language, personal data, leaks, mixing, token counts and revisits on small made-up tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import cotraining, languages, mixing, revisits, sanitising, templates, token_counts
from barwise.session import materialize

DOCS = "doc_id long, text string, lang string, source string, size int"


def prose(pick, words, n=40):
    return " ".join(pick.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(3)
    kinds = [("en", "the and with that from this have which"), ("de", "der und mit dass von dieser haben welche")]
    rows = []
    for i in range(240):
        lang, words = kinds[i % 2]
        bad = i % 4 == 3
        rows.append((i, prose(pick, words.split() + (["junkword"] * 3 if bad else [])), lang, f"s{i % 3}", 7))
    rows += [(1000, None, None, None, None), (1001, "", "en", "s0", 1), (1002, "123 !!", "en", "s1", 1), (1003, "der " * 30000, "de", "s2", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_is_learnt_and_rows_stay_whole(spark, docs):
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 3).alias("good"))
    kept = cotraining.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert sum((i in ids) == (i % 4 != 3) for i in range(200, 240)) >= 38
    assert cotraining.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_all_unlabelled_documents_are_judged_and_rare_words_count(docs):
    seen = cotraining.with_signs(docs.where("doc_id >= 100"))
    models = {view: np.ones(cotraining.SIGNS, np.float32) for view in cotraining.VIEWS}
    judged = cotraining.verdicts(seen, models, 0.5).collect()
    assert {(r["doc_id"], r["text_view"]) for r in judged} == {(r["doc_id"], 1.0) for r in docs.where("doc_id >= 100").collect()}
    assert [len(signs) for signs in cotraining.views("singular", None, None)] == [1, 7]


def test_quality_without_usable_labels_keeps_everything(docs):
    labels = docs.select((F.col("doc_id") + 5000).alias("doc_id"), (F.col("doc_id") % 2 == 0).alias("good"))
    assert cotraining.keep_good(docs, labels).count() == docs.count()
    assert cotraining.keep_good(docs.limit(0), labels).count() == 0


def test_languages_of_unseen_texts(docs):
    found = {r["doc_id"]: r for r in languages.identify(docs, docs.where("doc_id < 160")).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(160, 240))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1000, 1001, 1002))
    assert found[1003]["lang_pred"] == "de"
    assert {r["lang_pred"] for r in languages.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_personal_data_spans_match_plain_patterns(spark):
    # Invented addresses and numbers.
    texts = [
        "a@b.c_d@e.f x 1.2.3.4.5.6.7.8 999.1.1.1 +1 (234) 567-8901- 4111 1111 1111 1111 😀 z@z.zz", None, "", "a" * 100000,
        "a@b" + ".c" * 9000, "+1" + "(" * 9000, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 5" * 50, "00001.2.3.4", "@@..@a.b c@d.e@f.g",
        "10.0.0.1 0.0.0.0 1.2.3.000 1.2.3.0256",
    ]
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def spans(text):
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                number = re.sub("[^0-9]", "", m[0])
                tests = (True, kind == 1 and all(int(x) < 256 for x in m[0].split(".")), 14 <= len(number) <= 19 and luhn(number), 10 <= len(number) <= 15)
                if tests[kind]:
                    yield m.start(), kind, m.end()

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["base"]] for r in sanitising.find_personal_data(docs).collect()}
    assert found == {i: sorted(spans(t or "")) for i, t in enumerate(texts)}
    clean = [r["text"] for r in sanitising.sanitise(docs).orderBy("doc_id").collect()]
    assert clean[1] is None and clean[7] == "[IP]" and clean[3] == texts[3] and "@" not in clean[4]


def test_texts_with_personal_data_are_stored_without_a_join(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(sanitising, "materialize", lambda df: stored.append(df) or materialize(df))
    # An invented address.
    sanitising.find_personal_data(spark.createDataFrame([(1, "write to z@mail.example"), (2, "nothing here")], "doc_id long, text string"))
    first = next(df for df in stored if "text" in df.columns)
    assert "Join" not in first._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: r["text"] for r in first.collect()} == {1: "write to z@mail.example", 2: None}


def test_terms_that_give_a_value_away_are_masked(spark):
    # An invented person whose name always stands by the same invented address.
    pick = random.Random(1)
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, f"{prose(pick, words)} Zorvik z@mail.example {prose(pick, words)} zorvik") for i in range(6)]
    rows += [(i, prose(pick, words)) for i in range(6, 60)]
    clean = sanitising.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any("zorvik" in r["text"].lower() for r in clean)
    assert all(r["text"] == dict(rows)[r["doc_id"]] for r in clean if r["doc_id"] >= 6)


def test_names_in_signatures_are_masked_but_not_words_of_copies(spark):
    # An invented person with the same signature below different texts, and copies of one text with an invented address.
    pick = random.Random(2)
    words = "one two three four five six seven eight nine ten".split()
    signed = "Zorvik one two three four five six seven z@mail.example one two three four five six"
    rows = [(i, f"{prose(pick, words)} {signed}") for i in range(6)] + [(i, "quomble one two c@mail.example three") for i in range(6, 12)]
    rows += [(i, prose(pick, words)) for i in range(12, 80)]
    clean = {r["doc_id"]: r["text"] for r in sanitising.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Zorvik" in text for text in clean.values())
    assert all(clean[i] == "quomble one two [EMAIL] three" for i in range(6, 12))


def test_leaks_survive_new_numbers_and_names_but_not_mixed_up_slots(spark):
    item = "If Anna buys 12 apples and Ben eats 5 of them then how many apples does Anna still have for the trip"
    boxes = "7 big red boxes hold 7 old blue pens while 7 new green crates hold 7 long thin keys"
    texts = [
        "so it goes on. " + item + " and more words follow", "well " + item.replace("Anna", "Maria").replace("12", "90"),
        item.replace("Anna buys", "Maria buys"), "nothing of that kind stands in here at all but only plain words", None, "",
        boxes.replace("7", "9"), boxes.replace("7", "1", 1).replace("7", "2", 1).replace("7", "3", 1),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, boxes)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in templates.leaks(docs, benchmark).collect()} == {(0, 7), (1, 7), (2, 7), (6, 10)}
    assert templates.leaks(docs.limit(0), benchmark).count() == 0 and templates.leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_any_case_and_without_usable_windows(spark):
    item = "If Anna buys 12 apples and Ben eats 5 of them then how many apples does Anna still have for the trip"
    items = [(1, item), (2, "The Quick Brown Fox Jumps Over The Lazy Dog"), (3, "3 + 4 + 15 - 6 = 16"), (4, "Capital of Peru?"), (5, "?!")]
    texts = [item.lower(), item.upper(), "see: " + items[1][1], "so 3 + 4 + 15 - 6 = 16 holds", "so 3 + 4 + 15 - 7 = 16", "the CAPITAL of Peru", "capital of all Peru"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = templates.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (2, 2), (3, 3), (5, 4)]


def test_one_deviating_slot_costs_only_its_windows(spark):
    item = "there are 12 apples in the box and we eat some of them so that only a few are left while the other box still has 12 apples for the trip"
    docs = spark.createDataFrame([(0, item.replace("12", "90", 1))], "doc_id long, text string")
    found = templates.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [r["doc_id"] for r in found] == [0] and 0.8 <= found[0]["coverage"] < 1


def test_mix_meets_targets_with_whole_copies(spark):
    pick = random.Random(8)
    rows = [(i, "w " * int(pick.paretovariate(1.1) * 5), None if i % 9 == 0 else "abc"[min(i % 7, 2)]) for i in range(3000)] + [(9999, None, "d")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).join(spark.createDataFrame(rows, "doc_id long, t string, source string"), "doc_id")
    sums = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert sum(r["target"] for r in sums) == pytest.approx(sum(r["size"] for r in sums))
    for r in sums:
        assert r["most"] <= 3 and r["target"] <= 3 * r["size"] + 1e-6
        assert r["taken"] == pytest.approx(r["target"], rel=0.02, abs=3)


def test_token_tree_equals_a_fresh_count(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    tokenizer = token_counts.Tokenizer(token_counts.read_ranks(spark, f"file://{folder}/byte_bpe_50k.tiktoken"))
    pick, signs = random.Random(3), ["a", "B", "é", " ", "  ", "\n", "'s", "'", "12", ".", "the ", "ll", "😀", "\t"]
    some = lambda n: "".join(pick.choice(signs) for _ in range(n))
    for _ in range(300):
        tree = token_counts.TokenTree(some(pick.choice([0, 1, 5, 300, 2000])), tokenizer)
        for _ in range(4):
            start = pick.randint(0, len(tree.text))
            tree.edit(start, start + pick.choice([0, 1, 5, 200]), some(pick.choice([0, 1, 3, 50])))
            assert tree.tokens == len(tokenizer.encoding.encode_ordinary(tree.text))


def test_revisits_take_the_latest_earlier_response(spark):
    head = lambda tag, extra="": f'HTTP/1.1 200 OK\r\nETag: "{tag}"\r\n{extra}'
    rows = [
        (1, "http://www.A.org/x/", "2024-01-01 10:00:00", 200, head("p", "Content-Length: 9\r\nAge: 1")),
        (2, "https://a.org/x#top", "2024-01-05 10:00:00", 304, head("p", "Age: 7\r\nContent-Length: 0")),
        (3, "http://a.org/x", "2024-01-05 11:00:00", 200, head("q")),
        (4, "http://a.org/x", "2024-01-05 11:00:00", 304, head("p")),
        (5, "http://a.org/x", "2024-01-05 12:00:00", 304, head("p")),
        (6, "http://b.org/", "2024-01-05 12:00:00", 304, None),
        (7, None, "2024-01-05 12:00:00", 304, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, at string, status int, http_headers string").withColumn("captured_at", F.to_timestamp("at"))
    found = {r["record_id"]: r for r in revisits.resolve(records).collect()}
    assert {i: (r["source_id"], r["outcome"]) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (1, "resolved"), 5: (None, "changed"), 6: (None, "no earlier response"),
    }
    assert found[2]["headers"] == {"etag": '"p"', "age": "7", "content-length": "9"}


def test_leaks_need_more_than_two_words(spark, docs):
    items = spark.createDataFrame([(1, "the"), (2, "the and"), (3, "")], "item_id long, text string")
    assert templates.leaks(docs, items).count() == 0


def test_mixed_texts_get_no_certain_language(spark, docs):
    rows = spark.createDataFrame([(1, "the and with that from " * 8 + "der und mit dass von " * 8)], "doc_id long, text string")
    assert languages.identify(rows, docs).first()["score"] < 0.99


def test_columns_of_any_name_survive_masking(spark):
    rows = spark.createDataFrame([(1, "mail a@b.org", 5, 6, 7), (2, None, 5, 6, 7)], "doc_id long, text string, _id int, spans int, row int")
    found = {r["doc_id"]: tuple(r)[1:] for r in sanitising.sanitise(rows).collect()}
    assert found == {1: ("mail [EMAIL]", 5, 6, 7), 2: (None, 5, 6, 7)}


def test_empty_tables_stay_empty(spark, docs):
    none = docs.limit(0)
    assert sanitising.sanitise(none).count() == 0 and sanitising.sanitise(none).columns == docs.columns
    assert mixing.mix(none).count() == 0
    records = spark.createDataFrame([], "record_id long, url string, captured_at timestamp, status int, http_headers string")
    assert revisits.resolve(records).count() == 0
    edited = none.withColumn("edits", F.lit(None).cast("array<struct<start:int,end:int,new:string>>"))
    assert token_counts.count_through_edits(edited, {bytes([i]): i for i in range(256)}).count() == 0


def test_responses_at_the_same_time(spark):
    # Of two full responses at one time the larger record counts; one at the revisit's own time is not earlier.
    rows = [(1, "a.org", 1, 200), (3, "a.org", 1, 200), (2, "a.org", 1, 200), (4, "a.org", 2, 304), (5, "a.org", 2, 200)]
    records = spark.createDataFrame([(*r, None) for r in rows], "record_id long, url string, at int, status int, http_headers string")
    found = revisits.resolve(records.withColumn("captured_at", F.timestamp_seconds("at"))).collect()
    assert [(r["record_id"], r["source_id"]) for r in found] == [(4, 3)]


def test_leaks_in_very_long_texts(spark):
    item = "how many apples does anna still have after the long trip to the market"
    docs = spark.createDataFrame([(1, "plain words go on " * 50000 + item), (2, "plain words go on " * 50000)], "doc_id long, text string")
    assert [r["doc_id"] for r in templates.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [1]


def test_tilts_solve_the_balance_of_each_source(spark):
    pick = random.Random(2)
    sizes = {nth: [float(int(pick.paretovariate(1.1)) * 3) for _ in range(200)] for nth in range(5)}
    shares = dict(enumerate([0.2, 0.97, 1.0, 2.2, 3.0]))
    classes = spark.createDataFrame([(nth, w, w) for nth, own in sizes.items() for w in own], "nth int, words double, mean double")
    targets = spark.createDataFrame([(nth, sum(own), shares[nth] * sum(own)) for nth, own in sizes.items()], "nth int, source_size double, target double")
    tilts = dict(tuple(r) for r in mixing.balanced_tilts(classes, targets).collect())
    for nth, own in sizes.items():
        assert sum(w * min(3, np.exp(min(tilts[nth] * w, 9))) for w in own) == pytest.approx(shares[nth] * sum(own), rel=1e-5)
        assert np.sign(tilts[nth]) == np.sign(shares[nth] - 1)


def test_shrinking_sources_give_up_long_documents_first(spark):
    rows = [(i, "w " * (5 if i % 2 else 50), "ab"[i % 4 // 2]) for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    rates = {(r["source_size"] > r["target"], r["size"]): r["rate"] for r in mixed.groupBy("source_size", "target", "size").agg(F.avg("copies").alias("rate")).collect()}
    assert rates[True, 50] < rates[True, 5] <= 1 <= rates[False, 5] < rates[False, 50]
