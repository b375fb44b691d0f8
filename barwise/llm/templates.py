"""Benchmark decontamination by template canonicalisation.

Numbers, units and names become typed placeholders, so a benchmark question still
matches after its figures and names were changed. Windows of the resulting templates are
joined by hash. A match counts only where the slots agree: within one copy of an item, a
value of the item always stands for the same value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

WINDOW = 5
MIN_PLAIN_WORDS = 3
COVERAGE = 0.8
#: Tables of at most so many rows of a few numbers each are sent to every executor.
BROADCAST_ROWS = 500_000
#: Items with fewer words and numbers stand in many texts by chance.
LEAST_WORDS = 3

#: Placeholders are private-use characters, which texts do not contain.
NUMBER, UNIT, NAME = "\ue001", "\ue002", "\ue003"
UNITS = "km|m|cm|mm|kg|g|mg|t|l|ml|s|ms|min|h|mph|kmh|lb|lbs|oz|ft|miles|hours|minutes|days|dollars|euros|percent"
TOKEN = r"\p{N}+(?:[.,]\p{N}+)*+|\p{L}+"


def plain(text: Column) -> Column:
    """The text without nulls, private-use placeholders and the one letter that lower case splits."""
    return F.translate(F.coalesce(text, F.lit("")), NUMBER + UNIT + NAME + "İ", "   i")


def tokens(text: Column) -> Column:
    """All words and numbers in lower case, at the places they have in the templates."""
    return F.regexp_extract_all(F.lower(plain(text)), F.lit(TOKEN), F.lit(0))


def with_templates(rows: DataFrame, key: str) -> DataFrame:
    """key, folded and named: the text as lower-case words with placeholders for numbers and units, in named also for capitalised words."""
    text = F.regexp_replace(plain(F.col("text")), r"\p{N}+(?:[.,]\p{N}+)*+", f" {NUMBER} ")
    text = F.regexp_replace(text, rf"(?i)({NUMBER} \s*)(?:{UNITS})(?!\p{{L}})", f"$1{UNIT}")
    words = lambda t: F.filter(F.split(F.lower(t), rf"[^\p{{L}}{NUMBER}{UNIT}{NAME}]+"), lambda w: w != "")
    names = F.regexp_replace("text", r"(?<!\p{L})\p{Lu}\p{L}*+", NAME)
    return rows.select(key, text.alias("text")).select(key, words(F.col("text")).alias("folded"), words(names).alias("named"))


def starts(words: str, length: int) -> Column:
    """The 0-based positions of all windows of ``length`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def windows(rows: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns, at (0-based position) and templates (hashes of folded and named) of every window."""
    hashed = lambda words, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    both = F.transform(starts("folded", WINDOW), lambda i: F.array(hashed("folded", i), hashed("named", i)))
    return rows.select(*kept, F.posexplode(both).alias("at", "templates"))


def small(df: DataFrame) -> DataFrame:
    """A stored ``df``, marked for broadcasting if its counted rows are few."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def whole_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and item_id where all words and numbers of an item stand in a document in one piece, in any case.

    items: item_id, tokens (not empty).
    """
    pieces = lambda length: F.transform(starts("tokens", length), lambda i: F.xxhash64(F.slice("tokens", i + 1, length)))
    items = materialize(items.withColumn("length", F.least(F.size("tokens"), F.lit(WINDOW))))
    found = None
    for (length,) in items.select("length").distinct().collect():
        wanted = items.where(F.col("length") == length)
        wanted = small(wanted.select("item_id", F.size(pieces(length)).alias("n"), F.posexplode(pieces(length)).alias("item_at", "piece")))
        held = docs.select("doc_id", tokens(F.col("text")).alias("tokens")).select("doc_id", F.posexplode(pieces(length)).alias("at", "piece"))
        held = held.join(wanted, "piece").groupBy("doc_id", "item_id", "n", F.col("at") - F.col("item_at")).count()
        held = held.where(F.col("count") == F.col("n")).select("doc_id", "item_id").distinct()
        found = held if found is None else found.unionByName(held)
    return found if found is not None else docs.select("doc_id").limit(0).crossJoin(items.select("item_id").limit(0))


def coverage(hits: DataFrame, lengths: DataFrame) -> DataFrame:
    """doc_id, item_id and coverage of sufficiently covered items: of all windows, or of those that say enough without names."""
    held = hits.select("doc_id", "item_id", "item_at", "nameless").distinct().groupBy("doc_id", "item_id")
    held = held.agg(F.count("*").alias("held"), F.sum(F.col("nameless").cast("int")).alias("held_nameless")).join(lengths, "item_id")
    share = F.greatest(F.col("held") / F.col("n"), F.try_divide("held_nameless", "n_nameless"))
    return held.select("doc_id", "item_id", share.alias("coverage")).where(F.col("coverage") >= COVERAGE)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, also if its numbers, units or names, or its case, were changed.

    docs: doc_id, text. benchmark: item_id, text. An item is held if at least ``COVERAGE``
    of its template windows occur in the document with consistent slots. A window occurs
    with other names, or with the same words in any case. Windows with fewer than
    ``MIN_PLAIN_WORDS`` plain words say too little and are left out; an item without any
    other window (mostly numbers, or under five words) is held where all its words and
    numbers stand in one piece. Items of fewer than ``LEAST_WORDS`` words are no evidence and never found. Repeated items are each
    reported.

    Returns one row per document and item: doc_id, item_id, coverage.
    """
    items = benchmark.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    items = materialize(with_templates(items, "item_id").join(items.select("item_id", tokens(F.col("text")).alias("tokens")), "item_id"))
    says_enough = lambda words: F.size(F.filter(F.slice(words, F.col("at") + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME))) >= MIN_PLAIN_WORDS
    places = windows(items, "item_id", "folded", "named").where(says_enough("folded"))
    places = materialize(places.select("item_id", F.col("at").alias("item_at"), says_enough("named").alias("nameless"), "templates"))
    lengths = places.groupBy("item_id").agg(F.count("*").alias("n"), F.sum(F.col("nameless").cast("int")).alias("n_nameless"))
    used = F.when(F.col("nameless"), F.array_distinct("templates")).otherwise(F.slice("templates", 1, 1))
    wanted = small(places.select("item_id", "item_at", "nameless", F.posexplode(used).alias("renamed", "template")))

    found = windows(with_templates(docs, "doc_id"), "doc_id").select("doc_id", "at", F.explode(F.array_distinct("templates")).alias("template"))
    found = materialize(found.join(wanted, "template").select("doc_id", "item_id", "at", "item_at", "nameless", "renamed"))
    likely = small(coverage(found, lengths).select("doc_id", "item_id"))

    # Slots: the original words behind the placeholders, for the few likely documents.
    texts = docs.select("doc_id", "text").join(small(likely.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = texts.select("doc_id", tokens(F.col("text")).alias("doc_tokens"))
    hits = found.join(likely, ["doc_id", "item_id"]).withColumn("shift", F.col("at") - F.col("item_at"))
    by_copy = ["doc_id", "item_id", "shift"]
    copies = hits.groupBy(*by_copy).agg(F.collect_list(F.struct("item_at", "renamed")).alias("held")).join(texts, "doc_id").join(items, "item_id")
    is_slot = lambda h, i: F.get(F.when(h["renamed"] == 1, F.col("named")).otherwise(F.col("folded")), i).isin(NUMBER, UNIT, NAME)
    slot = lambda h, i: F.struct(
        h["item_at"].alias("item_at"), h["renamed"].alias("renamed"), F.get("tokens", i).alias("value"), F.get("doc_tokens", i + F.col("shift")).alias("meaning")
    )
    slots = F.transform("held", lambda h: F.transform(F.filter(F.sequence(h["item_at"], h["item_at"] + WINDOW - 1), lambda i: is_slot(h, i)), lambda i: slot(h, i)))
    slots = materialize(copies.select(*by_copy, F.inline(F.flatten(slots))))
    # In each copy a value means what it stands for in most windows; windows that contradict this don't count.
    votes = slots.groupBy(*by_copy, "value", "meaning").agg(F.count("*").alias("n"))
    usual = votes.groupBy(*by_copy, "value").agg(F.max(F.struct("n", F.col("value") == F.col("meaning"), "meaning"))["meaning"].alias("usual"))
    wrong = slots.join(usual, [*by_copy, "value"]).where(F.col("meaning") != F.col("usual"))
    steady = hits.join(wrong, [*by_copy, "item_at", "renamed"], "left_anti")
    whole = whole_copies(docs, items.join(lengths, "item_id", "left_anti").where(F.size("tokens") >= LEAST_WORDS).select("item_id", "tokens"))
    return coverage(steady, lengths).unionByName(whole.withColumn("coverage", F.lit(1.0)))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
