"""Personal data: patterns for direct identifiers, corpus statistics for what gives them away.

Masking an e-mail address protects nobody if other words of the text name its owner. From all
documents, the co-occurrence of a term with a protected value (pointwise mutual
information) tells how much of the value's own information the term discloses. Terms
above a threshold are generalised to a placeholder, and above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: A run that failed at its first character would fail at all others, so matches start at a run's beginning
#: or where the last match ended. Possessive quantifiers keep long texts linear.
EMAIL_CHARS = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{EMAIL_CHARS})){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPAN = "struct<start:int,kind:int,end:int,value:string>"
#: A term must share so many different texts with the value; copies of a text are one.
MIN_TEXTS = 3
GENERALISE, REMOVE = 0.8, 0.95
BROADCAST_ROWS = 500_000


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn checksum of a string of digits."""
    def digit(i: Column) -> Column:
        d = F.substring(F.reverse(number), i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda total, i: total + digit(i)) % 10 == 0


def valid(kind: str):
    """The test that a match of the kind's pattern must pass."""
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda span: F.when(F.length(digits(span["value"])).between(14, 19), passes_luhn(digits(span["value"]))).otherwise(False),
        "phone": lambda span: F.length(digits(span["value"])).between(10, 15),
    }[kind]


def matches(text: Column, pattern: Column, kind: int) -> Column:
    """Spans of all matches, from the lengths of the matches and of the gaps between them."""
    hits, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    state = f"struct<at:int,spans:array<{SPAN}>>"

    def place(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).alias("spans")).cast(state)

    parts = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda part: part["hit"].isNotNull())
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state), place)["spans"]


def base_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card and phone numbers, by start and kind."""
    none = F.array().cast(f"array<{SPAN}>")
    #: Cheap tests that spare most texts the full search.
    worth = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}")}
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.when(worth[kind], matches(text, F.lit(pattern), KINDS.index(kind))).otherwise(none)
        found.append(F.filter(spans, valid(kind)))
    return F.array_sort(F.concat(*found))


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 1)


def terms(text: Column) -> Column:
    """The distinct words of a text outside its e-mail addresses."""
    return F.array_distinct(words(F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)))


def small(df: DataFrame) -> DataFrame:
    """A stored ``df``, marked for broadcasting if its rows are few."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def values_with_terms(holding: DataFrame, values: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns, value and term for each of the given values and each term in a document that holds it."""
    held = holding.select("doc_id", F.explode("values").alias("value")).join(values, "value")
    held = held.groupBy("doc_id").agg(F.collect_list("value").alias("held"))
    rows = holding.join(held, "doc_id").select(*kept, "held", F.explode(terms(F.col("text"))).alias("term"))
    return rows.select(*kept, "term", F.explode("held").alias("value"))


def revealing_terms(docs: DataFrame, holding: DataFrame) -> DataFrame:
    """Terms that give protected values away: value, term, disclosure (share of the value's information).

    docs: doc_id, text. holding: doc_id, text, values (distinct) of the documents with protected values.
    The disclosure of value v by term t is PMI(v; t) / -log p(v), over documents: 1 if v is
    in every document that has t.
    """
    # Copies of a text are read once and weighted by their number.
    copies = holding.groupBy(F.xxhash64("text").alias("copied")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = materialize(holding.join(copies.drop("copied"), "doc_id"))
    values = texts.select("copies", F.explode("values").alias("value")).groupBy("value").agg(F.count("*").alias("texts"), F.sum("copies").alias("with_value"))
    # A value in fewer texts shares no term with enough of them.
    values = small(values.where(F.col("texts") >= MIN_TEXTS).drop("texts"))
    shared = values_with_terms(texts, values.select("value"), "copies").groupBy("value", "term")
    shared = shared.agg(F.count("*").alias("texts"), F.sum("copies").alias("both"))
    shared = materialize(shared.where(F.col("texts") >= MIN_TEXTS))
    wanted = small(shared.select("term").distinct())
    # Counted before the join, which then sees each term once however common it is.
    in_docs = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    in_docs = materialize(in_docs.join(wanted, "term"))
    total = docs.select("doc_id").count()
    known = -F.log(F.col("with_value") / total)
    information = F.log(F.col("both") * total / (F.col("with_value") * F.col("with_term")))
    rated = shared.join(in_docs, "term").join(values, "value").where(known > 0)
    return rated.select("value", "term", (information / known).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each document.

    docs: doc_id (unique), text; null text counts as empty, other columns are left out, and an
    empty table gives an empty result. A revealing term is marked
    wherever it stands as a whole word in a document that holds the value, unless a direct
    identifier covers it.

    Returns doc_id, base and terms: arrays of (start, kind, end, value), in code points,
    kind as a place in ``KINDS``. The value of a term is what replaces it.
    """
    text = F.coalesce("text", F.lit(""))
    # Texts that hold direct identifiers are stored next to these, so that no text has to be joined to them.
    based = docs.select("doc_id", text.alias("text"), base_spans(text).alias("base"))
    based = materialize(based.withColumn("text", F.when(F.size("base") > 0, F.col("text"))))
    holding = based.where(F.col("text").isNotNull())
    based = based.drop("text")
    holding = holding.withColumn("values", F.array_distinct(F.transform("base", lambda s: s["value"])))
    telling = small(revealing_terms(docs, holding))
    marked = values_with_terms(holding, small(telling.select("value").distinct()), "doc_id").join(telling, ["value", "term"])
    marked = marked.groupBy("doc_id", "term").agg(F.max("disclosure").alias("disclosure"))
    removed = F.col("disclosure") >= REMOVE
    marked = marked.groupBy("doc_id").agg(F.collect_list(F.when(removed, F.col("term"))).alias("removed"), F.collect_list(F.when(~removed, F.col("term"))).alias("generalised"))

    def places(chosen: str, put: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(chosen, "|"), F.lit(r")(?!\p{L})"))
        spans = F.transform(matches(F.col("text"), pattern, KINDS.index("term")), lambda s: s.withField("value", F.lit(put)))
        return F.when(F.size(chosen) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    covered = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = F.concat(places("removed", ""), places("generalised", "[TERM]"))
    found = holding.join(marked, "doc_id").select("doc_id", F.array_sort(F.filter(found, lambda s: ~covered(s))).alias("terms"))
    return based.join(found, "doc_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))


def redact(text: Column, spans: Column) -> Column:
    """The text with its spans (sorted by start) replaced; spans that overlap are covered together."""
    state = "struct<at:int,done:array<string>>"
    label = lambda s: F.when(s["kind"] == KINDS.index("term"), s["value"]).otherwise(
        F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)), F.lit("]"))
    )

    def cover(so_far: Column, s: Column) -> Column:
        fresh = s["start"] >= so_far["at"]
        kept = F.substring(text, so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
        done = F.when(fresh, F.concat(so_far["done"], F.array(kept, label(s)))).otherwise(so_far["done"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), done.alias("done")).cast(state)

    covered = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().alias("done")).cast(state), cover)
    return F.concat(F.array_join(covered["done"], ""), F.substring(text, covered["at"] + 1, F.length(text)))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced in text; all columns and rows stay, whatever their names.

    Replacing one value can part digits that ran together and so expose another, so the
    changed texts are searched once more.
    """
    found = find_personal_data(docs.select("doc_id", "text"))
    found = materialize(found.select("doc_id", F.array_sort(F.concat("base", "terms")).alias("spans")).where("size(spans) > 0"))
    size = found.agg(F.sum(F.size("spans"))).first()[0] or 0
    found = F.broadcast(found) if size <= BROADCAST_ROWS else found
    # The whole row travels in one column, so that no name of its columns can clash.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")).join(found, "doc_id", "left")
    for spans in (F.col("spans"), base_spans(F.col("text"))):
        rows = rows.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), spans)))
    return rows.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "terms"))).alias("spans"),
    )
