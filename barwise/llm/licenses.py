"""License statements in documents, by an exact set-similarity join with templates.

A text is cut into blocks of words, a template is a set of words, and a block matches if it
holds a large enough share of them. Words are ordered by how many documents have them,
rarest first. A block that holds enough of a template also shares a word of its rarest few,
so only blocks with such a word are joined, and the sizes and positions of the shared word
rule out most of these before the sets are compared. No match is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.terms import words
from barwise.session import materialize


@dataclass(frozen=True)
class Template:
    """Words that state a license. ``share`` of the distinct words must be in a block; ``phrase``: also in this order, side by side."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


#: Short names of licenses, and the sentences by which the common ones are granted.
TEMPLATES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
    Template("gpl", "licensed under the gnu general public license version"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
    Template("public-domain", "this is free and unencumbered software released into the public domain"),
)


def rarest_first(docs: DataFrame, vocabulary: set[bytes]) -> list[bytes]:
    """The template words by the number of documents that hold them, then by the words themselves."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    held = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = {bytes(r["word"]): r["n"] for r in held.collect()}
    return sorted(vocabulary, key=lambda word: (n.get(word, 0), word))


def template_rows(templates: tuple[Template, ...], rank: dict[bytes, int]) -> list[tuple]:
    """(template, label, phrase, ranks in text order, ranks rarest first, words needed)."""
    rows = []
    for k, template in enumerate(templates):
        sequence = [rank[word] for word in words(template.text)]
        held = sorted(set(sequence))
        rows.append((k, template.label, template.phrase, sequence, held, ceil(template.share * len(held) - 1e-9)))
    return rows


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """Blocks of ``docs`` that state a license.

    Blocks are twice as long as the longest template and start at every such length, so a
    passage as long as a template is whole in at least one. Missing and empty texts have no
    words. Rows with the same doc_id stay apart; other columns are ignored.

    Returns two tables. Rows: row, doc_id, n_words, one for each document. Matches: row,
    label, phrase, start (first word of the block), containment (share of the template's
    words), places (first words of the phrase, each in one block only).
    """
    spark = docs.sparkSession
    step = max(len(words(template.text)) for template in templates)
    order = rarest_first(docs, {word for template in templates for word in words(template.text)})
    rank = {word: k for k, word in enumerate(order)}
    rows = template_rows(templates, rank)
    telling = {order[r] for *_, held, need in rows for r in held[: len(held) - need + 1]}
    least = min(need for *_, need in rows)

    @F.pandas_udf("n_words long, blocks array<struct<start: long, sequence: array<int>, held: array<int>>>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        sizes, found = [], []
        for text in texts:
            sequence, blocks = words(text), []
            if not telling.isdisjoint(sequence):
                for start in range(0, len(sequence), step):
                    block = sequence[start : start + 2 * step]
                    if not telling.isdisjoint(block):
                        ranks = [rank.get(word, -1) for word in block]
                        held = sorted({*ranks} - {-1})
                        if len(held) >= least:
                            blocks.append({"start": start, "sequence": ranks, "held": held})
            sizes.append(len(sequence))
            found.append(blocks)
        return pd.DataFrame({"n_words": sizes, "blocks": found})

    cut_docs = docs.select("doc_id", cut("text").alias("cut"))
    stored = materialize(cut_docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "cut.*"))

    known = spark.createDataFrame(rows, "template int, label string, phrase boolean, words array<int>, wanted array<int>, need int")
    prefixes = known.select("*", F.posexplode(F.expr("slice(wanted, 1, size(wanted) - need + 1)")).alias("at", "rank"))
    blocks = stored.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
    shared = blocks.select("*", F.posexplode("held").alias("block_at", "rank")).join(prefixes, "rank")
    # At most so many words can be shared before this one, and so many from here on.
    bound = F.least("at", "block_at") + F.least(F.size("wanted") - F.col("at"), F.size("held") - F.col("block_at"))
    candidates = shared.where((F.size("held") >= F.col("need")) & (bound >= F.col("need"))).dropDuplicates(["row", "start", "template"])
    overlap = F.size(F.array_intersect("held", "wanted"))
    places = F.expr(f"""
        filter(transform(sequence(0, least({step}, size(sequence)) - 1), i -> if(slice(sequence, i + 1, size(words)) = words, start + i, null)), i -> i is not null)
    """)
    matches = candidates.where(overlap >= F.col("need")).select(
        "row", "label", "phrase", "start", (overlap / F.size("wanted")).alias("containment"),
        F.when(F.col("phrase"), places).alias("places"),
    )
    return stored.select("row", "doc_id", "n_words"), matches.where(~F.col("phrase") | (F.size("places") > 0))


def licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """License labels of every document, and where the short names stand.

    Returns one row per document: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest first word, null without one), base_labels (of
    phrases) and labels (of all templates), both sorted and comma-joined, score (largest
    containment of a match, else 0). An empty table gives an empty result.
    """
    rows, matches = license_matches(docs, templates)
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = matches.groupBy("row").agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0)) * F.col("phrase").cast("int")).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("containment").alias("score"),
    )
    return rows.join(found, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licenses that the documents state."""
    return licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
