"""Token counts that follow edits without encoding whole texts again.

A text is cut into pre-tokens, which a tokenizer never merges across. Runs of pre-tokens
are the leaves of a tree whose nodes hold sums of characters and tokens. An edit descends
to the leaves it touches; cutting starts again at the leaf before and goes on until it
meets an old leaf border behind the edit, from where everything is as it was.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
REMEMBERED = 500_000


class Tokenizer:
    """Counts the tokens of pre-tokens; remembers the counts of many."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN)
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(piece) < 64:
                self.known[piece] = n
        return n


class TokenTree:
    """A text with sums of characters and tokens over runs of pre-tokens."""

    def __init__(self, text: str, tokenizer: Tokenizer):
        self.text, self.tokenizer, self.encoded = text, tokenizer, len(text)
        pieces = tokenizer.split.findall(text)
        runs = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self.width = 1 << (len(runs) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        for i, run in enumerate(runs):
            self.sums[self.width + i] = self.measure(run)
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def measure(self, run: list[str]) -> tuple[int, int]:
        return sum(map(len, run)), sum(map(self.tokenizer.count, run))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, sums: tuple[int, int]) -> None:
        node = leaf + self.width
        change = np.array(sums) - self.sums[node]
        while node and change.any():
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end``; places beyond the text mean its end."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        longer = len(new) - (end - start)
        # A pre-token looks one character ahead, so the one before the edit may change too.
        first, at = self.leaf_at(max(min(start, len(self.text)) - 1, 0)) if self.text else (0, 0)
        self.text = self.text[:start] + new + self.text[end:]
        leaf, border = first, at + int(self.sums[self.width + first, 0])
        pieces, here, met = [], at, False
        for match in self.tokenizer.split.finditer(self.text, at):
            pieces.append(match[0])
            here = match.end()
            while border + longer < here and leaf + 1 < self.width:
                leaf += 1
                border += int(self.sums[self.width + leaf, 0])
            if border > end and border + longer == here:
                met = True
                break
        self.encoded += here - at
        last = leaf if met else self.width - 1
        share = -(-len(pieces) // (last - first + 1))
        for i in range(first, last + 1):
            self.put(i, self.measure(pieces[(i - first) * share : (i - first + 1) * share]))


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file (base64 token and rank on each line), read through Spark."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0])}


def count_through_edits(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of each text before and after its edits.

    docs: doc_id, text, edits (array of start, end, new in characters; each applies to the
    outcome of those before it). Null texts count as empty, null edits as none. Other columns
    are left out; an empty table gives an empty result.

    Returns doc_id, tokens_before, tokens_after, and encoded_again: characters that the
    edits made the tokenizer see again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"]):
                tree = TokenTree(text or "", tokenizer)
                before, seen = tree.tokens, tree.encoded
                for e in edits if edits is not None else ():
                    tree.edit(e["start"], e["end"], e["new"] or "")
                rows.append((doc_id, before, tree.tokens, tree.encoded - seen))
            yield pd.DataFrame(rows, columns=["doc_id", "tokens_before", "tokens_after", "encoded_again"])

    result = "doc_id long, tokens_before long, tokens_after long, encoded_again long"
    return docs.select("doc_id", "text", "edits").mapInPandas(count, result)
