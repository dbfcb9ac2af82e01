"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair encoding has a useful property: a sequence of tokens is the encoding
of its bytes exactly if every two neighbours stay apart when encoded together.
So each prefix ends in one token only, the one that stays apart from the last
token of the prefix before it, and its count is that prefix's count plus one.
The counts are kept with the document.  How many tokens a part has, whether a
text fits a budget and where to cut it then take a look at the array, without
encoding anything again.

A text is cut as its tokenizer cuts it.  A prefix is encoded as a text of its
own: blanks at its end stay together, and a contraction that it cuts is none.
Special strings inside texts are one token each, as the tokenizer library
treats them by default.  A null text counts as an empty one, with an empty array.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.sources.tables import read_table

LIMIT = 512
START = -1
#: Words remembered by a worker, and the characters of the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 64


class Neighbours(dict):
    """Whether two neighbouring tokens stay apart when their bytes are encoded together; worked out when first asked.

    Before the first token stands START.
    """

    def __init__(self, merges: list[tuple[int, int, int]], entries: Iterable[int]):
        self._rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self._made = {t: (r, a, b) for r, (a, b, t) in enumerate(merges)}
        self.update({(START, t): True for t in entries})
        for a, b, t in merges:
            self[START, t] = self[START, a] and self[START, b] and self._undisturbed(a, b)

    def _undisturbed(self, a: int, b: int) -> bool:
        """No merge across the border of two tokens comes before those that build them."""
        one_byte = (-1, 0, 0)
        a_until = b_until = len(self._rank)  # when the part at the border is merged into the next larger one
        while True:
            (a_rank, _, a_right), (b_rank, b_left, _) = self._made.get(a, one_byte), self._made.get(b, one_byte)
            if a_rank == b_rank == -1:
                return True
            if a_rank > b_rank:
                a, a_until = a_right, a_rank
            else:
                b, b_until = b_left, b_rank
            across = self._rank.get((a, b))
            if across is not None and across < a_until and across <= b_until:  # equal merges go from left to right
                return False

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = apart = pair not in self._rank and self._undisturbed(*pair)
        return apart


class PrefixCounter:
    """Token counts for every prefix under one byte-level vocabulary."""

    def __init__(self, data: bytes):
        import ahocorasick
        import regex

        vocabulary = words.ByteVocabulary(data)
        self._pieces = regex.compile(words.SPLIT).findall
        self._blanks = regex.compile(r"\s{2,}").finditer
        self._special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self._apart = Neighbours(vocabulary.merges, vocabulary.ids.values())
        self._tokens = ahocorasick.Automaton()
        for entry, t in vocabulary.ids.items():
            self._tokens.add_word(entry.decode("latin-1"), (t, len(entry)))
        self._tokens.make_automaton()
        self._known: dict[str, bytes] = {}
        self._known_piece = lru_cache(REMEMBERED // 2)(self.piece)

    def piece(self, text: str) -> list[int]:
        """Tokens of each prefix of a text that the tokenizer doesn't cut."""
        encoded, apart = text.encode(), self._apart
        last, count = [START] * (len(encoded) + 1), [0] * (len(encoded) + 1)
        for at, (token, size) in self._tokens.iter(encoded.decode("latin-1")):
            if not count[at + 1] and apart[last[at + 1 - size], token]:
                last[at + 1], count[at + 1] = token, count[at + 1 - size] + 1
        return count[1:] if len(encoded) == len(text) else [count[e] for e in accumulate(len(c.encode()) for c in text)]

    def word(self, text: str) -> bytes:
        """Tokens of each prefix of a word, as 32-bit numbers."""
        counts: list[int] = []
        for piece in self._pieces(text):
            before, own = counts[-1] if counts else 0, (self._known_piece if len(piece) <= REMEMBERED_LENGTH else self.piece)(piece)
            if piece in ("'re", "'ve", "'ll"):
                own = [1, 2, own[-1]]
            counts += [before + n for n in own] if before else own
        for run in self._blanks(text):
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.start() : run.end()] = [before + n for n in self.piece(run.group())]
        packed = array("i", counts).tobytes()
        if len(text) <= REMEMBERED_LENGTH:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[text] = packed
        return packed

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Tokens of each prefix of every text, special strings taken as ordinary text."""
        coded, n_words = words.cut(texts)
        known = [self._known.get(w) or self.word(w) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        flat = np.frombuffer(b"".join(known), dtype=np.int32)
        total = np.where(sizes > 0, np.append(flat, 0)[np.cumsum(sizes) - 1], 0).astype(np.int64)
        code = coded.indices.to_numpy()
        before = np.cumsum(total[code]) - total[code]
        first = np.cumsum(n_words) - n_words
        before -= np.repeat(before[first], n_words)
        values = flat[words.spread(code, sizes)] + np.repeat(before, sizes[code]).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[code])])[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    def special_counts(self, text: str) -> list[int]:
        """Tokens of each prefix of a text that holds special strings."""
        counts, start = [], 0
        for found in self._special.finditer(text):
            before = counts[-1] if counts else 0
            own = self.counts(pa.array([text[start : found.end() - 1]]))[0].as_py()
            plain = found.start() - start
            counts += [before + n for n in own] + [before + (own[plain - 1] if plain else 0) + 1]
            start = found.end()
        before = counts[-1] if counts else 0
        return counts + [before + n for n in self.counts(pa.array([text[start:]]))[0].as_py()]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.fill_null(texts, "")
        special = pc.match_substring_regex(texts, self._special.pattern) if self._special.pattern != r"(?!)" else pa.array([False] * len(texts))
        if not pc.any(special).as_py():
            return self.counts(texts)
        plain = self.counts(pc.if_else(special, "", texts))
        return pa.array([self.special_counts(t.as_py()) if s else p.values.to_numpy() for t, s, p in zip(texts, special.to_pylist(), plain, strict=True)], pa.list_(pa.int32()))


def prefix_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, counts) for every row: ``counts[i]`` is the number of tokens of its first ``i + 1`` characters."""
    with open(vocabulary_path or words.vocabulary_path("byte_bpe_50k.json"), "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(data.value)
        for batch in batches:
            for part in words.slices(batch, text=1):
                size = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), size, counter.encode(part.column(1))], ["doc_id", "n_bytes", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_bytes long, counts array<int>")


def tokens_within(counts: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    at = F.least(F.size(counts), F.lit(n_chars) if isinstance(n_chars, int) else n_chars)
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0)


def longest_within(counts: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix that has ``budget`` tokens at most."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every row of ``documents`` in bytes and tokens, and whether it exceeds the limit."""
    counts = prefix_counts(read_table(spark, tables, "documents"))
    n_tokens = tokens_within(F.col("counts"), F.size("counts")).cast("long")
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > LIMIT)
