"""Align the tokens of two tokenizers over the same text, and learn which tokens correspond.

Both tokenizers' tokens end at increasing byte offsets.  Offsets where both end
cut a text into groups, and tokens of one group are linked.  Finding the common
offsets is a merge of two sorted lists.  Merge-path partitioning divides it: on
each diagonal of the merge grid a binary search finds how far either list has
got, so the pieces between diagonals hold equally many ends whatever the texts
are, a very long one or thousands of short ones, and each is merged on its own.
A piece emits the common ends it holds and, for each of its tokens, how many of
them lie before it; adding the common ends of earlier pieces joins the parts of
a group that a diagonal has cut.

How often two tokens correspond is counted over all documents.  Documents
travel in slices: a slice sends each of its pairs once, with the number of its
documents that hold it, and gets the totals back.  So a pair that stands in
every document costs one row a slice.

A text that is null or empty, or whose tokens don't give its bytes back, has no
tokens.  Repeated rows count as often as they stand there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Bytes of text in a slice.
SLICE_BYTES = 2 << 20
#: Token ends of one piece of the merge.
PIECE = 1 << 16
_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = f"doc_id long, {', '.join(f'{c} long' for c in _SIZES)}, groups_sha256 string"
_ALIGNED = f"slice long, {_DOCUMENT}, links binary, times binary, pairs array<long>, pair_docs array<int>"
_BEFORE_NEXT = [",", "|", ";", ""]


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` are among the first ``d`` of the merged list, for each diagonal ``d``; equal ends of ``a`` come first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def groups_of(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of either list of increasing ends: how many common ends lie before its own."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    a_cuts = merge_path(a, b, cuts) if len(a) and len(b) else np.minimum(cuts, len(a))
    b_cuts = cuts - a_cuts
    parts_a, parts_b, before = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for a0, a1, b0, b1 in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:], strict=False):
        # an end on the diagonal has its equal in the piece before
        common = np.intersect1d(a[max(0, a0 - 1) : a1], b[b0:b1], assume_unique=True)
        parts_a.append(before + np.searchsorted(common, a[a0:a1]))
        parts_b.append(before + np.searchsorted(common, b[b0:b1]))
        before += len(common)
    return np.concatenate(parts_a), np.concatenate(parts_b)


def _counted(group: np.ndarray, token: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different tokens and how often it holds them."""
    key, times = np.unique(group * size + token, return_counts=True)
    return key // size, key % size, times


def linked_pairs(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray, n_groups: int, a_size: int, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) for all tokens that share a group; a pair has A's id in its upper 32 bits and B's in the lower."""
    ga, a, a_times = _counted(a_group, a, a_size)
    gb, b, b_times = _counted(b_group, b, b_size)
    partners = np.bincount(gb, minlength=n_groups)
    first = np.cumsum(partners) - partners
    taken = partners[ga]
    other = np.repeat(first[ga] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
    return np.repeat(ga, taken), np.repeat(a, taken) << 32 | b[other], np.repeat(a_times, taken) * b_times[other]


class TwoTokenizers:
    """Token ids of whole texts by a byte-level vocabulary (A) and a piece vocabulary (B)."""

    def __init__(self, a_vocabulary: bytes, b_vocabulary: bytes):
        import sentencepiece
        import tiktoken

        a = words.ByteVocabulary(a_vocabulary).ids
        self._a = tiktoken.Encoding("a", pat_str=words.SPLIT, mergeable_ranks=a, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_vocabulary)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._blank = pieces.index("▁")
        self.a_size, self.b_size = max(a.values()) + 1, len(pieces)
        self.a_length = np.zeros(self.a_size, dtype=np.int64)
        self.a_length[list(a.values())] = [len(entry) for entry in a]
        self.b_length = np.array([len(entry) for entry in self._b_bytes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts' tokens in a row, and how many each text has: A's, then B's.  Every text gets a blank in front."""
        coded, n_words = words.cut(pc.binary_join_element_wise(" ", texts, ""))
        known = coded.dictionary.to_pylist()
        a = list(map(self._a.encode_ordinary, known))
        b = [[self._blank] if w == " " else ids for w, ids in zip(known, self._b.encode([w[1:] for w in known], num_threads=1), strict=True)]
        same = np.fromiter((b"".join(map(self._b_bytes.__getitem__, ids)) == w.encode() for ids, w in zip(b, known, strict=True)), dtype=bool, count=len(known))
        code, first = coded.indices.to_numpy(), np.cumsum(n_words) - n_words
        usable = np.logical_and.reduceat(same[code], first) & (pc.binary_length(texts).to_numpy() > 0)
        code, n_words = code[np.repeat(usable, n_words)], np.where(usable, n_words, 0)
        out = []
        for ids in (a, b):
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            flat = np.fromiter((i for of in ids for i in of), dtype=np.int64, count=int(sizes.sum()))
            ends = np.concatenate([[0], np.cumsum(sizes[code])])[np.concatenate([[0], np.cumsum(n_words)])]
            out += [flat[words.spread(code, sizes)], np.diff(ends)]
        return tuple(out)


def _fingerprints(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, sizes: np.ndarray, size: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    table = pa.array([f"{i}{after}" for i in range(size) for after in _BEFORE_NEXT])
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a * 4 + (np.append(a_group[1:], -1) != a_group)
    written[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b * 4 + 2 * (np.append(b_group[1:], -1) != b_group)
    ends = np.cumsum(sizes)
    written[ends[sizes > 0] - 1] += 1
    listed = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), table.take(pa.array(written)))
    return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in pc.binary_join(listed, "").to_pylist()]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<u4").tobytes(), 1)


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_buffer()), dtype="<u4")


def _aligned_slice(doc_ids: pa.Array, texts: pa.Array, tokenizers: TwoTokenizers, name: int) -> pa.RecordBatch:
    """One row per document with its links, and one with the different pairs of the slice."""
    a, n_a, b, n_b = tokenizers.encode(pc.fill_null(texts, ""))
    a_group, b_group = groups_of(np.cumsum(tokenizers.a_length[a]), np.cumsum(tokenizers.b_length[b]))
    n = len(doc_ids)
    last = np.append(-1, a_group)[np.cumsum(n_a)]  # every text ends with a common end
    n_groups = np.diff(last, prepend=-1)
    group, pair, times = linked_pairs(a_group, a, b_group, b, int(n_groups.sum()), tokenizers.a_size, tokenizers.b_size)
    pairs, code = np.unique(pair, return_inverse=True)
    doc = np.repeat(np.arange(n), n_groups)[group]
    held, of = np.unique(doc * max(1, len(pairs)) + code, return_inverse=True)
    held_times = np.bincount(of, weights=times, minlength=len(held)).astype(np.int64)
    doc, code = held // max(1, len(pairs)), held % max(1, len(pairs))
    cuts = np.searchsorted(doc, np.arange(n + 1))
    sizes = [n_a, n_b, n_groups, np.bincount(doc, weights=held_times, minlength=n).astype(np.int64)]
    spans = list(zip(cuts, cuts[1:], strict=False))
    columns = [
        pa.array(np.full(n + 1, name)),
        pa.concat_arrays([doc_ids, pa.nulls(1, pa.int64())]),
        *[pa.array([*c.tolist(), None], pa.int64()) for c in sizes],
        pa.array([*_fingerprints(a, a_group, b, b_group, n_a + n_b, max(tokenizers.a_size, tokenizers.b_size)), None], pa.string()),
        pa.array([*(_packed(np.diff(code[i:j], prepend=0)) for i, j in spans), None], pa.binary()),
        pa.array([*(_packed(held_times[i:j]) for i, j in spans), None], pa.binary()),
        pa.array([None] * n + [pairs], pa.list_(pa.int64())),
        pa.array([None] * n + [np.bincount(code, minlength=len(pairs))], pa.list_(pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")])


def _with_totals(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Sum up, for the documents of one slice, what is known of their pairs over all documents."""
    n, best = np.zeros((2, len(totals)), dtype=np.int64)
    at = totals["at"].to_numpy()
    n[at], best[at] = totals["n"].to_numpy(), totals["best"].cast(pa.int64()).to_numpy()
    sums = []
    for links, times in zip(docs["links"], docs["times"], strict=True):
        pair, held = np.cumsum(_unpacked(links)), _unpacked(times).astype(np.int64)
        sums.append((int(best[pair] @ held), int(n[pair] @ held)))
    out = docs.drop_columns(["slice", "links", "times"])
    for i, name in enumerate(["n_best", "count_sum"]):
        out = out.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
    return out


def align(docs: DataFrame, a_vocabulary: str | None = None, b_vocabulary: str | None = None, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Alignment of every row, and how often tokens correspond over all rows.

    The first table has one row per document: counts of tokens, groups and links,
    how many links go to the partner its A token has most often (``n_best``), the
    sum of its links' counts and a digest of the groups.  The second has one row
    per linked pair of ids: ``a_id``, ``b_id`` and ``n``, the documents that hold it.
    """
    read = []
    for path in (a_vocabulary or words.vocabulary_path("byte_bpe_50k.json"), b_vocabulary or words.vocabulary_path("piece_bpe_32k.model")):
        with open(path, "rb") as f:
            read.append(f.read())
    files = docs.sparkSession.sparkContext.broadcast(read)  # vocabulary files, a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, name = TwoTokenizers(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in words.slices(batch, text=1, size=slice_bytes):
                yield _aligned_slice(part.column(0), part.column(1), tokenizers, name)
                name += 1

    aligned = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _ALIGNED), "aligned-tokens")
    sent = aligned.where("pairs IS NOT NULL").select("slice", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "sent"))
    sent = sent.select("slice", "at", F.col("sent.pairs").alias("pair"), F.col("sent.pair_docs").alias("n"))
    counts = sent.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a_id", F.shiftright("pair", 32))
    highest = counts.groupBy("a_id").agg(F.max("n").alias("highest"))
    totals = counts.join(highest, "a_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = sent.select("slice", "at", "pair").join(totals, "pair").select(F.col("slice").alias("asked_by"), "at", "n", "best")

    documents = aligned.where("pairs IS NULL").select("slice", *[c.split()[0] for c in _DOCUMENT.split(", ")], "links", "times")
    result = documents.groupBy("slice").cogroup(answers.groupBy("asked_by")).applyInArrow(_with_totals, f"{_DOCUMENT}, n_best long, count_sum long")
    return result, counts.select("a_id", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "n")


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``documents``."""
    return align(read_table(spark, tables, "documents"))[0]
