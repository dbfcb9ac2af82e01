"""Pack documents into training sequences next to documents that resemble them.

Documents are tokenised and dealt into shards by likeness: a short vector per
document, close to those of documents with the same telling tokens, is halved
over and over across its longest direction.  So neighbours meet in a shard
wherever they stand in the corpus, and large groups of copies run over several
shards.  Every shard has an inverted index from token to documents with BM25
weights.  A seed document opens a
window; the shard's index returns the unused documents that match all its
tokens best, and they fill the window one after another.  The document
that crosses the end of a window is cut there and goes on in the next, where it
is the new seed.  So windows are full; the rest of a shard goes into windows of
halving size without padding.

How telling a token is comes from its document frequency over all documents.
Every document ends with token 0.  A null text has that token only.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import read_table

WINDOW = 1024
END_ID = 0
#: Tokens per shard, and per task, about.
SHARD_TOKENS = 1_500_000
TASK_TOKENS = 6_000_000
#: Documents, about, whose vectors decide which task gets which documents.
SAMPLE_DOCS = 20_000
#: Length of a document's vector, and how far chance moves its entries, so that copies can be told apart.
DIRECTIONS = 32
JITTER = 1e-3
#: Distinct words whose tokens a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Tokens in at least one of so many documents of a shard have a weight for every document instead of a list.
FREQUENT = 16
K1, B = 1.2, 0.75
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with neighbouring blanks, or a NUL, are tokenised whole.
_WHOLE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}|\s$|\x00"
PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def default_ranks() -> str:
    """Rank file of a byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Byte-level tokens of many texts at once.

    No token crosses a single blank, so texts are cut there and every distinct
    piece is tokenised once.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})
        self._known: dict[str, list[int]] = {}

    def _tokens(self, piece: str) -> list[int]:
        ids = self._known.get(piece)
        if ids is None:
            ids = self._encoding.encode_ordinary(piece[1:] if piece[:1] == "\x00" else f" {piece}")
            if len(piece) <= REMEMBERED_CHARS and len(self._known) < REMEMBERED:
                self._known[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of every text, with END_ID at its end."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        # A NUL marks the first piece, which has no blank before it.
        pieces = pc.split_pattern(pc.binary_join_element_wise("\x00", pc.if_else(whole, "", texts), ""), " ")
        coded = pieces.flatten().dictionary_encode()
        known = [self._tokens(p) for p in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known))
        flat = np.fromiter((i for ids in known for i in ids), dtype=np.uint32, count=int(sizes.sum()))
        code = coded.indices.to_numpy()
        taken = sizes[code]
        ends = np.cumsum(taken)
        source = np.repeat((np.cumsum(sizes) - sizes)[code] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)
        last = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(pieces).to_numpy())] if len(texts) else []
        out = np.split(flat[source], last[:-1]) if len(texts) else []
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            out[i] = np.array(self._encoding.encode_ordinary(texts[i].as_py()), dtype=np.uint32)
        return [np.append(ids, np.uint32(END_ID)) for ids in out]


def tokenize(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) with the ids as little-endian 32-bit numbers, less the two upper bytes if none needs them."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, about a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                ids = tokenizer.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([_narrow(x) for x in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes per id behind a 2, or four behind a 4."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x04" + ids.astype("<u4").tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<u{packed[0]}", offset=1).astype("<u4")


def document_frequency(tokens: DataFrame) -> dict[int, int]:
    """In how many documents each token id stands; one number per entry of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                ids = np.unique(_wide(packed.as_py()))
                if ids[-1] >= len(total):
                    total = np.pad(total, (0, int(ids[-1]) * 2 + 2 - len(total)))
                total[ids] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(counts["id"].tolist(), counts["n"].tolist(), strict=True))


def likeness(docs: list[np.ndarray], rarity: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """A vector of DIRECTIONS entries per document: the sum of its tokens' own random directions, telling tokens first."""
    own = np.random.default_rng(0).standard_normal((len(rarity), DIRECTIONS), dtype=np.float32) * np.square(rarity, dtype=np.float32)[:, None]
    vectors = np.zeros((len(docs), DIRECTIONS), dtype=np.float32)
    for vector, ids in zip(vectors, docs, strict=True):
        terms, n = np.unique(ids, return_counts=True)
        vector[:] = (n / (n + K1)).astype(np.float32) @ own[terms]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    return vectors + JITTER * chance.standard_normal(vectors.shape, dtype=np.float32)


class Halving:
    """Divides vectors into ``parts`` of like size by halving them across their longest direction again and again.

    It is fitted on some vectors with their sizes and then deals any others.
    Parts that the fitted vectors are too few to tell apart are dealt by chance.
    """

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, parts: int):
        self.parts, self.halves = parts, None
        if parts == 1 or len(vectors) < 2:
            return
        _, axes = np.linalg.eigh(np.cov(vectors, rowvar=False))
        self.axis, first = axes[:, -1].astype(np.float32), parts // 2
        along = vectors @ self.axis
        order = np.argsort(along, kind="stable")
        reached = np.cumsum(sizes[order])
        cut = np.clip(np.searchsorted(reached, reached[-1] * first / parts, side="right"), 1, len(order) - 1)
        self.border = along[order[cut - 1 : cut + 1]].mean()
        low = along < self.border
        self.halves = Halving(vectors[low], sizes[low], first), Halving(vectors[~low], sizes[~low], parts - first)

    def deal(self, vectors: np.ndarray, chance: np.random.Generator) -> np.ndarray:
        """The part of each vector, from 0."""
        if self.halves is None:
            return chance.integers(self.parts, size=len(vectors))
        low = vectors @ self.axis < self.border
        out = np.zeros(len(vectors), dtype=np.int64)
        out[low] = self.halves[0].deal(vectors[low], chance)
        out[~low] = self.halves[0].parts + self.halves[1].deal(vectors[~low], chance)
        return out


def deal_by_likeness(tokens: DataFrame, total: int, rarity: np.ndarray) -> DataFrame:
    """``tokens`` with like documents in the same partition, about TASK_TOKENS in each.

    The borders come from a sample of about SAMPLE_DOCS documents.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            docs = [_wide(x.as_py()) for x in batch.column(0)]
            rows = likeness(docs, rarity, chance)
            yield pa.RecordBatch.from_arrays([pa.array([len(d) for d in docs], pa.int64()), pa.array([v.tobytes() for v in rows], pa.binary())], ["size", "vector"])

    share = min(1.0, SAMPLE_DOCS / max(total, 1))
    sample = tokens.select("ids").sample(share, seed=0).mapInArrow(vectors, "size long, vector binary").toPandas()
    sizes = sample["size"].to_numpy(dtype=float)
    parts = max(1, round(sizes.sum() / share / TASK_TOKENS))
    borders = Halving(np.frombuffer(b"".join(sample["vector"]), dtype=np.float32).reshape(-1, DIRECTIONS), sizes, parts)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            part = borders.deal(likeness([_wide(x.as_py()) for x in batch.column(1)], rarity, chance), chance)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["doc_id", "ids", "part"])

    placed = tokens.select("doc_id", "ids").mapInArrow(dealt, "doc_id long, ids binary, part int")
    return placed.repartitionById(parts, "part").sortWithinPartitions("doc_id", "ids").select("doc_id", "ids")


class ShardIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray):
        counted = [np.unique(ids, return_counts=True) for ids in docs]
        sizes = np.array([len(ids) for ids in docs], dtype=float)
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.terms = [t for t, _ in counted]
        self.weights = [rarity[t] * n * (K1 + 1) / (n + norm[i]) for i, (t, n) in enumerate(counted)]
        term = np.concatenate(self.terms)
        order = np.argsort(term, kind="stable")
        self.doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])[order]
        self.weight = np.concatenate(self.weights)[order]
        self.edge = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.unused = np.ones(len(docs), dtype=bool)
        frequent = np.flatnonzero(np.diff(self.edge) * FREQUENT >= len(docs))
        self.row = np.full(len(rarity), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(docs)), dtype=np.float32)
        for row, t in zip(self.rows, frequent, strict=True):
            row[self.doc[self.edge[t] : self.edge[t + 1]]] = self.weight[self.edge[t] : self.edge[t + 1]]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document of the shard for all tokens of the seed."""
        terms = self.terms[seed]
        row = self.row[terms]
        rare = terms[row < 0]
        sizes = self.edge[rare + 1] - self.edge[rare]
        at = np.repeat(self.edge[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.rows[row[row >= 0]].sum(axis=0) + np.bincount(self.doc[at], weights=self.weight[at], minlength=len(self.unused))


def pack_order(docs: list[np.ndarray], rarity: np.ndarray, window: int = WINDOW) -> list[int]:
    """Order in which a shard's documents fill its windows."""
    index, order, filled, next_seed = ShardIndex(docs, rarity), [], 0, 0
    scores = None
    while len(order) < len(docs):
        if scores is None:
            while not index.unused[next_seed]:
                next_seed += 1
            best = next_seed
        else:
            best = int(np.argmax(np.where(index.unused, scores, -1.0)))
        order.append(best)
        index.unused[best] = False
        before, filled = filled // window, filled + len(docs[best])
        if filled % window == 0:
            scores = None  # the window is full to the last token: the next one has no seed yet
        elif scores is None or filled // window > before:
            scores = index.scores(best)
    return order


def window_ends(total: int, window: int = WINDOW) -> np.ndarray:
    """Ends of full windows, then of windows that halve until nothing is left."""
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length() - 1, -1, -1) if total % window >> b & 1]
    return np.cumsum(sizes)


def pack(docs: DataFrame, ranks_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of documents in their places; see PIECES.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.
    ``window`` is a power of two.  What a task packs depends on the tokenised
    table alone, so a task that runs again makes the same sequences.
    """
    tokens = materialize(tokenize(docs, ranks_path or default_ranks()), "token-ids")
    frequency, total = document_frequency(tokens), tokens.count()
    rarity = np.zeros(max(frequency, default=0) + 1)
    for token, n in frequency.items():
        rarity[token] = np.log(1 + (total - n + 0.5) / (n + 0.5))

    def packed(shard: list[tuple[int, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
        order = pack_order([ids for _, ids in shard], rarity, window)
        sizes = np.array([len(shard[i][1]) for i in order])
        doc_ends = np.cumsum(sizes)
        ends = window_ends(int(doc_ends[-1]), window)
        cuts = np.union1d(doc_ends, ends)
        starts = np.concatenate([[0], cuts[:-1]])
        doc, sequence = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(ends, starts, side="right")
        inside = starts - (doc_ends - sizes)[doc]
        ids = [shard[order[d]][1][s : s + n].tobytes() for d, s, n in zip(doc, inside, cuts - starts, strict=True)]
        columns = (first + sequence, starts - np.concatenate([[0], ends])[sequence], np.array([shard[i][0] for i in order])[doc], inside, cuts - starts, sizes[doc])
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], [c.split()[0] for c in PIECES.split(", ")]), first + len(ends)

    def shards(docs: list[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
        chance, sizes = np.random.default_rng(0), np.array([len(ids) for _, ids in docs], dtype=float)
        vectors = likeness([ids for _, ids in docs], rarity, chance)
        shard = Halving(vectors, sizes, max(1, round(sizes.sum() / SHARD_TOKENS))).deal(vectors, chance)
        for own in np.unique(shard):
            yield [docs[i] for i in np.flatnonzero(shard == own)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, docs, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, ids in zip(*batch.columns, strict=True):
                docs.append((doc_id.as_py(), _wide(ids.as_py())))
                size += len(docs[-1][1])
                if size >= 2 * TASK_TOKENS:
                    for shard in shards(docs):
                        out, first = packed(shard, first)
                        yield out
                    docs, size = [], 0
        if docs:
            for shard in shards(docs):
                out, first = packed(shard, first)
                yield out

    return deal_by_likeness(tokens, total, rarity).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every row of ``documents`` lies, with a checksum of its token ids."""
    pieces = pack(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
