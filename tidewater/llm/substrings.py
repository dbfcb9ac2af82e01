"""Remove passages that repeat word for word in an earlier document.

A passage counts as repeated when ``window`` consecutive words of a document
also stand in a document with a smaller id.  The search works in three steps:

1. Anchors.  Reference blocks of half a window, one after another without
   overlap, are indexed by hash.  Every rolling block of every document probes
   that index.  Any window holds one whole reference block, so a repeated
   window has a hit.
2. Extension.  Around every hit, whole windows are compared by hash, and each
   window belongs to the smallest document it starts in.  Overlapping windows
   join into the maximal repeat.
3. The words covered by repeats are dropped.

Probes travel packed: a few bytes each, dealt by hash.  What is repeated within
the rows a task sees is settled there and sent on once, so a passage that very
many documents share does not pile up in one task.

A null text has no words.  ``doc_id`` is an integer that names one text: rows that
repeat a document do not count as earlier copies of it, and rows without an id are
left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

WINDOW = 50
#: Words whose blocks are compared within a task before they are sent on.
SLICE_WORDS = 1_000_000
#: Blocks per bucket, about; a bucket is one task's share of the index.
BUCKET_WORDS = 4_000_000
#: Results that a task settles by itself are dealt over so many buckets of their own.
SETTLED_BUCKETS = 256
_FACTOR = 0x9E3779B97F4A7C15
_PACKED = "bucket long, docs binary, starts binary, gaps binary, keys binary"
_MARKS = "doc_id long, places binary"


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII blanks."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def rolling_hash(words: list[bytes], width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` words, by its first word's position."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    if seed:
        each = (each ^ np.uint64(seed)) * np.uint64(_FACTOR)
        each ^= each >> np.uint64(29)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    power = np.full(len(words), _FACTOR, dtype=np.uint64)
    power[0] = 1
    np.cumsum(each * np.cumprod(power), out=total[1:])
    back = np.full(len(words) - width + 1, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64)
    back[0] = 1
    found = (total[width:] - total[:-width]) * np.cumprod(back)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(doc_id, words, further columns...) of whole documents, about SLICE_WORDS words together."""
    rows, size = [], 0
    for batch in batches:
        for doc_id, text, *more in zip(*batch.columns, strict=True):
            rows.append((doc_id.as_py(), split_words(text.as_py()), *(x.as_py() for x in more)))
            size += len(rows[-1][1])
            if size >= SLICE_WORDS:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _by_document(docs: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Places (in order of ``doc``, an index into ``docs``) as one packed array per document."""
    at, first = np.unique(doc, return_index=True)
    return docs[at], [p.astype("<u4").tobytes() for p in np.split(place, first[1:])] if len(at) else []


def _pack(bucket: np.ndarray, docs: np.ndarray, starts: np.ndarray, at: np.ndarray, keys: np.ndarray) -> Iterator[tuple]:
    """One row per bucket.  ``at`` is a word's position in the slice, ``starts`` that of each document."""
    order = np.argsort(bucket, kind="stable")
    bucket, at, keys = bucket[order], at[order], keys[order]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        gaps = np.diff(at[lo:hi], prepend=0)
        wide = gaps.max() >= 1 << 16
        own = np.unique(np.searchsorted(starts, at[lo:hi], side="right") - 1)
        yield int(bucket[lo]), docs[own].tobytes(), starts[own].astype("<u4").tobytes(), gaps.astype("<u4" if wide else "<u2").tobytes(), keys[lo:hi].tobytes()


def _unpack(packed: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, place in the document, key) of every packed entry."""
    docs, places, keys = [], [], []
    for d, s, g, k in zip(packed["docs"], packed["starts"], packed["gaps"], packed["keys"], strict=True):
        key = np.frombuffer(k, dtype=kind)
        at = np.cumsum(np.frombuffer(g, dtype="<u4" if len(g) == 4 * len(key) else "<u2"), dtype=np.int64)
        start = np.frombuffer(s, dtype="<u4").astype(np.int64)
        own = np.searchsorted(start, at, side="right") - 1
        docs.append(np.frombuffer(d, dtype=np.int64)[own])
        places.append((at - start[own]).astype(np.uint32))
        keys.append(key)
    return np.concatenate(docs), np.concatenate(places), np.concatenate(keys)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    types = (pa.int64(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "docs", "starts", "gaps", "keys"])


def _settled(docs: np.ndarray, doc: np.ndarray, place: np.ndarray) -> list[tuple]:
    """Places that need no other task, dealt evenly; negative buckets pass through."""
    return [(-1 - int(i) % SETTLED_BUCKETS, np.int64(i).tobytes(), b"", b"", p) for i, p in zip(*_by_document(docs, doc, place), strict=True)]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of ``keys``, where each run of equal keys starts, and the run of every sorted key."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], np.diff(keys[order]) != 0]) if len(keys) else np.zeros(0, dtype=bool)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _probe(block: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Step 1, map side: rolling blocks, marked where a reference block starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sliced(batches):
            docs = np.array([r[0] for r in rows], dtype=np.int64)
            hashes = [rolling_hash(r[1], block) for r in rows]
            counts = np.array([len(h) for h in hashes])
            starts = np.concatenate([[0], np.cumsum([len(r[1]) for r in rows])[:-1]])
            doc = np.repeat(np.arange(len(rows)), counts)
            place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = np.concatenate(hashes)
            order, first, run_of = _runs(keys)
            anchors = np.logical_or.reduceat(place[order] % block == 0, first) if len(first) else np.zeros(0, dtype=bool)
            again = np.zeros(len(keys), dtype=bool)
            again[order] = (np.diff(first, append=len(keys)) > 1)[run_of]
            sent = np.sort(order[first])
            anchor = np.zeros(len(keys), dtype=bool)
            anchor[order[first]] = anchors
            key = (keys[sent] & np.uint64(0xFFFFFFFE)).astype("<u4") | anchor[sent]
            bucket = ((keys[sent] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            yield _batch([*_pack(bucket, docs, starts, starts[doc[sent]] + place[sent], key), *_settled(docs, doc[again], place[again])])

    return run


def _passed_on(packed: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": [int(np.frombuffer(d, dtype=np.int64)[0]) for d in packed["docs"]], "places": packed["keys"]})


def _marks(doc_id: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    docs, doc = np.unique(doc_id, return_inverse=True)
    order = np.argsort(doc, kind="stable")
    ids, places = _by_document(docs, doc[order], place[order])
    return pd.DataFrame({"doc_id": ids, "places": places})


def _match(packed: pd.DataFrame) -> pd.DataFrame:
    """Step 1, reduce side: blocks that stand in several places, one of them a reference block."""
    if packed["bucket"].iloc[0] < 0:
        return _passed_on(packed)
    doc_id, place, key = _unpack(packed, "<u4")
    order, first, run_of = _runs(key >> np.uint32(1))
    hit = np.logical_or.reduceat((key & 1 == 1)[order], first) & (np.diff(first, append=len(key)) > 1)
    found = order[hit[run_of]]
    return _marks(doc_id[found], place[found])


def _extend(window: int, block: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Step 2, map side: the whole windows around the hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sliced(batches):
            rows = [r for r in sorted(rows, key=lambda r: r[0]) if len(r[1]) >= window]
            docs = np.array([r[0] for r in rows], dtype=np.int64)
            starts = np.concatenate([[0], np.cumsum([len(r[1]) for r in rows])[:-1]]).astype(np.int64)
            doc, place, keys, deal = [], [], [], []
            for i, (_, words, hits) in enumerate(rows):
                near = np.zeros(len(words) + 1, dtype=np.int64)  # a hit at p is inside the windows that start in p - (window - block) .. p
                for packed in hits:
                    at = np.frombuffer(packed, dtype="<u4").astype(np.int64)
                    np.add.at(near, np.maximum(at - (window - block), 0), 1)
                    np.add.at(near, at + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[: len(words) - window + 1])
                doc.append(np.full(len(at), i))
                place.append(at)
                keys.append(rolling_hash(words, window)[at])
                deal.append(rolling_hash(words, window, seed=1)[at])
            if not rows:
                continue
            doc, place, keys, deal = map(np.concatenate, (doc, place, keys, deal))
            order, first, run_of = _runs(keys)
            owner = docs[doc]  # in ascending order, which the sort of equal keys keeps
            later = np.zeros(len(keys), dtype=bool)
            later[order] = owner[order] > owner[order[first]][run_of]
            sent = np.flatnonzero(~later)
            bucket = (deal[sent] % np.uint64(buckets)).astype(np.int64)
            yield _batch([*_pack(bucket, docs, starts, starts[doc[sent]] + place[sent], keys[sent]), *_settled(docs, doc[later], place[later])])

    return run


def _own(packed: pd.DataFrame) -> pd.DataFrame:
    """Step 2, reduce side: windows that start in a smaller document too."""
    if packed["bucket"].iloc[0] < 0:
        return _passed_on(packed)
    doc_id, place, key = _unpack(packed, "<u8")
    order, first, run_of = _runs(key)
    later = doc_id[order] > np.minimum.reduceat(doc_id[order], first)[run_of]
    return _marks(doc_id[order[later]], place[order[later]])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per document; ``kept`` has the words that stay, joined by one blank."""
    block = window // 2
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(chars // 6 // BUCKET_WORDS) + 1
    # Windows around hits are a fraction of all blocks, as a task sends on what it sees repeated only once.
    # Fewer buckets keep them as full, and a document's results come back in fewer rows.
    window_buckets = buckets // 4 + 1

    def gathered(marks: DataFrame) -> DataFrame:
        return marks.groupBy("doc_id").agg(F.collect_list("places").alias("places"))  # at most a place per word of the document

    hits = texts.mapInArrow(_probe(block, buckets), _PACKED).groupBy("bucket").applyInPandas(_match, _MARKS)
    around = texts.join(gathered(hits), "doc_id").mapInArrow(_extend(window, block, window_buckets), _PACKED)
    repeats = around.groupBy("bucket").applyInPandas(_own, _MARKS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, places in zip(*batch.columns, strict=True):
                words = split_words(text.as_py())
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                for packed in places.as_py() or ():
                    at = np.frombuffer(packed, dtype="<u4")
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                stays = np.cumsum(edge)[:-1] == 0
                out.append((doc_id.as_py(), len(words), len(words) - int(stays.sum()), b" ".join(compress(words, stays)).decode("utf-8", "surrogatepass")))
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(gathered(repeats), "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every row of ``documents`` repeat an earlier one, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
