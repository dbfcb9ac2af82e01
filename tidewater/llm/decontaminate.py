"""Find benchmark items inside training documents.

An item counts as contained in a document when at least 0.8 of its distinct
five-word shingles stand there, however long the document is.  A MinHash of a
whole document says nothing about a short passage in it, so the sketch is taken
of the items: their smallest shingle hashes.  Items are partitioned by size, and
each partition keeps so many hashes that a document with the required share of
an item must hold at least one of them.  Documents look up these hashes only; the
few that hit are then read again, and for every candidate pair the item's shingles
are counted exactly.

Words are runs of letters, digits and non-ASCII characters, lower-cased, so
punctuation and line breaks do not hide a copy.  A text of fewer than five words
forms one shingle of all its words and matches only documents that consist of
it.  Null and wordless texts match nothing.  Items with the same shingles are
searched once, and each gets its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.licenses import words_of
from tidewater.session import materialize
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: More item shingles than this are joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 500_000


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hash of every run of ``size`` words; fewer words form a single run."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.lit("short"), F.array_join(words, " ")))).otherwise(F.array().cast("array<bigint>"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shingles, containment) for every item contained in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    item_words = items.select("item_id", words_of(F.col("text")).alias("words"))
    sets = item_words.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("words")))).alias("shingles")).where(F.size("shingles") > 0)
    groups = materialize(sets.select("item_id", F.min("item_id").over(Window.partitionBy("shingles")).alias("first_id"), "shingles").distinct(), "benchmark-items")
    sets = groups.where("item_id = first_id").select("item_id", "shingles")
    # Items of up to 2^k shingles form a partition.  At most a share of 1 - min_containment of them
    # may be missing, so one more than that share of the partition's upper bound cannot all be missing.
    n = F.size("shingles")
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double"))))
    sketch = F.least(n, F.floor(upper * (1 - min_containment) + 1e-9) + 1).cast("int")
    sets = sets.select("item_id", n.alias("n_shingles"), "shingles", F.slice("shingles", 1, sketch).alias("sketch"))
    postings = materialize(sets.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"), "sketch").select("item_id", "n_shingles", "shingle", F.array_contains("sketch", F.col("shingle")).alias("in_sketch")), "item-shingles")
    size = postings.count()

    def shingles_of(rows: DataFrame) -> DataFrame:
        words = rows.select("doc_id", words_of(F.col("text")).alias("words"))
        return words.select("doc_id", F.explode(shingle_hashes(F.col("words"))).alias("shingle"))

    hits = shingles_of(docs).join(_small(postings.where("in_sketch").select("item_id", "shingle"), size), "shingle")
    candidates = materialize(hits.select("doc_id", "item_id").distinct(), "benchmark-candidates")
    n_candidates = candidates.count()
    hit_docs = docs.select("doc_id", "text").join(_small(candidates.select("doc_id").distinct(), n_candidates), "doc_id", "left_semi")
    held = shingles_of(hit_docs).join(_small(postings.select("item_id", "n_shingles", "shingle"), size), "shingle").distinct()
    counted = held.join(_small(candidates, n_candidates), ["doc_id", "item_id"], "left_semi").groupBy("doc_id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("found"))
    share = F.col("found") / F.col("n_shingles")
    found = counted.where(share >= min_containment).select("doc_id", F.col("item_id").alias("first_id"), F.col("n_shingles").cast("long"), share.alias("containment"))
    return found.join(_small(groups.select("item_id", "first_id"), size), "first_id").select("doc_id", "item_id", "n_shingles", "containment")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item, columns unchanged."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
