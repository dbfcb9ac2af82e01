"""Exact top-k inner-product search with a bit-sliced index.

Vector components become integers, ``floor(scale * x)``.  A block of vectors is
stored as bitmaps: slice ``b`` of a component holds bit ``b`` of its quantised
value for every row.  A query adds the slices of all components, weighted by
its own quantised components, with bitmap adders.  The sum is itself
bit-sliced, so the k-th largest value is read from the most significant slice
downward.  Quantisation leaves a known error bound; every row within it of the
k-th value is a boundary row, and its score is computed exactly.  The result
is therefore exact.

Vectors that are null or hold a null or non-finite component take no part.
Only vectors of equal length are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

SCALE = 1024
K = 10
#: Bits kept of every vector component and of every query component.
SLICE_BITS = 6
WEIGHT_BITS = 5
#: Rows and queries that meet in one task.
ROW_BLOCK = 8192
QUERY_BLOCK = 1024

_SCHEMA = "query_id long, vec_id long, score long"


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack booleans into 64-bit words."""
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def from_bitmap(bitmap: np.ndarray, n: int) -> np.ndarray:
    """Positions of the set bits among the first ``n``."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), count=n, bitorder="little"))


class SlicedBlock:
    """Bit-sliced index over one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
        self.low, self.shift = low, max(0, (high - low).bit_length() - SLICE_BITS)
        level = (self.vectors - low) >> self.shift
        middle = low + (level << self.shift) + ((1 << self.shift) - 1) / 2
        self.level_error = float(np.sqrt(((self.vectors - middle) ** 2).sum(axis=1).max(initial=0)))
        self.longest = float(np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1).max(initial=0)))
        self.rows = to_bitmap(np.ones(len(ids), dtype=bool))
        self.slices = [[to_bitmap(level[:, d] >> b & 1 == 1) for b in range(SLICE_BITS)] for d in range(vectors.shape[1])]
        self.flipped = [[~s for s in of] for of in self.slices]  # for negative weights: the complement counts

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of sum |w| * level, with complemented levels where w is negative."""
        top = int(np.abs(weights).sum()) * ((1 << SLICE_BITS) - 1)
        total = [np.zeros_like(self.rows) for _ in range(max(1, top.bit_length()))]
        for d in np.flatnonzero(weights):
            w, value = abs(int(weights[d])), self.slices[d] if weights[d] > 0 else self.flipped[d]
            while w:
                at = (w & -w).bit_length() - 1
                w &= w - 1
                carry = None
                for i in range(at, len(total)):
                    a, b = total[i], value[i - at] if i - at < SLICE_BITS else None
                    if b is None and carry is None:
                        break
                    if b is None:
                        total[i], carry = a ^ carry, a & carry
                    elif carry is None:
                        total[i], carry = a ^ b, a & b
                    else:
                        x = a ^ b
                        total[i], carry = x ^ carry, (a & b) | (x & carry)
        return total

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the block's k best rows but the query's own; ties go to the smaller id."""
        rows = self.rows.copy()
        rows[len(rows) - 1] &= np.uint64((1 << ((len(self.ids) - 1) % 64 + 1)) - 1)
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            rows[own // 64] &= ~np.uint64(1 << int(own % 64))
        shift = max(0, int(np.abs(query).max(initial=0)).bit_length() - WEIGHT_BITS)
        weights = (query + (1 << shift >> 1)) >> shift
        rest = query - (weights << shift)
        error = np.linalg.norm((weights << shift).astype(float)) * self.level_error + np.linalg.norm(rest.astype(float)) * self.longest
        slack = math.ceil(2 * error * (1 + 1e-9) / (1 << (shift + self.shift))) + 1
        total = self.weighted_sum(weights)
        equal, above, kth = rows, 0, 0
        for i in range(len(total) - 1, -1, -1):
            ones = equal & total[i]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                equal, kth = ones, kth | 1 << i
            else:
                above, equal = above + n, equal & ~total[i]
        at_least = kth - slack
        if at_least > 0:  # rows whose sum is at_least or more, again from the top slice
            larger, equal = np.zeros_like(rows), rows
            for i in range(len(total) - 1, -1, -1):
                if at_least >> i & 1:
                    equal = equal & total[i]
                else:
                    larger, equal = larger | (equal & total[i]), equal & ~total[i]
            rows = larger | equal
        near = from_bitmap(rows, len(self.ids))
        scores = self.vectors[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))


def top_k(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of every query row.

    ``vectors`` has a unique ``vec_id`` and an array ``embedding``; ``is_query``
    is a condition on it that states the queries.  Rows and queries are dealt
    into blocks, and every pair of blocks is one task's work.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(_usable(F.col("embedding"))).select("vec_id", whole.alias("v"), F.size("embedding").alias("dim"), is_query.alias("is_query"))
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = max(1, -(-n // ROW_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = usable.select("vec_id", "v", "dim", dealt(row_blocks).alias("rb"), every(query_blocks).alias("qb"))
    queries = usable.where("is_query").select("vec_id", "v", "dim", every(row_blocks).alias("rb"), dealt(query_blocks).alias("qb"))

    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        index = SlicedBlock(block["vec_id"].to_numpy(), np.stack(block["v"].to_list()).astype(np.int64))
        found = [(q, *index.search(q, np.asarray(v, dtype=np.int64), k)) for q, v in zip(asked["vec_id"], asked["v"], strict=True)]
        return pd.DataFrame(
            {
                "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                "vec_id": np.concatenate([ids for _, ids, _ in found]),
                "score": np.concatenate([scores for _, _, scores in found]),
            }
        )

    keys = ["rb", "qb", "dim"]
    best = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, _SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for every hundredth vector."""
    return top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
