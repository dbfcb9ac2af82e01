"""Near-duplicate documents by SimHash and a binary trie self-join.

Every document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints form a binary trie.  The self-join walks pairs of trie nodes from
the root, adds up the bits in which the two paths differ, and drops a pair as
soon as that exceeds the allowed distance.  The top of the trie is cut into
subtrees of bounded size, and every surviving pair of subtrees is one unit of
work for one task, so the join spreads over the cluster and never looks at all
pairs of a group.

Documents without a word (null, empty or blank text) get fingerprint zero and
link like any other.  Copies share a fingerprint and enter the join once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import materialize
from tidewater.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Depth of the trie's top, whose node sizes are counted to cut it into subtrees.
TOP_BITS = 16
#: A subtree with more fingerprints than this is cut further, down to TOP_BITS.  A
#: fingerprint is sent to every unit its subtree takes part in, so few large subtrees
#: mean few copies.
SUBTREE_SIZE = 150_000
#: Node pairs walked at once inside a task.
WALK_BLOCK = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set when over half the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII blanks are touched
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=np.uint64)
    votes = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        votes += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def cut_trie(counts: dict[int, int], subtree_size: int, top_bits: int = TOP_BITS) -> list[tuple[int, int]]:
    """Subtrees as (prefix, depth): nodes are split until small enough or ``top_bits`` deep.

    ``counts`` has the number of fingerprints by ``top_bits``-bit prefix.
    """
    levels = [counts]
    for _ in range(top_bits):
        up: dict[int, int] = {}
        for prefix, n in levels[-1].items():
            up[prefix >> 1] = up.get(prefix >> 1, 0) + n
        levels.append(up)
    levels.reverse()  # levels[d] has the counts at depth d
    leaves, todo = [], [(0, 0)] if counts else []
    while todo:
        prefix, depth = todo.pop()
        if depth == top_bits or levels[depth][prefix] <= subtree_size:
            leaves.append((prefix, depth))
        else:
            todo += [(c, depth + 1) for c in (2 * prefix, 2 * prefix + 1) if c in levels[depth + 1]]
    return sorted(leaves, key=lambda x: x[0] << (top_bits - x[1]))


def subtree_pairs(leaves: list[tuple[int, int]], max_bits: int, top_bits: int = TOP_BITS) -> list[tuple[int, int]]:
    """Pairs (i <= j) of subtrees whose common path differs in at most ``max_bits`` bits, by walking the top of the trie."""
    first = np.array([p << (top_bits - d) for p, d in leaves], dtype=np.int64)
    pairs, todo = [], [(0, len(leaves), 0, len(leaves), 0, 0)] if leaves else []
    while todo:
        a0, a1, b0, b1, depth, bits = todo.pop()
        if a1 - a0 == 1 and b1 - b0 == 1:
            common = min(leaves[a0][1], leaves[b0][1])
            left, right = leaves[a0][0] >> (leaves[a0][1] - common), leaves[b0][0] >> (leaves[b0][1] - common)
            if (left ^ right).bit_count() <= max_bits:
                pairs.append((a0, b0))
            continue

        def halves(lo: int, hi: int) -> list[tuple[int, int, int]]:
            if hi - lo == 1:  # a subtree that ends here goes on as it is, without a bit of its own
                p, d = leaves[lo]
                return [(lo, hi, p >> (d - depth - 1) & 1 if d > depth else -1)]
            bit = first[lo:hi] >> (top_bits - depth - 1) & 1
            mid = lo + int(np.searchsorted(bit, 1))
            return [x for x in ((lo, mid, 0), (mid, hi, 1)) if x[0] < x[1]]

        same = (a0, a1) == (b0, b1)
        for x in halves(a0, a1):
            for y in halves(b0, b1):
                if same and x[0] > y[0]:
                    continue
                more = bits + (x[2] != y[2] and min(x[2], y[2]) >= 0)
                if more <= max_bits:
                    todo.append((x[0], x[1], y[0], y[1], depth + 1, more))
    return pairs


def close_pairs(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs whose fingerprints differ in at most ``max_bits`` bits.

    Both arrays are sorted and distinct; without ``right``, ``left`` is joined
    with itself and each pair comes once.  A node is a range of the sorted
    array; blocks of node pairs are walked depth first, so memory stays bounded.
    """
    own = right is None
    right = left if own else right
    if not len(left) or not len(right):
        return

    def ones(x: np.ndarray, depth: int) -> np.ndarray:
        bit = (x >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.int64)
        return np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)

    cached = [(ones(left, d), ones(right, d)) if not own else (ones(left, d),) * 2 for d in range(BITS)]
    todo = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], dtype=np.int64))]
    while todo:
        depth, nodes = todo.pop()
        if nodes.shape[1] > WALK_BLOCK:
            todo += [(depth, part) for part in np.array_split(nodes, nodes.shape[1] // WALK_BLOCK + 1, axis=1)]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        if single.any():
            i, j = nodes[0, single], nodes[2, single]
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            near &= (i != j) if own else True
            if near.any():
                yield i[near], j[near]
            nodes = nodes[:, ~single]
        if depth == BITS or not nodes.shape[1]:
            continue
        a0, a1, b0, b1, bits = nodes
        mid_a = a1 - (cached[depth][0][a1] - cached[depth][0][a0])
        mid_b = b1 - (cached[depth][1][b1] - cached[depth][1][b0])
        twin = (a0 == b0) & (a1 == b1) if own else np.zeros(len(a0), dtype=bool)
        children = [
            np.stack([a0, mid_a, b0, mid_b, bits]),
            np.stack([mid_a, a1, mid_b, b1, bits]),
            np.stack([a0, mid_a, mid_b, b1, bits + 1]),
            np.stack([mid_a, a1, b0, mid_b, bits + 1])[:, ~twin],
        ]
        grown = np.concatenate(children, axis=1)
        grown = grown[:, (grown[0] < grown[1]) & (grown[2] < grown[3]) & (grown[4] <= max_bits)]
        todo.append((depth + 1, grown))


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For nodes 0..n-1 the smallest node reachable over ``pairs``, folding block after block."""
    label = np.arange(n)
    for i, j in pairs:
        while True:
            low = np.minimum(label[i], label[j])
            before = label.copy()
            np.minimum.at(label, before[i], low)
            np.minimum.at(label, before[j], low)
            while (label[label] != label).any():
                label = label[label]
            if (label[i] == label[j]).all():
                break
    return label


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits, directly or through others.

    ``prints`` has distinct ``fp`` and an id ``rep`` for each.  Each unit of
    work returns a spanning set of its links, one per fingerprint at most.
    """
    spark = prints.sparkSession
    top = F.shiftrightunsigned("fp", BITS - TOP_BITS)
    counts = {r["top"]: r["count"] for r in prints.groupBy(top.alias("top")).count().collect()}  # at most 2^TOP_BITS rows
    leaves = cut_trie(counts, subtree_size)
    units = [(i, u, side) for u, pair in enumerate(subtree_pairs(leaves, max_bits)) for side, i in enumerate(pair) if side == 0 or pair[0] != pair[1]]
    ends = [((p + 1) << (TOP_BITS - d)) - 1 for p, d in leaves]
    where = np.searchsorted(ends, sorted(counts)).tolist()
    route = spark.createDataFrame(pd.DataFrame({"top": sorted(counts), "leaf": where}).astype("int64"), "top long, leaf long")
    plan = spark.createDataFrame(pd.DataFrame(units, columns=["leaf", "unit", "side"]).astype("int64"), "leaf long, unit long, side long")
    # Both tables describe the top of the trie only, so their size is bounded whatever the input.
    placed = prints.withColumn("top", top.cast("long")).join(F.broadcast(route), "top").join(F.broadcast(plan), "leaf")

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.assign(fp=unit["fp"].to_numpy().view(np.uint64)).sort_values(["side", "fp"])
        fp, rep, side = unit["fp"].to_numpy(), unit["rep"].to_numpy(), unit["side"].to_numpy()
        cut = int(np.searchsorted(side, 1))
        if cut == len(fp):
            found = close_pairs(fp, None, max_bits)
        else:
            found = ((i, j + cut) for i, j in close_pairs(fp[:cut], fp[cut:], max_bits))
        label = spanning_links(len(fp), found)
        moved = label != np.arange(len(fp))
        return pd.DataFrame({"a": rep[moved], "b": rep[label[moved]]})

    return placed.select("unit", "side", "fp", "rep").groupBy("unit").applyInPandas(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) per document; the component is its smallest reachable doc_id.

    ``docs`` has a unique integer ``doc_id`` and ``text``; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits), "a", "b")
    placed = distinct.join(groups, distinct["rep"] == groups["node"], "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(placed, "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = simhash_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group, columns unchanged.

    Of rows that repeat a doc_id one stays.  Rows without an id are left out.
    """
    kept = F.least(F.count_if(F.col("doc_id") == F.col("component_id")), F.lit(2)).cast("byte")
    # Most documents stay, so the few that go are joined: they can be broadcast where all others could not, and no text is shuffled.
    odd = materialize(simhash_groups(docs).groupBy("doc_id").agg(kept.alias("kept")).where("kept != 1"), "dropped-documents")
    left = docs.where(F.col("doc_id").isNotNull()).join(odd.where("kept = 0"), "doc_id", "left_anti").select(*docs.columns)
    return left if odd.where("kept = 2").isEmpty() else left.dropDuplicates(["doc_id"])
