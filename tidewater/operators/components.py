"""Connected components of an edge list that lives in a DataFrame.

Alternates two contractions until the edges stop changing.  The first hangs
every larger neighbour of a node on the smallest id around the node, the second
does the same for the smaller neighbours.  Both keep the components, never add
edges, and shorten long chains quickly, so a few rounds suffice.  What remains
is one star per component whose centre is the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction of ``edges`` (columns ``a`` > ``b``), larger or smaller neighbours."""
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    low = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    if larger:
        # a > b: ``a`` is the larger neighbour of node ``b``
        moved = edges.join(low, edges["b"] == low["node"]).select(edges["a"].alias("x"), "low")
    else:
        kept = edges.join(low, edges["a"] == low["node"]).select(edges["b"].alias("x"), "low")
        moved = kept.union(low.select(F.col("node").alias("x"), "low"))
    return moved.where(F.col("x") != F.col("low")).select(F.greatest("x", "low").alias("a"), F.least("x", "low").alias("b")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest reachable id.

    Ids are integers.  Edges may repeat, run either way or join a node to
    itself; rows with a null end are ignored.  A node that only has an edge to
    itself is not returned.  Raises when ``max_rounds`` do not suffice.
    """
    ends = edges.where(F.col(src) != F.col(dst))
    current = materialize(ends.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), "edges")
    state = None
    for _ in range(max_rounds):
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or not seen[0]:
            stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(current.select(F.col("b"), F.col("b")).distinct())
        state = tuple(seen)
        current = materialize(_hang(_hang(current, larger=True), larger=False), "edges")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
