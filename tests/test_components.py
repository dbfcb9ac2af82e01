"""Connected components against a plain union-find."""

import random

from tidewater.operators.components import connected_components


def _expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def _run(spark, edges):
    df = spark.createDataFrame(edges, "p long, q long")
    return {r["node"]: r["component"] for r in connected_components(df, "p", "q").collect()}


def test_random_graph_chain_and_odd_rows(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    edges += list(zip(chain, chain[1:]))
    edges += [(None, 4), (7, None), (2000, 2000), edges[0], edges[0][::-1]]
    assert _run(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _run(spark, []) == {}
