"""Bit-sliced search against plain integer inner products."""

import math
import random

from pyspark.sql import functions as F

from tidewater.llm import topk


def _plain(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


def test_exact_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(500)]
    rows += [(500 + i, rows[7][1]) for i in range(200)]  # one vector many times over
    rows += [(800, None), (810, [None] * 12), (820, [math.nan] * 12), (830, [math.inf] + [0.0] * 11), (840, [0.0] * 12), (850, [-3.0] * 12)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 10 == 0).collect()}
    assert got == _plain(rows, 10)


def test_fewer_rows_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [0.5, -1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, (512 - 1024) * 1024)]
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).collect() == []
