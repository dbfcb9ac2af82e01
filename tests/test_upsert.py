"""Keyed tables rewrite only the parts that a batch touches."""

import os
import random

from tidewater.operators.upsert import KeyedTable
from tidewater.session import scratch_path

COLUMNS = "k long, name string, v long"


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_small_batch_leaves_other_parts_untouched(spark):
    path = scratch_path(spark, "keyed")
    table = KeyedTable(spark, path, ["k"], parts=16)
    table.upsert(spark.createDataFrame([(k, "old", k) for k in range(500)], COLUMNS))
    before = _files(path)
    assert table.upsert(spark.createDataFrame([(7, "new", 0), (1000, "new", 1)], COLUMNS)) == 1
    after = _files(path)
    assert {f: t for f, t in after.items() if f in before} == before
    assert 1 <= len(after) - len(before) <= 2
    rows = {r["k"]: (r["name"], r["v"]) for r in table.current().collect()}
    assert rows == {k: ("old", k) for k in range(500)} | {7: ("new", 0), 1000: ("new", 1)}


def test_upserts_equal_a_dictionary(spark):
    rng = random.Random(2)
    table, want = KeyedTable(spark, scratch_path(spark, "keyed"), ["k", "name"], parts=5, part_bytes=2500), {}
    for step in range(7):
        batch = {(rng.choice([None, *range(60)]), rng.choice([None, "a", "b"])): step * 1000 + i for i in range(rng.choice([0, 3, 40]))}
        table.upsert(spark.createDataFrame([(*key, v) for key, v in batch.items()] * 2, COLUMNS))
        want |= batch
        got = table.current().collect()
        assert len(got) == len(want) and {(r["k"], r["name"]): r["v"] for r in got} == want


def test_oversized_parts_are_split(spark):
    path = scratch_path(spark, "keyed")
    table = KeyedTable(spark, path, ["k"], parts=2, part_bytes=500)
    table.upsert(spark.createDataFrame([(k, str(k), k) for k in range(300)], COLUMNS))
    table.upsert(spark.createDataFrame([(0, "new", 0)], COLUMNS))
    assert len({os.path.dirname(f) for f in _files(path) if "/v=1/" in f}) > 2
    assert table.current().count() == 300 and KeyedTable(spark, path, ["k"]).current().where("name = 'new'").count() == 1
