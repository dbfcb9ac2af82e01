"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from tidewater.llm import simhash


def _plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits=2):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for x in ids:
        for y in ids:
            if x < y and (prints[x] ^ prints[y]).bit_count() <= max_bits:
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    words = ["Über", "the", "A", "b2", "naïve", "X", "zz", "café", " wide", "Ğ"]
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "a b c d"]
    for _ in range(60):
        base = [rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    rows = [(i * 3 - 5, t, "x", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component int")
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    prints = {r[0]: _plain_fingerprint(r[1]) for r in rows}
    groups = _groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(groups)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(docs).collect() == []


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (5, "a b c"), (7, "other words here"), (None, "x")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()) == [3, 7]


def test_few_dropped_documents_shuffle_no_text(spark):
    words = "transform(sequence(1, 12), i -> md5(concat(i, ':', if(id < 20, id div 2, id))))"
    docs = spark.range(5000).selectExpr("id AS doc_id", f"concat_ws(' ', {words}) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    try:
        left = simhash.keep_one_per_group(docs)
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 4990
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_trie_walk_finds_every_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 12), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel(), rng.integers(0, 2**40, 200, dtype=np.uint64)]))
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    got = [tuple(sorted(p)) for i, j in simhash.close_pairs(prints, None, 2) for p in zip(i.tolist(), j.tolist(), strict=True)]
    assert len(got) == len(set(got)) and set(got) == want
    counts = {}
    for p in prints.tolist():
        counts[p >> 48] = counts.get(p >> 48, 0) + 1
    leaves = simhash.cut_trie(counts, 20)
    place = {p: next(k for k, (x, d) in enumerate(leaves) if p >> (64 - d) == x) for p in prints.tolist()}
    pairs = simhash.subtree_pairs(leaves, 2)
    assert len(pairs) == len(set(pairs)) and len(leaves) > 5
    assert {tuple(sorted((place[int(prints[i])], place[int(prints[j])]))) for i, j in want} <= set(pairs)
