"""Packed sequences hold every token once, in gapless windows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm import packing

ODD = [None, "", " ", "  two  blanks", "a\n\nb \n c", "end ", "\n", "it's 12,000 I'll\tgo", "\x00nul a", "a \x00b", "über  café 中文 字", "x" * 5000, "a  b", " lead", " x y", "tab\t", "🙂 ok"]


def _expected(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_tokens_equal_whole_text_tokens():
    with open(packing.default_ranks(), "rb") as f:
        tokenizer = packing.Tokenizer(f.read())
    got = tokenizer.encode(pa.array(ODD))
    assert [x.tolist() for x in got] == [_expected(t) for t in ODD]
    assert tokenizer.encode(pa.array([], pa.string())) == []


def test_every_token_once_without_padding(spark):
    rng = random.Random(7)
    topics = [[f"word{t}x{i}" for i in range(40)] for t in range(6)]
    texts = ODD + [" ".join(rng.choices(rng.choice(topics), k=rng.randrange(1, 500))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary").repartition(3)
    pieces = packing.pack(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert len(r["ids"]) == 4 * r["length"] > 0
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r["start"])
        ids = _expected(text)
        assert np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        sizes = np.cumsum([0] + [r["length"] for r in own]).tolist()
        assert [r["offset"] for r in own] == sizes[:-1]
        assert sizes[-1] <= 1024 and sizes[-1] & (sizes[-1] - 1) == 0
    assert zlib.crc32(pieces[0]["ids"]) == packing.pack(docs).selectExpr("crc32(ids)").first()[0]


def test_neighbours_share_a_topic():
    rng = random.Random(1)
    docs = [np.array(rng.choices(range(1 + 50 * (i % 4), 40 + 50 * (i % 4)), k=100), dtype=np.uint32) for i in range(40)]
    order = packing.pack_order(docs, np.ones(300), window=512)
    assert sorted(order) == list(range(40))
    assert sum(a % 4 == b % 4 for a, b in zip(order, order[1:])) > 30


def test_like_documents_meet_and_copies_spread():
    rng, chance = np.random.default_rng(2), np.random.default_rng(3)
    docs = [rng.integers(500 * (i % 8), 500 * (i % 8) + 500, size=300).astype(np.uint32) for i in range(400)] + [np.arange(200, dtype=np.uint32)] * 200
    sizes = np.array([len(d) for d in docs], dtype=float)
    vectors = packing.likeness(docs, np.ones(4000), chance)
    known = chance.random(len(docs)) < 0.5
    part = packing.Halving(vectors[known], sizes[known], 16).deal(vectors, chance)
    load = np.bincount(part, weights=sizes, minlength=16) / sizes.sum() * 16
    assert 0.6 < load.min() and load.max() < 1.6
    topics = [{i % 8 for i in np.flatnonzero(part[:400] == p)} for p in range(16)]
    assert np.mean([len(t) for t in topics]) < 2.5
    few = packing.Halving(vectors[:1], sizes[:1], 5).deal(vectors, chance)
    assert set(few) == set(range(5))


def test_scores_count_every_token_of_the_seed():
    rng = np.random.default_rng(4)
    docs = [rng.integers(0, 400, size=n).astype(np.uint32) for n in rng.integers(1, 300, size=60)]
    rarity, mean = rng.random(400) + 0.1, np.mean([len(d) for d in docs])
    index = packing.ShardIndex(docs, rarity)
    for seed in range(60):
        want = []
        for d in docs:
            n = np.bincount(d, minlength=400)[np.unique(docs[seed])]
            want.append((rarity[np.unique(docs[seed])] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))).sum())
        np.testing.assert_allclose(index.scores(seed), want, rtol=1e-5)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
