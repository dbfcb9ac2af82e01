"""Alignment of two tokenizers against a token-by-token version."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment, words

# Made up for the test: blanks in odd places, special strings, marks that one of the tokenizers writes for a blank.
ODD = [None, "", " ", "  two  blanks", "a\n\nb \n c", "end ", "\n", "it's 12,000", "\x00nul", "über 中文 🙂 字", "=" * 5000, "a▁b", "▁ x", "tab\t x", "<|endoftext|> <s> x", "　wide\xa0blank", "same text", "same text"]


def _tokens(text):
    byte_level = Tokenizer.from_file(words.vocabulary_path("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    letters = words.byte_of_letter()
    a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
    pieces = sentencepiece.SentencePieceProcessor(model_file=words.vocabulary_path("piece_bpe_32k.model"))
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    whole = f" {text}".encode()
    same = b"".join(t for _, t in a) == whole == b"".join(t for _, t in b)
    return (a, b) if text and same else ([], [])


def _groups(a, b):
    """Groups of ids between common ends, found by walking both lists."""
    out, i, j, ga, gb, ea, eb = [], 0, 0, [], [], 0, 0
    while i < len(a) or j < len(b):
        if ea <= eb:
            ga.append(a[i][0])
            ea, i = ea + len(a[i][1]), i + 1
        else:
            gb.append(b[j][0])
            eb, j = eb + len(b[j][1]), j + 1
        if ea == eb:
            out.append((ga, gb))
            ga, gb = [], []
    return out


def _expected(texts):
    groups = [_groups(*_tokens(t or "")) for t in texts]
    links = [Counter((x, y) for ga, gb in g for x in ga for y in gb) for g in groups]
    held = Counter(p for own in links for p in own)
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))
    rows = []
    for i, (g, own) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in g)
        best = sum(n for p, n in own.items() if held[p] == highest[p[0]])
        digest = hashlib.sha256(written.encode()).hexdigest() if g else ""
        rows.append((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()), digest, best, sum(held[p] * n for p, n in own.items())))
    return rows, held


@pytest.mark.parametrize("slice_bytes", [200, 8 << 20])
def test_alignment_equals_brute_force(spark, slice_bytes):
    rng = random.Random(3)
    vocabulary = ["the", "quick", "überall", "naïve", "12.5", "don't", "\n", "", "xylophonist", "字", "<s>"]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_links int").repartition(3)
    result, counts = alignment.align(docs, slice_bytes=slice_bytes)
    rows, held = _expected(texts)
    assert sorted(map(tuple, result.collect())) == rows
    assert {(r["a_id"], r["b_id"]): r["n"] for r in counts.collect()} == held


def test_pieces_of_any_size_give_the_same_groups():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = (np.unique(np.append(rng.integers(1, 300, size=rng.integers(0, 120)), 300)) for _ in "ab")
        common = np.intersect1d(a, b)
        for piece in (1, 2, 7, 64, 1000):
            a_group, b_group = alignment.groups_of(a, b, piece)
            assert a_group.tolist() == np.searchsorted(common, a).tolist()
            assert b_group.tolist() == np.searchsorted(common, b).tolist()


def test_empty_table_and_null_ids(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"))[0].collect() == []
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(None, "a b"), (big, "a b"), (3, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_groups"] for r in alignment.align(docs)[0].collect()} == {None: 2, big: 2, 3: 0}
