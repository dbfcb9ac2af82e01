"""Repeated passages against a plain dictionary of windows."""

import random

from tidewater.llm import substrings


def _plain(rows, window):
    split = {i: substrings.split_words(t) for i, t in rows}
    first = {}
    for i in sorted(split):
        for p in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][p : p + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for p in range(len(words) - window + 1):
            if first[tuple(words[p : p + window])] < i:
                gone |= set(range(p, p + window))
        out[i] = (len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode())
    return out


def test_matches_plain_search(spark):
    rng = random.Random(8)

    def fresh(n):
        return [f"w{rng.randrange(10**6)}é" for _ in range(n)]

    passages = [fresh(n) for n in (49, 50, 51, 60, 75, 130)]
    texts = [None, "", "one", " ".join(fresh(50)), " ".join(["again"] * 300), " ".join(["again"] * 49), " ".join(["again"] * 60)]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            lo = rng.randrange(0, 12)
            parts += rng.choice([fresh(rng.randrange(1, 40)), passage, passage[lo:], passage[:-lo] if lo else passage])
        texts.append("\n ".join(parts))
    texts += [texts[10], texts[10], texts[11]]
    rows = [(i * 7 - 30, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in substrings.remove_repeats(docs).collect()}
    want = _plain(rows, 50)
    assert got == want
    assert 0 < sum(x[1] > 0 for x in want.values()) < len(want)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text)], "doc_id long, text string").coalesce(1)
    got = sorted((r["doc_id"], r["n_removed"]) for r in substrings.remove_repeats(docs).collect())
    assert got == [(3, 0), (3, 0), (5, 80)]
