"""Contained benchmark items against exact shingle sets of all pairs."""

import random
import re

from tidewater.llm import decontaminate


def _shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {("", *words)} if words else set()


def test_matches_all_pairs(spark):
    rng = random.Random(6)

    def fresh(n):
        return [f"w{rng.randrange(10**5)}" for _ in range(n)]

    # Benchmark items and documents are made up for the test.
    passages = [fresh(n) for n in (1, 3, 5, 6, 9, 17, 33, 60)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(50, " ".join(passages[5]).upper()), (51, None), (52, ""), (None, "...")]
    docs = [(0, None), (1, ""), (2, " ".join(passages[0])), (3, " ".join(passages[1]))] + [(3, " ".join(passages[1]))]
    for i in range(4, 200):
        passage = list(rng.choice(passages))
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = "changed"
        docs.append((i, ", ".join(fresh(rng.randrange(300)) + passage + fresh(rng.randrange(9)))))
    got = decontaminate.find_leaks(
        spark.createDataFrame([(*d, 1) for d in [*docs, *docs[-2:]]], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*x, "a") for x in items], "item_id long, text string, doc_id string"),
    ).collect()
    want = {}
    docs += docs[-2:]  # repeated rows
    for d, text in docs:
        for i, item in items[:9]:
            own = _shingles(item)
            share = len(own & _shingles(text)) / len(own)
            if share >= 0.8:
                want[d, i] = share
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in got} == want and len(got) == len(want) > 50


def test_no_items_and_dropping(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "g h i j k l", None)], "doc_id long, text string, source string")
    items = spark.createDataFrame([(9, "b c d e f")], "item_id long, text string")
    kept = decontaminate.drop_leaked(docs, items)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [2]
    assert decontaminate.drop_leaked(docs, items.limit(0)).count() == 2
    assert decontaminate.find_leaks(docs.limit(0), items).collect() == []
