"""Licence scan against a plain search for the names."""

import random
import re

from tidewater.llm import licenses

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = sorted((i, label) for i in range(len(words)) for name, label in NAMES.items() if words[i : i + len(name.split())] == name.split())
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_names_and_notices(spark, tmp_path):
    rng = random.Random(4)
    pieces = ["MIT", "License", "license", "apache", "General", "public", "mit-license!", "mit\u212aA", "\u212a", "lİcense", "é", "x9", "--", "GENERAL Public LICENSE", "the", "mıt license"]
    texts = [None, "", "...", "license", "public license", "MIT License"] + [" ".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(150)]
    texts.append("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the")
    texts.append("mit die license granted free software general")
    docs = spark.createDataFrame([(i, t, "a", 3) for i, t in enumerate(texts)], "doc_id long, text string, words string, matches int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in licenses.document_licences(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == _plain(text), text
        assert set(filter(None, got[i]["base_labels"].split(","))) <= set(got[i]["labels"].split(",")) and 0 <= got[i]["score"] <= 1
    assert got[len(texts) - 2]["labels"] == "mit" and got[len(texts) - 2]["base_labels"] == ""
    assert got[len(texts) - 1]["labels"] == ""


def test_empty_table(spark):
    assert licenses.scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
