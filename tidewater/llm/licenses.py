"""Licence scan with a positional index of rare words.

The index holds, for every licence text, its rarest words and where they stand.
How rare a word is comes from its document frequency in the scanned corpus.  A
file looks up those words only.  Every hit proposes that a licence text starts
at a certain word of the file; the other rare words vote on that start by their
relative positions, and the licence's key phrases must then stand exactly where
the start puts them.  Everything runs in one pass per document, without a
shuffle of texts.

Words are runs of letters, digits and non-ASCII characters after lower-casing
A-Z.  A null text is empty: no words, no labels, score 0.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Licence:
    """A licence text, the label it stands for, and phrases of it that are mandatory."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Licence names; all places of each are counted.
NAMES = tuple(Licence(label, name, (name,)) for label, name in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")))
#: Opening words of common licence notices and grants.
NOTICES = (
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted", "associated documentation files")),
    Licence("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("except in compliance with the license",)),
    Licence("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("under the terms of the gnu general public license",)),
    Licence("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license",)),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("distribute this software for any purpose",)),
    Licence("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Licence("unlicense", "this is free and unencumbered software released into the public domain", ("released into the public domain",)),
    Licence("cc", "licensed under cc by", ("licensed under cc by",)),
    Licence("cc", "this work is licensed under a creative commons attribution", ("creative commons attribution",)),
)
#: Rare words per licence text that the index holds, and the share of their weight that must agree.
RARE_WORDS = 4
AGREE = 0.6
#: Codes a proposed start as licence * _SPAN + word position.
_SPAN = 1 << 40


def words_of(text: Column) -> Column:
    """Words of a text.  The two non-ASCII letters whose lower case is ASCII are kept apart first."""
    apart = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e9")), F.lit("\u0130"), F.lit("\u00e9"))
    return F.array_remove(F.split(F.lower(apart), _NOT_WORD), "")


def _literal(value: object, kind: str) -> Column:
    """A constant array, struct or map, given as JSON."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def scan_licences(docs: DataFrame, names: tuple[Licence, ...] = NAMES, notices: tuple[Licence, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, matches) per document.

    ``matches`` has (label, is_name, start, score) for every place where a name
    or notice was found; ``score`` is the share of rare-word weight that agreed.
    """
    licences = names + notices
    vocabulary = sorted({w for x in licences for w in x.text.split()})
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    present = F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    counts = {r["w"]: r["count"] for r in words.select(present.alias("w")).groupBy("w").count().collect()}  # a row per licence word at most
    total = max(counts.values(), default=0)
    idf = {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) + 1 for w in vocabulary}

    postings: dict[str, list[dict]] = {}
    texts = []
    for t, licence in enumerate(licences):
        own = licence.text.split()
        rare = sorted(set(own), key=lambda w: (-idf[w], w))[:RARE_WORDS]
        places = [{"w": w, "p": p, "idf": idf[w]} for p, w in enumerate(own) if w in rare]
        for x in places:
            postings.setdefault(x["w"], []).append({"t": t, "p": x["p"]})
        keys = [{"phrase": k, "n": len(k.split()), "p": next(i for i in range(len(own)) if own[i : i + len(k.split())] == k.split())} for k in licence.keys]
        texts.append({"label": licence.label, "is_name": licence in names, "rare": places, "weight": sum(x["idf"] for x in places), "keys": keys})

    index = F.map_from_entries(_literal([{"w": w, "at": at} for w, at in postings.items()], "array<struct<w string, at array<struct<t bigint, p bigint>>>>"))
    known = _literal(texts, "array<struct<label string, is_name boolean, rare array<struct<w string, p bigint, idf double>>, weight double, keys array<struct<phrase string, n int, p bigint>>>>")
    word = F.col("words")

    def licence_at(code: Column) -> Column:
        return F.get(known, F.floor(code / _SPAN).cast("int"))

    def start_of(code: Column) -> Column:
        return (code % _SPAN).cast("int")

    def agreed(code: Column) -> Column:
        votes = F.filter(licence_at(code)["rare"], lambda r: F.get(word, start_of(code) + r["p"].cast("int")) == r["w"])
        return F.aggregate(votes, F.lit(0.0), lambda s, r: s + r["idf"]) / licence_at(code)["weight"]

    def keys_stand(code: Column) -> Column:
        return F.forall(licence_at(code)["keys"], lambda k: F.array_join(F.slice(word, start_of(code) + k["p"].cast("int") + 1, k["n"]), " ") == k["phrase"])

    hits = F.filter(F.when(F.size(word) > 0, F.sequence(F.lit(0), F.size(word) - 1)).otherwise(F.array().cast("array<int>")), lambda i: F.get(word, i).isin(*postings))
    proposed = F.flatten(F.transform(hits, lambda i: F.transform(F.filter(F.element_at(index, F.get(word, i)), lambda p: p["p"] <= i), lambda p: p["t"] * _SPAN + i - p["p"])))
    found = words.select("doc_id", "words", F.array_distinct(proposed).alias("codes"))
    matched = F.filter(F.transform("codes", lambda c: F.struct(c.alias("code"), agreed(c).alias("score"))), lambda m: (m["score"] >= AGREE) & keys_stand(m["code"]))
    shaped = F.transform(
        matched,
        lambda m: F.struct(licence_at(m["code"])["label"].alias("label"), licence_at(m["code"])["is_name"].alias("is_name"), start_of(m["code"]).cast("long").alias("start"), F.least(m["score"], F.lit(1.0)).alias("score")),
    )
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), shaped.alias("matches"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every row of ``documents``, with the places of the licence names."""
    found = scan_licences(read_table(spark, tables, "documents")).withColumn("named", F.filter("matches", lambda m: m["is_name"]))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{matches}.label"))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
