"""Language identification for documents that mix languages.

A language is a distribution over character n-grams, learned from labelled
texts.  A document is a mixture: expectation-maximisation estimates which share
of its words each language contributes, from the likelihoods of the words'
n-grams.  The set of languages is the one with the highest likelihood after a
penalty for every language in it, so a stray foreign word does not add one.

Texts that are null or have no letter get ``und``, with no languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents per language that the model is fitted on, about; taken by a hash of their key.
SAMPLE_PER_LANGUAGE = 2000
#: n-grams of 1 to 3 characters share this many hashed features.
FEATURES = 1 << 14
SMOOTHING = 0.5
#: Penalty for each further language, times the logarithm of the number of words.
PENALTY = 3.0
ROUNDS = 12
#: Words handled at once inside a task.
WORDS_AT_ONCE = 400_000
#: Bytes of text handled at once inside a task.
SLICE_BYTES = 2 << 20


@dataclass
class LanguageModel:
    """Log-probability of every n-gram feature (row) in every language (column)."""

    languages: list[str]
    log_prob: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, with blanks at their ends, and the word each belongs to."""
    code = np.frombuffer((" " + " ".join(words) + "  ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    blank = code == 32
    owner = np.cumsum(blank) - 1  # a blank belongs to the word after it
    one, two, three = code[:-2], code[1:-1], code[2:]
    mix = np.uint64(0x9E3779B97F4A7C15)
    pair, triple = (one * np.uint64(8191) + two) * mix, ((one * np.uint64(8191) + two) * np.uint64(131071) + three) * mix
    found, of = [], []
    for gram, usable in ((one * mix, ~blank[:-2]), (pair, ~(blank[:-2] & blank[1:-1])), (triple, ~blank[1:-1])):
        usable = usable & (owner[:-2] < len(words))
        found.append((gram[usable] >> np.uint64(40)) % np.uint64(FEATURES))
        of.append(owner[:-2][usable])
    return np.concatenate(found).astype(np.int64), np.concatenate(of)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(document, word code) of every word in order, and the distinct words."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+")
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    code, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    lettered = pc.match_substring_regex(coded.dictionary, r"\pL").to_numpy(zero_copy_only=False)  # combining marks alone are no word
    if not lettered.all():
        real = lettered[code]
        code, doc = code[real], doc[real]
    return doc, code, words


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (key, text, lang); rows without a language are ignored.

    About ``sample_per_language`` documents of each language are read, chosen by
    a hash of ``key``; the counts sent to the driver have FEATURES numbers per
    language.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count()
    chance = F.xxhash64("key").cast("double") / 2.0**64 + 0.5
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < sample_per_language)  # one row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, code, words = split_words(batch.column(1))
            langs = batch.column(0).dictionary_encode()
            feature, owner = word_features(words)
            of = langs.indices.to_numpy()[doc]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(code[of == k], minlength=len(words))
                sums = np.bincount(feature, weights=times[owner], minlength=FEATURES)
                at = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(sums[at])], ["lang", "feature", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, feature long, n double")
    counts = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((FEATURES, len(languages)), SMOOTHING)
    table[counts["feature"], counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def _mixture(likely: np.ndarray, doc_starts: np.ndarray, lengths: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares per document after ``rounds`` of expectation-maximisation, and its log-likelihood."""
    for _ in range(rounds):
        part = likely * np.repeat(share, lengths, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, doc_starts, axis=0) / lengths[:, None]
    total = (likely * np.repeat(share, lengths, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), doc_starts)


def infer(word_log: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Language shares (documents x languages) of the best penalised set of languages.

    ``word_log`` has each word's log-likelihood by language, documents one after
    another with ``lengths`` words each, at least one.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    top = word_log.max(axis=1, keepdims=True)
    likely = np.maximum(np.exp(word_log - top), 1e-12)
    languages = word_log.shape[1]
    penalty = PENALTY * np.log(lengths + 1)
    single = np.add.reduceat(word_log - top, starts, axis=0)
    best = np.zeros((len(lengths), languages))
    best[np.arange(len(lengths)), single.argmax(axis=1)] = 1
    score = single.max(axis=1)  # at most 0, the score if every word had its own best language
    open_ = np.flatnonzero(score < -penalty)
    if languages == 1 or not len(open_):
        return best
    words = np.isin(np.repeat(np.arange(len(lengths)), lengths), open_)
    likely, lengths, penalty = likely[words], lengths[open_], penalty[open_]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    whole, _ = _mixture(likely, starts, lengths, np.full((len(open_), languages), 1 / languages), ROUNDS)
    rank = np.argsort(np.argsort(-whole, axis=1), axis=1)
    for size in range(2, languages + 1):
        share = np.where(rank < size, np.maximum(whole, 1e-9), 0)
        share, value = _mixture(likely, starts, lengths, share / share.sum(axis=1, keepdims=True), ROUNDS // 2)
        value = value - penalty * (size - 1)
        better = value > score[open_]
        best[open_[better]], score[open_[better]] = share[better], value[better]
    return best


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The share of each of the model's languages in every text; all 0 for a text without a letter."""
    doc, code, words = split_words(texts)
    n = len(texts)
    share = np.zeros((n, len(model.languages)))
    if len(doc) and model.languages:
        feature, owner = word_features(words)
        by_word = np.zeros((len(words), len(model.languages)))
        for k in range(len(model.languages)):
            by_word[:, k] = np.bincount(owner, weights=model.log_prob[feature, k], minlength=len(words))[: len(words)] / 3
        lengths = np.bincount(doc, minlength=n)
        ends = np.cumsum(lengths)
        at = 0
        while at < n:  # whole documents, about WORDS_AT_ONCE words together
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + WORDS_AT_ONCE, side="right")))
            own = np.flatnonzero(lengths[at:to]) + at
            if len(own):
                share[own] = infer(by_word[code[ends[at] - lengths[at] : ends[to - 1]]], lengths[own])
            at = to
    return share


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages) per document.

    ``lang_pred`` is the language with the largest share, ``score`` that share,
    ``languages`` all languages of the document by share, comma-joined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, 1, SLICE_BYTES) for b in batches):
            share = language_shares(batch.column(1), model)
            score = share.max(axis=1, initial=0)
            order = np.argsort(-share, axis=1, kind="stable")
            named = [[model.languages[k] for k in o if s[k] > 0] for o, s in zip(order, share, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] if x else UNKNOWN for x in named], pa.string()), pa.array(score), pa.array([",".join(x) for x in named], pa.string())],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, languages string")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """The model of all labelled documents but the held-out fifth."""
    return fit(docs.where(~_held_out()).select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a fifth of them is held out from learning."""
    docs = read_table(spark, tables, "documents")
    found = identify(docs, fit_on_documents(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "languages")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those in which no language is found; rows without an id are judged like all others."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, text, SLICE_BYTES) for b in batches):
            yield batch.filter(pa.array(language_shares(batch.column(text), model).any(axis=1)))

    return docs.mapInArrow(run, docs.schema)
