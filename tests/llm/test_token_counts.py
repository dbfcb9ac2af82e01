"""Token counts of every prefix against the tokenizer library."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import token_counts, words

# Made up for the test: blanks in odd places, cut contractions, special strings.
ODD = ["", " ", "  two  blanks", "a\n\nb \n c", "end ", "it's 12,000 they're 've", "\x00nul a", "über 中文 字", "x" * 300, "tab\t", "🙂 ok", "b\x1c c \x85 d", "a <|endoftext|> b", "<|endoftext|><|endoftext|>x", "x   <|endo", "don't' 'llama' 'reason"]
PARTS = ["a", "b", " ", "  ", "\n", "'", "re", "ll", " the", "ing", "é", "中", "23", ".", "\t", "<|endoftext|>"]


def _library():
    return Tokenizer.from_file(words.vocabulary_path("byte_bpe_50k.json"))


def test_every_prefix_counts_like_a_text_of_its_own():
    with open(words.vocabulary_path("byte_bpe_50k.json"), "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(400)]
    library = _library()
    for text, counts in zip(texts, counter.encode(pa.array(texts)).to_pylist(), strict=True):
        assert counts == [len(e.ids) for e in library.encode_batch([text[: i + 1] for i in range(len(text))], add_special_tokens=False)], text


def test_questions_are_answered_from_the_counts(spark):
    text = "unbelievable prefixes   of words"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (2, None, "z"), (None, "", "z")], "doc_id long, text string, counts string")
    counts = token_counts.prefix_counts(docs)
    rows = counts.select(
        "doc_id", "n_bytes", token_counts.tokens_within(F.col("counts"), 12).alias("within"), *[token_counts.longest_within(F.col("counts"), b).alias(f"to{b}") for b in (0, 3, 99)]
    ).collect()
    library = _library()
    sizes = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    full = (1, len(text), sizes[12], 0, max(i for i, n in enumerate(sizes) if n <= 3), len(text))
    assert sorted(map(tuple, rows), key=str) == sorted([full, full, (2, 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 0)], key=str)


def test_documents_count_like_the_library(spark, sf001):
    library = _library()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = token_counts.document_token_counts(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 512)


def test_empty_table(spark):
    assert token_counts.prefix_counts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
