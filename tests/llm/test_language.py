"""Language identification: held-out accuracy, mixtures and texts without letters."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import language
from tidewater.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    got = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang", F.col("text").rlike(r"\p{L}").alias("letters")), "doc_id")
    rows = got.where("held_out and lang is not null and letters").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.98 * len(rows)
    assert sum("," not in r["languages"] for r in rows) > 0.9 * len(rows)


def test_mixtures_and_odd_texts(spark):
    english, german = "the cat sat on the mat with another hat and then went home", "der hund schläft unter dem tisch und träumt von großen knochen"
    labelled = spark.createDataFrame([(i, t, x) for i in range(20) for t, x in ((english, "en"), (german, "de"), (None, "en"), ("zzz", None))], "key long, text string, lang string")
    model = language.fit(labelled)
    assert model.languages == ["de", "en"]
    texts = [english, german, " ".join([english] * 3 + [german] * 2), None, "", "12 + 3", "THE CAT", english * 3000]
    docs = spark.createDataFrame([(i, t, "fr", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    got = [tuple(r)[1:] for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert [x[0] for x in got] == ["en", "de", "en", "und", "und", "und", "en", "en"]
    assert [x[2] for x in got] == ["en", "de", "en,de", "", "", "", "en", "en"]
    assert 0.5 < got[2][1] < 0.7 and all(0 <= x[1] <= 1 for x in got)
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 5


def test_marks_alone_are_no_language(spark):
    labelled = spark.createDataFrame([(i, t, x) for i in range(5) for t, x in (("one two three", "en"), ("uno dos tres", "es"))], "key long, text string, lang string")
    docs = spark.createDataFrame([(1, "❤️"), (2, "\u0301 7"), (3, "❤️ one two")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.identify(docs, language.fit(labelled)).orderBy("doc_id").collect()] == ["und", "und", "en"]


def test_neighbours_do_not_change_a_result():
    rng = np.random.default_rng(8)
    lengths = rng.integers(3, 40, size=60)
    logs = np.log(rng.dirichlet(np.full(5, 0.2), size=lengths.sum()) + 1e-9)
    starts = np.cumsum(lengths) - lengths
    together = language.infer(logs, lengths)
    for i, (at, n) in enumerate(zip(starts, lengths, strict=True)):
        np.testing.assert_allclose(language.infer(logs[at : at + n], lengths[i : i + 1])[0], together[i], atol=1e-9)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit_on_documents(empty)
    assert language.identify(empty, model).collect() == []
    assert language.identify(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).first()["lang_pred"] == "und"
