"""The corpus pipeline on a small table."""

import corpus_pipeline
from tidewater.llm import language
from tidewater.sources.tables import read_table


def test_stages_take_effect(spark, odd):
    docs = read_table(spark, odd, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).cache()
        assert out.schema.names == docs.schema.names, name
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0
    assert docs.where("text like '%[secret]%'").count() > 0
    model = language.fit_on_documents(docs)
    assert language.identify(docs, model).where("lang_pred = 'und'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_empty_documents(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
