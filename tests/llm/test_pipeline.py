"""The corpus pipeline on small documents: each stage keeps clean documents and their columns."""

import os

import corpus_pipeline


def test_stages_on_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, sf001).cache()
        assert left.columns == docs.columns, name
        if name != "mix":
            assert 0.7 * before <= left.count() <= before
    assert left.select("text").distinct().count() == left.count()


def test_stages_on_odd_rows(spark, sf001, make_docs):
    odd = make_docs([(None, "some words of the text"), (1, None), (1, "?"), (2, "the same words"), (3, "the same words")])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf001).count() <= 5, name
        assert stage(spark, odd.limit(0), sf001).count() == 0, name
    kept = dict(corpus_pipeline.STAGES)["near_copies"](spark, odd, sf001)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect())[-1] == (2, "the same words")


def test_near_copies_are_decided_by_row(spark, sf001, make_docs):
    docs = make_docs([(1, "one text of its own"), (1, "quite another text"), (None, "a copy without id"), (None, "a copy without id"),
                      (7, "seven words that are here twice over"), (8, "seven words that are here twice over")])
    kept = dict(corpus_pipeline.STAGES)["near_copies"](spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "a copy without id"), (1, "one text of its own"), (1, "quite another text"), (7, "seven words that are here twice over")]
