"""The corpus pipeline on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages_pass_on_documents(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = corpus_pipeline.documents(spark, data_dir)
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        counts.append(docs.count())
        if len(counts) <= len(corpus_pipeline.STAGES):
            assert docs.columns == columns
    raw, spoken, unlined, single, mixed, coded = counts
    assert raw >= spoken >= 0.95 * raw and unlined == spoken and single <= unlined and coded == mixed
    assert docs.where("doc_id is not null and n_tokens < 0").count() == 0


def test_texts_without_any_label_stay(spark):
    rows = [(1, "The cat sat on the mat.", None), (2, "12 + 3", None), (3, None, None), (4, "Мир", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_unlabelled_texts_get_the_language_found(spark):
    rows = [(1, "the cat sat on the mat with the dog", "en"), (2, "der hund und die katze sind im haus", "de"), (3, "die katze und der hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1: "en", 2: "de", 3: "de"}
