"""The stages from documents to sequences, each held against its input."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm.corpus import corpus_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, sf001, folder, scratch_dir):
    folder = os.path.join(os.path.dirname(sf001), folder)
    docs = corpus_table(spark, folder, "documents")
    ids = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{number}")
        after = spark.read.parquet(f"{scratch_dir}/{number}")
        ids.append({r.doc_id for r in after.select("doc_id").collect()})
        if number < 3:
            assert after.dtypes == docs.dtypes
        docs = after
    assert ids[0] > ids[1] > ids[2] == ids[3] == ids[4]
    labels = corpus_table(spark, folder, "labels").where("quality is not null")
    good, bad = ({r.doc_id for r in labels.where(F.col("quality") == q).collect()} for q in (1, 0))
    assert len(good & ids[0] & ids[1]) >= 0.99 * len(good & ids[0]) and len(bad & ids[1]) <= 0.1 * len(bad)


def test_no_documents(spark, sf001):
    docs = corpus_table(spark, sf001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_equal_rows_become_one_and_rows_without_id_stay(spark, sf001):
    text = "one two three four five six seven eight"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "something else that no other row has"), (None, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, text), (None, rows[4][1]), (None, None), (3, None), (4, "")], key=str)
    mixed = corpus_pipeline.mix_sources(spark, kept, sf001)
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {(r.doc_id, r.text) for r in kept.collect()}
