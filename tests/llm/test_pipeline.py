"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    given, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, given, sf0001)
        assert kept.columns == columns, name
        assert 0 < kept.count() <= given.count(), name
        given = kept
    assert given.count() < docs.count()


def test_pipeline_packs_what_is_left(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.count() > 0


def test_pipeline_stages_accept_no_documents(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf0001).count() == 0, name
