"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf_tiny):
    docs = source = spark.read.parquet(f"{sf_tiny}/documents.parquet").selectExpr("*", "1 as n_removed", "2 as uses", "'x' as row")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_tiny), name)
        assert docs.columns == source.columns
        assert 0 < docs.count() <= 1.2 * source.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_tiny)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_take_empty_tables(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_tiny).count() == 0
