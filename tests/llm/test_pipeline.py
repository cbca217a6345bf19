"""The corpus pipeline runs every stage over what the one before kept."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test-pipeline")
        assert docs.columns == columns, name
        assert left * 0.5 < docs.count() <= left, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
