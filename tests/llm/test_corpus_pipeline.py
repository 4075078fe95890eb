from __future__ import annotations

import os

import corpus_pipeline


def test_stages_follow_each_other_over_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0.8 * kept < docs.count() <= kept
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {r["doc_id"] for r in docs.collect()}
