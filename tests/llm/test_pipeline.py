"""The pipeline on the odd tables: each stage keeps the documents' columns and only ever drops rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0 < docs.count() <= rows
        rows = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.where("start = 0").count() == rows
