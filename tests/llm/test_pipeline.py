"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    encoded = corpus_pipeline.encode_pieces(spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("not round_trip").count() == 0
