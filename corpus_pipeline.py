"""Prepare a corpus for language-model training in five stages, from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents it leaves,
with their columns; the last returns token ids. ``folder`` holds the other
tables a stage needs, as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.llm import leaked_questions, near_copies, piece_encoding, quality_scores, secret_scan
from dimloom.llm.unigram_pieces import default_model
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, rejects."""
    return quality_scores.keep_good(docs, quality_scores.learn_quality(docs, scan_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_copies.without_copies(docs, SHINGLE_WORDS, MIN_PERCENT)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark table."""
    return leaked_questions.without_leaks(docs, scan_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as piece ids and check that they decode to the same texts."""
    return piece_encoding.encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs, target = scan_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
