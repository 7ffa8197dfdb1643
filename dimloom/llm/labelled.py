"""Labelled documents for training: which rows may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 1


def held_out(doc_id: Column) -> Column:
    """True for documents set aside for testing: crc32 of the id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == HELD_OUT_REMAINDER, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``most`` documents that may be learned from.

    The documents are those with the lowest hashes of their ids, so the sample
    is the same in every run. Its ids are few enough to broadcast. A document
    with several labels counts once, with the highest.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    sample = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
