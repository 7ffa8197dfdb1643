"""Score documents for quality from how their text looks, with an additive model of the labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.additive_model import AdditiveModel, fit
from dimloom.llm.labelled import held_out, training_texts
from dimloom.llm.text_arrays import FOLDED_WEIGHTS, TextSlice, batch_of, mix, set_sizes, slices
from dimloom.sources.tables import scan_table

MAX_TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5
FEATURES = (
    "log_bytes", "log_words", "bytes_per_word", "capitals", "digits", "symbols", "exclamations", "pipes", "stops", "other_marks",
    "words_per_line", "doubled_words", "distinct_words", "distinct_pairs", "capital_words", "marked_words",
)
SCORED = {"doc_id": pa.int64(), "score": pa.float64(), "predicted": pa.int32()}


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


CAPITALS, DIGITS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
SYMBOLS, STOPS, MARKS = _bytes("#*$%&<>"), _bytes(".,;:?"), _bytes("\"'()[]{}=+-_/\\@~^`")


def text_features(piece: TextSlice) -> np.ndarray:
    """One row of ``FEATURES`` for every document of a slice; an empty text has zeros."""
    data, size = piece.data, np.maximum(np.diff(piece.offsets), 1)
    words = np.diff(piece.word_offsets)
    per_word = np.maximum(words, 1)
    hashes, owners = piece.hashes(FOLDED_WEIGHTS), piece.owners
    same_owner = owners[1:] == owners[:-1]
    doubled, pairs = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.uint64)
    doubled[1:] = same_owner & (hashes[1:] == hashes[:-1])
    pairs[1:] = mix(hashes[:-1]) ^ hashes[1:]
    pairs[1:][~same_owner] = 0
    first, last = data[piece.starts], data[piece.ends - 1]
    second = data[np.minimum(piece.starts + 1, piece.ends - 1)]
    count = {name: piece.sums(table[data]) for name, table in (("capitals", CAPITALS), ("digits", DIGITS), ("symbols", SYMBOLS), ("stops", STOPS), ("marks", MARKS))}
    return np.column_stack([
        np.log1p(np.diff(piece.offsets)), np.log1p(words), piece.word_sums(piece.ends - piece.starts) / per_word,
        count["capitals"] / size, count["digits"] / size, count["symbols"] / per_word, piece.sums(data == ord("!")) / per_word,
        piece.sums(data == ord("|")) / per_word, count["stops"] / per_word, count["marks"] / per_word,
        words / (1 + piece.sums(data == ord("\n"))), piece.word_sums(doubled) / per_word,
        set_sizes(hashes, owners, len(piece)) / per_word, set_sizes(pairs, owners, len(piece)) / per_word,
        piece.word_sums(CAPITALS[first] & CAPITALS[second]) / per_word, piece.word_sums((SYMBOLS | _bytes("!"))[last]) / per_word,
    ]).astype(np.float64)


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> AdditiveModel:
    """Learn ``labels.quality`` from at most ``most`` documents that aren't held out.

    Only their features come to the driver. Without any usable label the model
    gives every text one half.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(0)):
                columns = list(text_features(piece).T)
                yield pa.record_batch([*map(pa.array, columns), batch.column(1).slice(piece.first, len(piece))], names=[*FEATURES, "label"])

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    rows = training_texts(documents, labels, "quality", most).mapInArrow(measure, schema).toPandas().sort_values([*FEATURES, "label"])
    return fit(rows[list(FEATURES)].to_numpy(dtype=np.float64), rows["label"].to_numpy(dtype=np.float64))


def score_quality(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text): doc_id, held_out, score, predicted.

    Nothing but the text enters a score. Null and empty texts are scored as
    texts without words; repeated rows repeat their result; other columns are
    ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                scores = model.score(text_features(piece))
                yield batch_of(SCORED, {"doc_id": batch.column(0).slice(piece.first, len(piece)), "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out(scored.doc_id).alias("held_out"), "score", "predicted")


def keep_good(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` whose text scores ``threshold`` or more; all columns are kept."""
    at = documents.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text_features(piece)) >= threshold for piece in slices(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, dtype=bool), *good])))

    return documents.mapInArrow(select, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labels table and score the whole documents table."""
    documents = scan_table(spark, folder, "documents")
    return score_quality(documents, learn_quality(documents, scan_table(spark, folder, "labels")))
