"""Score documents for toxicity from the beginnings of their words, after disguised words are restored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.labelled import held_out, training_texts
from dimloom.llm.noisy_text import Restorer, language_model
from dimloom.llm.text_arrays import BYTE_WEIGHTS, SpanHasher, TextSlice, batch_of, lower_latin, mix, slices
from dimloom.sources.tables import scan_table

MAX_TRAINING_DOCUMENTS = 20_000
MAX_FEATURES = 3_000
MIN_TOXIC_DOCUMENTS = 5
PREFIX_BYTES = (4, 5, 6, 7, 8, 9, 10)
POSITIVE_WEIGHT = 3.0
THRESHOLD = 0.7
SCORED = {"doc_id": pa.int64(), "score": pa.float64(), "predicted": pa.int32()}


def _beginnings(piece: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of whole words, then of their beginnings by length, each with the documents they stand in."""
    starts, ends = piece.trimmed()
    hasher = SpanHasher(BYTE_WEIGHTS[lower_latin(piece.data)])
    some = np.flatnonzero(ends - starts >= 3)
    starts, ends, owners = starts[some], ends[some], piece.owners[some]
    yield hasher.spans(starts, ends), owners
    for length in PREFIX_BYTES:
        long = ends - starts > length
        starts, ends, owners = starts[long], ends[long], owners[long]
        yield mix(hasher.spans(starts, starts + length) + np.uint64(length)), owners


def word_features(piece: TextSlice, restorer: Restorer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes and their documents, from the words as written and from disguised words as restored."""
    yield from _beginnings(piece)
    words, owners = restorer.disguised(piece)
    if words:
        lengths = [len(w) for w in words]
        restored = TextSlice(0, np.append(0, np.cumsum(lengths)), np.frombuffer("".join(words).encode(), dtype=np.uint8))
        for hashes, own in _beginnings(restored):
            yield hashes, owners[own]


@dataclass
class WordModel:
    """Weights of feature hashes (sorted), on the logarithm of how often they occur in a document.

    ``evidence`` is the log odds of label 1 that a feature has by itself; the
    strongest in a document has a weight of its own, the last one, so that a
    single telling word counts in a text without others.
    """

    features: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.near = np.zeros(1 << 16, dtype=bool)
        self.near[self.features >> np.uint64(48)] = True

    def occurrences(self, piece: TextSlice, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, feature and number of occurrences, for the features of this model."""
        cells = []
        for hashes, owners in word_features(piece, restorer):
            maybe = np.flatnonzero(self.near[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.features, hashes[maybe]), max(len(self.features) - 1, 0))
            known = self.features[at] == hashes[maybe] if len(self.features) else np.zeros(0, dtype=bool)
            cells.append(owners[maybe][known] * max(len(self.features), 1) + at[known])
        cells, n = np.unique(np.concatenate(cells), return_counts=True)
        return cells // max(len(self.features), 1), cells % max(len(self.features), 1), n

    def score(self, piece: TextSlice, restorer: Restorer) -> np.ndarray:
        """Probability of label 1 for every document of a slice."""
        rows, columns, n = self.occurrences(piece, restorer)
        total = np.bincount(rows, self.weights[columns] * np.log1p(n), len(piece)) + self.weights[-1] * strongest(rows, self.evidence[columns], len(piece))
        return 1 / (1 + np.exp(-(self.bias + total)))


def strongest(rows: np.ndarray, evidence: np.ndarray, n: int) -> np.ndarray:
    """The highest evidence in each of ``n`` rows, 0 at least."""
    top = np.zeros(n)
    np.maximum.at(top, rows, evidence)
    return top


def telling_features(texts: DataFrame, restorer: Restorer, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The features that separate labels best, by the documents of either label that hold them, and their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, labels = [], batch.column(1).to_numpy(zero_copy_only=False)
            for piece in slices(batch.column(0)):
                for hashes, owners in word_features(piece, restorer):
                    distinct = np.unique(mix(hashes ^ mix(owners.astype(np.uint64))), return_index=True)[1]
                    seen.append((hashes[distinct], labels[piece.first + owners[distinct]]))
            if seen:
                hashes, label = (np.concatenate(x) for x in zip(*seen, strict=True))
                keys, at = np.unique(hashes, return_inverse=True)
                toxic = np.bincount(at, label, len(keys)).astype(np.int64)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at) - toxic)], names=["feature", "toxic", "clean"])

    sizes = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    counts = texts.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share, rest = (F.col("toxic") / F.lit(float(sizes["toxic"] or 1)), F.col("clean") / F.lit(float(sizes["clean"] or 1)))
    gain = F.col("toxic") * F.log((share + 1e-4) / (rest + 1e-4))
    best = counts.where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (share > 2 * rest)).orderBy(gain.desc(), "feature").limit(most)
    odds = F.log((F.col("toxic") + 0.5) / float(sizes["toxic"] or 1)) - F.log((F.col("clean") + 0.5) / float(sizes["clean"] or 1))
    rows = best.select("feature", odds.alias("odds")).toPandas()
    features = rows["feature"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(features)
    return features[order], rows["odds"].to_numpy(dtype=np.float64)[order]


def learn_toxicity(documents: DataFrame, labels: DataFrame, restorer: Restorer, most: int = MAX_TRAINING_DOCUMENTS, features: int = MAX_FEATURES) -> WordModel:
    """Learn ``labels.toxic`` from at most ``most`` documents that aren't held out, with at most ``features`` weights."""
    texts = training_texts(documents, labels, "toxic", most)
    blank = WordModel(*telling_features(texts, restorer, features), np.zeros(1), 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(0)):
                rows, columns, n = blank.occurrences(piece, restorer)
                cuts = np.searchsorted(rows, np.arange(len(piece) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (columns, n)]
                yield pa.record_batch([batch.column(1).slice(piece.first, len(piece)), *lists], names=["label", "features", "n"])

    rows = texts.mapInArrow(measure, "label int, features array<int>, n array<int>").toPandas()
    if rows.empty:
        return WordModel(blank.features, blank.evidence, np.zeros(len(blank.features) + 1), 0.0)
    target = rows["label"].to_numpy(dtype=np.float64)
    document = np.repeat(np.arange(len(rows)), rows["features"].map(len))
    feature, n = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("features", "n"))
    top = strongest(document, blank.evidence[feature], len(rows))
    document, feature = np.append(document, np.arange(len(rows))), np.append(feature, np.full(len(rows), len(blank.features)))
    weights, bias = fit_logistic(document, feature, np.append(np.log1p(n), top), target, len(blank.features) + 1)
    return WordModel(blank.features, blank.evidence, weights, bias)


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, n_columns: int, steps: int = 600, decay: float = 2e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression over sparse rows, by gradient descent with a rate for each weight.

    Rows of the rarer label 1 count ``POSITIVE_WEIGHT`` times.
    """
    counted = np.where(labels > 0, POSITIVE_WEIGHT, 1.0)
    weights, bias = np.zeros(n_columns), 0.0
    squares, bias_squares = np.full(n_columns, 1e-8), 1e-8
    for _ in range(steps):
        error = counted * (labels - 1 / (1 + np.exp(-(bias + np.bincount(rows, weights[columns] * values, len(labels))))))
        slope = np.bincount(columns, error[rows] * values, n_columns) / len(labels) - decay * weights
        squares += slope**2
        bias_squares += error.mean() ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        bias += 0.3 * error.mean() / np.sqrt(bias_squares)
    return weights, float(bias)


def score_toxicity(documents: DataFrame, model: WordModel, restorer: Restorer, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text): doc_id, held_out, score, predicted.

    Nothing but the text enters a score. Null and empty texts are scored as
    texts without words; repeated rows repeat their result; other columns are
    ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                scores = model.score(piece, restorer)
                yield batch_of(SCORED, {"doc_id": batch.column(0).slice(piece.first, len(piece)), "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out(scored.doc_id).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels table and the characters of all texts, and score the whole documents table."""
    documents = scan_table(spark, folder, "documents")
    restorer = Restorer(language_model(documents))
    return score_toxicity(documents, learn_toxicity(documents, scan_table(spark, folder, "labels"), restorer), restorer)
