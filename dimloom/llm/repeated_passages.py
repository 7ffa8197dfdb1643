"""Remove passages of 20 words or more that stand earlier in the corpus, exactly and without comparing documents.

1. Every window of 20 words has an anchor: the 8-word run inside it with the
   lowest hash, about one run in seven. Equal windows have equal anchors, so a
   window whose anchor occurs once in the corpus is new. Anchors are counted
   with partial aggregation; each document gets back the places of its own that
   are unique, and whether it is the first with its text.
2. Only the other windows are hashed whole. For each, the lowest document id is
   found, again by aggregation, and returned to that document.
3. A window that its document isn't first with is repeated, and so is a later
   one within a document; the words it covers go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.text_arrays import SpanHasher, TextSlice, batch_of, covered, mix, slices
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
LAST_ID = (1 << 63) - 1  # stands for a null id while documents are ordered
_TAG_BITS = 20

CLEANED = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}


def _windows(piece: TextSlice, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows within one document, and the places of their anchors."""
    n_runs = len(piece.starts) - ANCHOR_WORDS + 1
    choices = WINDOW_WORDS - ANCHOR_WORDS + 1
    if n_runs < choices:
        return np.zeros((2, 0), dtype=np.int64)
    at = np.arange(n_runs)
    runs = hasher.spans(at, at + ANCHOR_WORDS)
    size = n_runs - choices + 1
    lowest, place = runs[:size].copy(), np.zeros(size, dtype=np.int64)
    for k in range(1, choices):
        lower = runs[k : k + size] < lowest
        lowest[lower], place[lower] = runs[k : k + size][lower], k
    starts = np.flatnonzero(piece.owners[:size] == piece.owners[WINDOW_WORDS - 1 :])
    return starts, starts + place[starts]


def _tags(piece: TextSlice, hasher: SpanHasher) -> np.ndarray:
    """A short checksum of the words of every text, which tells rows with the same id but other words apart."""
    whole = hasher.spans(piece.word_offsets[:-1], piece.word_offsets[1:])
    return (whole >> np.uint64(64 - _TAG_BITS)).astype(np.int64)


def _places(piece: TextSlice, words: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Places of words within their documents, together with the checksum of the text."""
    owners = piece.owners[words]
    return (words - piece.word_offsets[owners]) << _TAG_BITS | tags[owners]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with its document and place; the hash of a whole text has a negative place."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for piece in slices(batch.column(1)):
            hasher, own = SpanHasher(piece.hashes()), ids[piece.first : piece.first + len(piece)]
            tags = _tags(piece, hasher)
            anchors = np.unique(_windows(piece, hasher)[1])
            whole = mix(hasher.spans(piece.word_offsets[:-1], piece.word_offsets[1:]) + np.uint64(1))
            yield pa.record_batch(
                [
                    pa.array(np.append(hasher.spans(anchors, anchors + ANCHOR_WORDS), whole).view(np.int64)),
                    pa.array(np.append(own[piece.owners[anchors]], own)),
                    pa.array(np.append(_places(piece, anchors, tags), tags - (1 << _TAG_BITS))),
                ],
                names=["anchor", "id", "place"],
            )


def _suspects(piece: TextSlice, hasher: SpanHasher, tags: np.ndarray, unique: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which documents are the first with their text, and the windows of those whose anchor isn't unique."""
    first = np.array([tag - (1 << _TAG_BITS) in places for tag, places in zip(tags.tolist(), unique, strict=True)], dtype=bool)
    starts, anchors = _windows(piece, hasher)
    mine = first[piece.owners[starts]]
    starts, anchors = starts[mine], anchors[mine]
    known = np.zeros(len(piece.starts) + 1, dtype=bool)
    for i, places in enumerate(unique):
        places = places[(places >= 0) & (places & ((1 << _TAG_BITS) - 1) == tags[i])] >> _TAG_BITS
        known[piece.word_offsets[i] + places] = True
    return first, starts[~known[anchors]]


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, dtype=np.int64) if x.as_py() is None else x.values.to_numpy() for x in column]


def _window_hashes(hasher: SpanHasher, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """96 bits for each window: at corpus scale 64 would confuse some."""
    more = SpanHasher(mix(words ^ np.uint64(0x5851F42D4C957F2D))).spans(starts, starts + WINDOW_WORDS)
    return hasher.spans(starts, starts + WINDOW_WORDS).view(np.int64), (more >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hash_suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, unique = batch.column(0).to_numpy(), _lists(batch.column(2))
        for piece in slices(batch.column(1)):
            words = piece.hashes()
            hasher = SpanHasher(words)
            _, starts = _suspects(piece, hasher, _tags(piece, hasher), unique[piece.first : piece.first + len(piece)])
            high, low = _window_hashes(hasher, words, starts)
            yield pa.record_batch([pa.array(high), pa.array(low), pa.array(ids[piece.first + piece.owners[starts]])], names=["high", "low", "id"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unique, firsts = _lists(batch.column(2)), _lists(batch.column(3))
        for piece in slices(batch.column(1)):
            words = piece.hashes()
            hasher = SpanHasher(words)
            own = slice(piece.first, piece.first + len(piece))
            is_first, starts = _suspects(piece, hasher, _tags(piece, hasher), unique[own])
            high, _ = _window_hashes(hasher, words, starts)
            repeated = np.ones(len(starts), dtype=bool)
            cuts = np.searchsorted(starts, piece.word_offsets)
            for i, places in enumerate(firsts[own]):
                a, b = cuts[i], cuts[i + 1]
                if len(places) and b > a:
                    hashes, at = np.unique(high[a:b], return_index=True)
                    repeated[a + at[np.isin(hashes, places)]] = False
            gone = covered(starts[repeated], np.full(int(repeated.sum()), WINDOW_WORDS), len(words))
            n_words = np.diff(piece.word_offsets)
            gone |= (~is_first & (n_words >= WINDOW_WORDS))[piece.owners]
            removed, digests = piece.word_sums(gone), []
            for i, n in enumerate(removed.tolist()):
                kept = piece.text(i).split()
                if n:
                    kept = [w for w, out in zip(kept, gone[piece.word_offsets[i] : piece.word_offsets[i + 1]].tolist(), strict=True) if not out]
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            ids = batch.column(0).slice(piece.first, len(piece))
            yield batch_of(CLEANED, {"doc_id": ids, "n_words": n_words, "n_removed": removed, "kept_sha256": digests})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every whole text of ``documents`` (doc_id, text) without passages that stand earlier.

    A window of 20 words is repeated when the same words also start in a
    document with a smaller id, or earlier in the same one. Windows are judged
    on the texts as given. Returns doc_id, n_words, n_removed and the SHA-256 of
    the words left, joined by single spaces.

    A null or empty text has no words. A null id comes after all others. Rows
    with the same id are the same place in the corpus: they don't make each
    other's words repeated. Other columns are ignored, and an empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text")
    anchors = texts.mapInArrow(_find_anchors, "anchor long, id long, place long").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("place").alias("place"),
    )
    path = run_dir(spark, "unique-anchors")
    anchors.where((F.col("n") == 1) | (F.col("place") < 0)).groupBy("id").agg(F.collect_list("place").alias("unique_places")).write.parquet(path)
    told = texts.join(spark.read.parquet(path), "id", "left")
    windows = told.select("id", "text", "unique_places").mapInArrow(_hash_suspects, "high long, low int, id long")
    firsts = windows.groupBy("high", "low").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("high").alias("first_with"))
    cleaned = told.join(firsts, "id", "left").select("id", "text", "unique_places", "first_with")
    cleaned = cleaned.mapInArrow(_clean, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``remove_repeats`` over the whole documents table."""
    return remove_repeats(scan_table(spark, folder, "documents"))
