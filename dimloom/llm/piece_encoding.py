"""Encode whole documents into unigram pieces and decode them back without loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.text_arrays import TextSlice, batch_of, slices, with_leading_spaces
from dimloom.llm.unigram_pieces import PieceModel, default_model
from dimloom.sources.tables import scan_table

ENCODED = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_byte_tokens": pa.int64(), "token_ids": pa.list_(pa.int32()), "round_trip": pa.bool_()}
ENCODED_SCHEMA = "doc_id long, n_tokens long, n_byte_tokens long, token_ids array<int>, round_trip boolean"
SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 500_000


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[p]:offsets[p + 1]]`` of all picks, one after another, and their new offsets."""
    lengths = np.diff(offsets)[picks]
    ends = np.append(0, np.cumsum(lengths))
    return values[np.repeat(offsets[picks] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class SliceEncoder:
    """Encodes slices one after another and remembers the words it has segmented, up to a fixed number."""

    def __init__(self, model: PieceModel, remembered: int = REMEMBERED_WORDS):
        self.model, self.remembered = model, remembered
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids, self.offsets = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self.rows = np.zeros(0, dtype=np.int64)  # where the ids of each sorted key are

    def __call__(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of documents with leading spaces, one after another, and their offsets."""
        words = self.model.distinct_words(piece)
        if len(self.keys) > self.remembered:
            self._forget()
        at = np.searchsorted(self.keys, words.keys)
        new = np.flatnonzero(np.append(self.keys, 0)[at] != words.keys) if len(self.keys) else np.arange(len(words.keys))
        if len(new):
            ids, offsets = self.model.segment_all(words.texts(new))
            rows = len(self.offsets) - 1 + np.arange(len(new))
            self.ids, self.offsets = np.append(self.ids, ids), np.append(self.offsets, self.offsets[-1] + offsets[1:])
            self.keys, self.rows = np.insert(self.keys, at[new], words.keys[new]), np.insert(self.rows, at[new], rows)
        known = self.rows[np.searchsorted(self.keys, words.keys)]
        tokens, ends = gather(self.ids, self.offsets, known[words.picks])
        return tokens, ends[words.places]


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text of one document's ids: pieces joined, markers as spaces, without the one that marks the beginning."""
    return b"".join([model.piece_bytes[i] for i in ids])[1:].decode("utf-8", errors="replace")


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every whole text of ``documents`` (doc_id, text), with a check that they decode to the text.

    The segmentation is the one of highest total log score. Characters outside
    the vocabulary, and a literal space marker, are spelled in byte pieces, so
    every text survives the round trip. Null and empty texts have no tokens
    (null reads back as empty); repeated rows repeat their result and other
    columns are ignored.
    """
    model = PieceModel.load(model_path)
    byte_piece = np.zeros(len(model.scores), dtype=bool)
    byte_piece[model.byte_ids] = True
    spelled = np.frombuffer(b"".join(model.piece_bytes), dtype=np.uint8)
    spelled_at = np.append(0, np.cumsum([len(b) for b in model.piece_bytes]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_slice = SliceEncoder(model)
        for batch in batches:
            for piece in slices(batch.column(1), SLICE_BYTES):
                marked = with_leading_spaces(piece)
                tokens, offsets = encode_slice(marked)
                raw, ends = gather(spelled, spelled_at, tokens)
                same = [raw[ends[a] : ends[b]].tobytes() == marked.text(i) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))]
                in_bytes = np.append(0, np.cumsum(byte_piece[tokens]))[offsets]
                yield batch_of(ENCODED, {
                    "doc_id": batch.column(0).slice(piece.first, len(piece)), "n_tokens": np.diff(offsets), "n_byte_tokens": np.diff(in_bytes),
                    "token_ids": pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(tokens)), "round_trip": same,
                })

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of ``encoded`` (doc_id, token_ids); null ids give an empty text."""
    model = PieceModel.load(model_path)

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([decode(model, ids or []) for ids in batch.column(1).to_pylist()], type=pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(read_back, "doc_id long, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """``encode_documents`` over the whole documents table."""
    return encode_documents(scan_table(spark, folder, "documents"), default_model())
