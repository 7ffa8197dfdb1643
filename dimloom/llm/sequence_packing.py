"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length matters for the packing, so the plan is
made from that table alone: at most as many rows as a sequence has tokens,
however large the corpus. The plan first fixes sequences that dominate: no other
choice for their longest piece can do better. Best fit in falling length places
what is left. Pieces then take their places by their number among the pieces of
equal length, which is counted per task and added up over tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm.connected_groups import stored
from dimloom.llm.text_arrays import TextSlice, slices
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Words whose tokens a task remembers at a time.
KNOWN_WORDS = 1 << 20

#: Words that are split here. The sharp s is not among them: the tokenizer takes it for a mark.
LATIN_WORD = re.compile("[!-&(-~À-ÖØ-Þà-öø-ÿ]+")
WORD_PARTS = re.compile("[a-zà-öø-ÿ]+|[0-9]|[^a-zà-öø-ÿ0-9]+")
#: Byte-level vocabularies write bytes that don't print as the letters from U+0100 on, in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens:
    """Token ids of whole texts, with each distinct word and each distinct part of one tokenized once.

    Made for vocabularies that ignore case and split words into runs of letters,
    single digits and runs of marks. Words of Latin letters, digits and marks are
    split here; all others go through the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.parts: dict[str, bytes] = {}
        self.ids, self.ends = array("I", [END_OF_DOCUMENT]), array("q", [0, 1])

    def _part(self, text: str) -> bytes:
        letters = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.parts[text] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids

    def _tokens(self, word: str) -> bytes:
        if LATIN_WORD.fullmatch(word) and "<|" not in word:
            word = word.lower()
            if word.isalpha():
                return self.parts.get(word) or self._part(word)
            return b"".join([self.parts.get(p) or self._part(p) for p in WORD_PARTS.findall(word)])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def of(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in a row, each with its end mark, and where each document begins."""
        keys, first, places = np.unique(piece.hashes(), return_index=True, return_inverse=True)
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        keys, starts, ends, data = keys.tolist(), piece.starts[first].tolist(), piece.ends[first].tolist(), piece.data.tobytes()
        for key, start, end in zip(keys, starts, ends, strict=True):
            if key not in self.places:
                self.places[key] = len(self.ends) - 1
                self.ids.frombytes(self._tokens(data[start:end].decode()))
                self.ends.append(len(self.ids))
        known = np.append(np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys)), 0)
        order = known[np.insert(places, piece.word_offsets[1:], len(keys))]
        begins = np.frombuffer(self.ends, dtype=np.int64)
        sizes = np.diff(begins)[order]
        steps = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(self.ids, dtype=np.uint32)[np.repeat(begins[order] - steps[:-1], sizes) + np.arange(steps[-1])]
        return ids, steps[piece.word_offsets + np.arange(len(piece) + 1)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for each Python worker, so that its next task knows the words of the ones before."""
    return WordTokens(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut ``documents`` (doc_id, text) into pieces of at most ``capacity`` tokens; only longer documents are cut.

    Returns doc_id, piece, start, length, ids_crc32 and, with ``keep_ids``, ids;
    ``task`` and ``place`` number the pieces of equal length within a task. A null
    or empty text is one piece that holds the end mark.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long" + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch.column(1)):
                ids, offsets = tokens.of(piece)
                sizes = np.diff(offsets)
                parts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(piece)), parts)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                length = np.minimum(sizes[owner] - number * capacity, capacity)
                begin = offsets[owner] + number * capacity
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(owner), dtype=np.int64)
                place[order] = seen[ranked] + np.arange(len(owner)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=capacity + 1)
                out = [batch.column(0).slice(piece.first, len(piece)).take(pa.array(owner)), pa.array(number, type=pa.int32()), pa.array(number * capacity), pa.array(length),
                       pa.array(sums, type=pa.int64()), pa.array(np.full(len(owner), task), type=pa.int32()), pa.array(place)]
                if keep_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), type=pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.record_batch(out, names=[c.split()[0] for c in columns.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


@dataclass
class Sequences:
    """``count`` sequences with the same pieces, given as (length, how many), and ``room`` tokens left in each."""

    count: int
    room: int
    pieces: tuple[tuple[int, int], ...]


def _dominating(counts: np.ndarray, longest: int, capacity: int) -> list[int] | None:
    """Lengths that are the best company for a piece of length ``longest``, whatever else is packed; None if none is surely best.

    A choice is surely best when each other choice fits, piece by piece or
    several into one, into the room that its pieces take.
    """
    room, left = capacity - longest, counts.copy()
    left[longest] -= 1
    lengths = np.flatnonzero(left[: room + 1])
    if not len(lengths):
        return []
    largest = int(lengths[-1])
    smallest = np.repeat(lengths[:3], np.minimum(left[lengths[:3]], 3))[:3]
    if largest == room or len(smallest) == 1 or smallest[:2].sum() > room:
        return [largest]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more pieces fit: compare the largest one with the fullest pair.
    partner = np.searchsorted(lengths, np.minimum(room - lengths, lengths), side="right") - 1
    partner -= (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    fits = partner >= 0
    pairs = lengths[fits] + lengths[partner[fits]]
    if not len(pairs) or pairs.max() <= largest:
        return [largest]
    second = partner[-1]
    if second < 0:
        return None
    above = np.repeat(lengths[second + 1 :][:2], np.minimum(left[lengths[second + 1 :][:2]], 2))[:2]
    if len(above) < 2 or above.sum() > room:
        return [largest, int(lengths[second])]
    return None


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[Sequences]:
    """Sequences for ``counts[n]`` pieces of each length n: dominating ones first, then best fit for the rest."""
    counts, plan = counts.copy(), []
    changed = True
    while changed:
        changed = False
        for longest in np.flatnonzero(counts)[::-1].tolist():
            while counts[longest]:
                company = _dominating(counts, longest, capacity)
                if company is None:
                    break
                kinds, each = np.unique([longest, *company], return_counts=True)
                # What is taken away leaves fewer other choices, so the same choice stays best while it lasts.
                times = int((counts[kinds] // each).min())
                counts[kinds] -= times * each
                plan.append(Sequences(times, capacity - int(kinds @ each), tuple(zip(kinds.tolist(), each.tolist(), strict=True))))
                changed = True

    open_by_room: dict[int, list[Sequences]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_by_room if r >= length), default=None)
            group = open_by_room[room].pop() if room is not None else Sequences(left, capacity, ())
            if room is not None and not open_by_room[room]:
                del open_by_room[room]
            # A sequence stays the tightest one until no further piece of this length fits.
            each = min(group.room // length, left)
            filled = min(group.count, left // each)
            if room is not None and filled < group.count:
                open_by_room.setdefault(room, []).append(Sequences(group.count - filled, group.room, group.pieces))
            open_by_room.setdefault(group.room - each * length, []).append(Sequences(filled, group.room - each * length, (*group.pieces, (length, each))))
            left -= filled * each
    return plan + [group for groups in open_by_room.values() for group in groups]


def _runs(plan: list[Sequences], capacity: int) -> np.ndarray:
    """Rows (length, first number, pieces a sequence, first sequence, offset) in that order, for looking up a piece's place."""
    rows, used, first = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for group in plan:
        offset = 0
        for length, each in group.pieces:
            rows.append((length, used[length], each, first, offset))
            used[length] += group.count * each
            offset += length * each
        first += group.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (length, task, place and any other columns).

    Sequences have no gaps. An empty table gives an empty result.
    """
    sizes = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), f"{folder}/sizes")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length up to the capacity
        counts[length] = n
    runs = _runs(plan_sequences(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("place")).drop("task", "place", "before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            _, begins, each, first, offset = runs[np.searchsorted(keys, length << 48 | number, side="right") - 1].T
            sequence, within = np.divmod(number - begins, each)
            rest = batch.drop_columns(["number"])
            yield pa.record_batch([*rest.columns, pa.array(first + sequence), pa.array(offset + within * length)], names=[*rest.schema.names, "sequence_id", "offset"])

    kept = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, kept)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place the tokens of ``documents`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset and, with ``keep_ids``, ids. Each row of ``documents``
    counts by itself, also repeated ones and those without a doc_id. Other
    columns are ignored.
    """
    folder = run_dir(documents.sparkSession, "packing")
    pieces = stored(token_pieces(documents, tokenizer or default_tokenizer(), capacity, keep_ids), f"{folder}/pieces")
    placed = place_pieces(pieces, folder, capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if keep_ids else []))


def training_sequences(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id, input_ids, and where each piece begins (``starts``)."""
    placed = pack_documents(documents, tokenizer, capacity, keep_ids=True)
    gathered = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return gathered.select("sequence_id", F.flatten("parts.ids").alias("input_ids"), F.col("parts.offset").alias("starts"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """``pack_documents`` over the whole documents table."""
    return pack_documents(scan_table(spark, folder, "documents"))
