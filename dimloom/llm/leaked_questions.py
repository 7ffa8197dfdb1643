"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Words become a template: numbers, units after numbers, and names are replaced by
typed placeholders. Windows of the benchmark's templates are hash-joined with
those of the documents. Where most windows of a question are found, or a long
run of its words without a gap, the values behind its placeholders are compared:
a rewritten question puts one new value wherever one old value stood.

Questions without a usable window, as they are short or mostly numbers, are
looked for as they stand, by their whole sequence of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.text_arrays import BYTE_WEIGHTS, SpanHasher, TextSlice, batch_of, lower_latin, slices
from dimloom.sources.tables import scan_table

WINDOW_WORDS = 5
MIN_OVERLAP = 0.8
#: An excerpt of so many words in a row counts whatever its share of the question.
EXCERPT_WORDS = 13
#: One or two words alone are ordinary language and no question.
MIN_WHOLE_WORDS = 3
MIN_LITERAL_WORDS = 2
BLOCK_BYTES = 32 << 20
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents "
    "dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts"
).split()

_DIGIT, _UPPER, _LOWER = np.zeros((3, 256), dtype=bool)
_DIGIT[48:58], _UPPER[65:91], _LOWER[97:123] = True, True, True
_LOWER[128:] = True
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
LEAKS = {"doc_id": pa.int64(), "item_id": pa.int64(), "overlap": pa.float64(), "n_slots": pa.int64(), "n_changed_slots": pa.int64()}
LEAKS_SCHEMA = "doc_id long, item_id long, overlap double, n_slots long, n_changed_slots long"


def _word_hashes(words: list[str]) -> np.ndarray:
    joined = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return SpanHasher(BYTE_WEIGHTS[joined]).spans(np.append(0, ends[:-1]), ends)


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


def template(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For every word its hash in the template, and the hash of the word itself."""
    data, (starts, ends) = piece.data, piece.trimmed()
    values = SpanHasher(BYTE_WEIGHTS[lower_latin(data)]).spans(starts, ends)
    if not len(values):
        return values, values
    first, second = data[np.minimum(starts, len(data) - 1)], data[np.minimum(starts + 1, np.maximum(ends - 1, 0))]
    number = _DIGIT[first] & (ends > starts)
    after_number = np.append(False, number[:-1])
    unit = after_number & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, values), len(UNITS) - 1)] == values)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = np.isin(data[piece.ends[:-1] - 1], np.frombuffer(b".!?:", dtype=np.uint8)) | (data[piece.starts[1:] - 1] == ord("\n"))
    opens[piece.word_offsets[:-1][np.diff(piece.word_offsets) > 0]] = True
    name = _UPPER[first] & _LOWER[second] & ~opens
    return np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, values))), values


def template_windows(piece: TextSlice, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window within one document that has enough literal words."""
    starts = np.arange(len(shape) - WINDOW_WORDS + 1)
    if len(starts) < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    literal = np.append(0, np.cumsum(shape > NAME))
    starts = starts[(piece.owners[starts] == piece.owners[starts + WINDOW_WORDS - 1]) & (literal[starts + WINDOW_WORDS] - literal[starts] >= MIN_LITERAL_WORDS)]
    return starts, SpanHasher(shape).spans(starts, starts + WINDOW_WORDS)


def exact_words(piece: TextSlice, values: np.ndarray) -> SpanHasher:
    """Words as they are compared without placeholders: marks around them don't count, but a word of marks does."""
    starts, ends = piece.trimmed()
    return SpanHasher(np.where(ends > starts, values, piece.hashes()))


def longest_runs(pair: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each window found, the most words without a gap that its document and question share anywhere.

    Windows belong to one run if they keep their distance and overlap or touch.
    """
    shift = place - start
    order = np.lexsort((start, shift, pair))
    pair, shift, start = pair[order], shift[order], start[order]
    breaks = (np.diff(pair) != 0) | (np.diff(shift) != 0) | (np.diff(start) > WINDOW_WORDS)
    first = np.append(0, np.flatnonzero(breaks) + 1)
    last = np.append(first[1:], len(start)) - 1
    words = start[last] - start[first] + WINDOW_WORDS
    pairs = np.append(0, np.flatnonzero(np.diff(pair[first])) + 1)
    longest = np.repeat(np.maximum.reduceat(words, pairs), np.diff(np.append(first[pairs], len(start))))
    out = np.empty_like(longest)
    out[order] = longest
    return out


class Questions:
    """Template windows of some benchmark items, ready to be looked up."""

    def __init__(self, item_ids: np.ndarray, texts: list[str]):
        (items,) = list(slices(pa.array(texts, type=pa.string()), 1 << 60)) or [TextSlice(0, np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8))]
        self.item_ids = item_ids
        self.shape, self.values = template(items)
        starts, hashes = template_windows(items, self.shape)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.owners = hashes[order], starts[order], items.owners[starts[order]]
        self.sizes = np.bincount(self.owners, minlength=len(item_ids))
        self.near = np.zeros(1 << 20, dtype=bool)
        self.near[self.hashes >> np.uint64(44)] = True
        self._index_whole(items)

    def _index_whole(self, items: TextSlice) -> None:
        """Index the items that have no window by their first words, five at most, and by all of them."""
        lengths = np.diff(items.word_offsets)
        whole = np.flatnonzero((self.sizes == 0) & (lengths >= MIN_WHOLE_WORDS))
        words, first = exact_words(items, self.values), items.word_offsets[whole]
        self.whole = {}
        for opening in range(MIN_WHOLE_WORDS, WINDOW_WORDS + 1):
            own = np.minimum(lengths[whole], WINDOW_WORDS) == opening
            if own.any():
                keys = words.spans(first[own], first[own] + opening)
                order = np.argsort(keys, kind="stable")
                item = whole[own][order]
                self.whole[opening] = keys[order], item, lengths[item], words.spans(first[own][order], first[own][order] + lengths[item])

    def _found_whole(self, piece: TextSlice, values: np.ndarray) -> list[tuple[int, int, float, int, int]]:
        """``found_in`` for the items that have no window."""
        words, found = exact_words(piece, values) if self.whole else None, set()
        for opening, (keys, item, length, full) in self.whole.items():
            at = np.arange(max(len(values) - opening + 1, 0))
            hashes = words.spans(at, at + opening)
            low, high = (np.searchsorted(keys, hashes, side=side) for side in ("left", "right"))
            for k in range(int((high - low).max(initial=0))):
                here = np.flatnonzero(low + k < high)
                which, begin = low[here] + k, at[here]
                end = begin + length[which]
                inside = end <= piece.word_offsets[piece.owners[begin] + 1]
                which, begin, end = which[inside], begin[inside], end[inside]
                same = words.spans(begin, end) == full[which]
                found |= set(zip(piece.owners[begin[same]].tolist(), item[which[same]].tolist(), strict=True))
        return [(document, item, 1.0, 0, 0) for document, item in sorted(found)]

    def found_in(self, piece: TextSlice, least: float) -> list[tuple[int, int, float, int, int]]:
        """Document, item, overlap, slots and changed slots of every question found in a slice."""
        shape, values = template(piece)
        at, hashes = template_windows(piece, shape)
        maybe = np.flatnonzero(self.near[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side=side) for side in ("left", "right"))
        counts = high - low
        rows = self._found_whole(piece, values)
        if not counts.sum():
            return rows
        place = np.repeat(at[maybe], counts)
        window = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        pair = piece.owners[place] * len(self.item_ids) + self.owners[window]
        order = np.argsort(pair, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(pair[order])) + 1)
        runs = longest_runs(pair, place, self.starts[window])
        for group in groups:
            document, item = divmod(int(pair[group[0]]), len(self.item_ids))
            overlap = len(np.unique(window[group])) / self.sizes[item]
            if overlap >= least or runs[group[0]] >= EXCERPT_WORDS:
                n_slots, n_changed, consistent = self._slots(place[group], self.starts[window[group]], values)
                if consistent:
                    rows.append((document, item, float(overlap), n_slots, n_changed))
        return rows

    def _slots(self, places: np.ndarray, starts: np.ndarray, values: np.ndarray) -> tuple[int, int, bool]:
        """Placeholders seen, those with another value, and whether equal old values have equal new ones in most places."""
        steps = np.arange(WINDOW_WORDS)
        there, here = (places[:, None] + steps).ravel(), (starts[:, None] + steps).ravel()
        slot = self.shape[here] <= NAME
        seen = {(int(t - h), int(h)): (int(self.values[h]), int(values[t])) for t, h in zip(there[slot], here[slot], strict=True)}
        mapped: dict[tuple[int, int], set[int]] = {}
        for (shift, _), (old, new) in seen.items():
            mapped.setdefault((shift, old), set()).add(new)
        conflicts = sum(len(new) > 1 for new in mapped.values())
        return len({h for _, h in seen}), len({h for (_, h), (old, new) in seen.items() if old != new}), conflicts * 5 <= len(mapped)


def question_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Questions]:
    """The benchmark in blocks of bounded size; one block unless it is large."""
    usable = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes)
    for k in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().orderBy("item_id", "text").toArrow()
        yield Questions(rows["item_id"].to_numpy(), rows["text"].to_pylist())


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Questions of ``benchmark`` (item_id, text) found in whole texts of ``documents`` (doc_id, text), a row for each pair.

    A question counts as found with ``min_overlap`` of its five-word template
    windows, or with an excerpt of 13 words in a row. One without a window that
    has two literal words, such as a short or numeric one, must stand there word
    for word; questions of one or two words are not looked for. Null and empty texts match nothing, repeated rows repeat their
    result, other columns are ignored, and an empty benchmark finds nothing.
    Large benchmarks are compared block by block, each with all documents.
    """
    found = documents.sparkSession.createDataFrame([], LEAKS_SCHEMA)
    for questions in question_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], questions=questions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for piece in slices(batch.column(1)):
                    rows = questions.found_in(piece, min_overlap)
                    if rows:
                        document, item, overlap, n_slots, n_changed = zip(*rows, strict=True)
                        yield batch_of(LEAKS, {
                            "doc_id": ids.take(pa.array([piece.first + d for d in document])), "item_id": questions.item_ids[list(item)],
                            "overlap": overlap, "n_slots": n_slots, "n_changed_slots": n_changed,
                        })

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search, LEAKS_SCHEMA))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``documents`` without the rows whose text holds a question, as ``find_leaks`` tells; all columns are kept.

    Null and empty texts hold none and stay, and so do repeated rows without one.
    """
    at = documents.columns.index("text")
    for questions in question_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], questions=questions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for piece in slices(batch.column(at)):
                    keep[[piece.first + row[0] for row in questions.found_in(piece, min_overlap)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``find_leaks`` of the benchmark table over the whole documents table."""
    return find_leaks(scan_table(spark, folder, "documents"), scan_table(spark, folder, "benchmark"))
