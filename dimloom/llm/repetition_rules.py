"""Quality rules on text that repeats itself, from a suffix array over the words of each document.

The suffix array of a slice of documents is built by prefix doubling on word
classes that differ between documents, so repeats are found within a document
only. The longest common prefix with either neighbour in the array is the
length of the longest repeat that starts at a word; the union of those spans is
the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.text_arrays import TextSlice, batch_of, covered, mix, slices
from dimloom.sources.tables import scan_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_WINDOW_PERCENT = 30
MIN_REPEAT_WORDS = 5
MAX_COVERED_PERCENT = 35
MAX_REPEAT_WORDS = 100
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True

OUTPUT = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "covered_words": pa.int64(), "longest_repeat": pa.int64(), "kept": pa.bool_(),
}
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, covered_words long, longest_repeat long, kept boolean"
)


def suffix_ranks(classes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes of ``classes`` by their first 1, 2, 4, ... values; the last are all different.

    Equal values in ``ranks[k]`` mean equal prefixes of 2**k values. Only
    suffixes that still share their rank are sorted again.
    """
    n = len(classes)
    order = np.argsort(classes, kind="stable")
    ordered = classes[order]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, length = [rank], 1
    active = order[~(fresh & np.append(fresh[1:], True))]
    while len(active):
        rank = rank.copy()
        later = active + length
        second = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + second
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old, index = rank[active], np.arange(len(active))
        fresh = np.ones(len(active), dtype=bool)
        fresh[1:] = key[1:] != key[:-1]
        opens = np.ones(len(active), dtype=bool)
        opens[1:] = old[1:] != old[:-1]
        group, within = np.maximum.accumulate(np.where(fresh, index, 0)), np.maximum.accumulate(np.where(opens, index, 0))
        rank[active] = old + group - within
        levels.append(rank)
        active = active[~(fresh & np.append(fresh[1:], True))]
        length *= 2
    return levels


def longest_repeats(classes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere."""
    n = len(classes)
    best = np.zeros(n, dtype=np.int64)
    if n < 2:
        return best
    levels = suffix_ranks(classes)
    array = np.empty(n, dtype=np.int64)
    array[levels[-1]] = np.arange(n)
    left, right = array[:-1], array[1:]
    tied = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[tied], right[tied]
    common = np.zeros(len(tied), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.flatnonzero(np.maximum(a, b) < n)
        common[inside[levels[k][a[inside]] == levels[k][b[inside]]]] += 1 << k
    np.maximum.at(best, left, common)
    np.maximum.at(best, right, common)
    return best


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(piece: TextSlice) -> dict[str, np.ndarray]:
    """The counts of ``apply_rules`` for every document of a slice."""
    owners, n_words = piece.owners, np.diff(piece.word_offsets)
    classes = mix(piece.hashes() ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    repeat = longest_repeats(classes)

    def words_in(least: int) -> np.ndarray:
        at = np.flatnonzero(repeat >= least)
        return piece.word_sums(covered(at, repeat[at], len(repeat)))

    longest = np.zeros(len(piece), dtype=np.int64)
    np.maximum.at(longest, owners, repeat)
    first_bytes = (piece.data & 0xC0) != 0x80
    spaces = np.isin(piece.data, np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
    return {
        "n_words": n_words,
        "word_chars": piece.sums(first_bytes & ~spaces),
        "n_symbols": piece.sums(_IS_SYMBOL[piece.data]),
        "n_dup_lines": np.array([_duplicate_lines(piece.text(i)) for i in range(len(piece))], dtype=np.int64),
        "n_repeat_words": words_in(WINDOW_WORDS),
        "covered_words": words_in(MIN_REPEAT_WORDS),
        "longest_repeat": longest,
    }


def apply_rules(documents: DataFrame, max_covered_percent: int = MAX_COVERED_PERCENT, max_repeat_words: int = MAX_REPEAT_WORDS) -> DataFrame:
    """Judge every whole text of ``documents`` (doc_id, text) by how much it repeats itself.

    A document fails the base rules with fewer than 20 words, or when words in
    8-word windows that occur twice or more are over 30 percent. Of the others,
    one is kept if its repeated runs of 5 words or more cover at most
    ``max_covered_percent`` of the words and none is longer than
    ``max_repeat_words``. Each row is judged alone: repeated rows give repeated
    results, a null or empty text has no words and fails, other columns are
    ignored, and an empty table gives an empty result.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                found = measure(piece)
                n_words = found["n_words"]
                failed = (n_words < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_WINDOW_PERCENT * n_words)
                kept = ~failed & (100 * found["covered_words"] <= max_covered_percent * n_words) & (found["longest_repeat"] <= max_repeat_words)
                yield batch_of(OUTPUT, found | {"doc_id": batch.column(0).slice(piece.first, len(piece)), "base_failed": failed, "kept": kept})

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``apply_rules`` over the whole documents table."""
    return apply_rules(scan_table(spark, folder, "documents"))
