"""Whole texts as byte arrays: word boundaries, word hashes and per-document sums.

Operators that look at every word of a corpus work on slices of about a
megabyte: one UTF-8 buffer with the offsets of its documents. Words are the
maximal runs of bytes other than space and the ASCII controls 9 to 13, so
multi-byte characters are never split. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[list(SPACES)] = False
_EDGE_MARK = np.zeros(256, dtype=bool)
_EDGE_MARK[list(b".,;:!?*#$%&|<>\"'()[]{}-_")] = True
_MULTIPLIER = 0x9E3779B97F4A7C1B
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SHIFT = np.uint64(32)

# A random odd weight for every byte; the folded table gives A-Z the weights of a-z.
BYTE_WEIGHTS = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_WEIGHTS = BYTE_WEIGHTS.copy()
FOLDED_WEIGHTS[ord("A") : ord("Z") + 1] = BYTE_WEIGHTS[ord("a") : ord("z") + 1]

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, factor in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    out = values ^ (values >> _SHIFT)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> _SHIFT
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> _SHIFT
    return out


class SpanHasher:
    """Hashes of any spans of one value sequence from a single prefix sum."""

    def __init__(self, values: np.ndarray):
        up, self.down = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


@dataclass
class TextSlice:
    """Some consecutive documents: ``offsets[i]:offsets[i + 1]`` of ``data`` is document ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = _WORD_BYTE[self.data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        begins[cuts] = inside[cuts]
        finishes[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(begins), np.flatnonzero(finishes) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of every word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """One past the last byte of every word."""
        return self._edges[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words ``word_offsets[i]:word_offsets[i + 1]`` belong to document i."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The document of every word."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def hashes(self, weights: np.ndarray = BYTE_WEIGHTS) -> np.ndarray:
        """A 64-bit hash of every word."""
        return SpanHasher(weights[self.data]).spans(self.starts, self.ends)

    def trimmed(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words without up to three marks at either side."""
        starts, ends = self.starts.copy(), self.ends.copy()
        for _ in range(3 if len(starts) else 0):
            ends -= (ends > starts) & _EDGE_MARK[self.data[ends - 1]]
            starts += (ends > starts) & _EDGE_MARK[self.data[np.minimum(starts, len(self.data) - 1)]]
        return starts, ends

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per document, the sum of a value given for every byte."""
        return _sums(flags, self.offsets)

    def word_sums(self, flags: np.ndarray) -> np.ndarray:
        """Per document, the sum of a value given for every word."""
        return _sums(flags, self.word_offsets)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def lower_latin(data: np.ndarray) -> np.ndarray:
    """The bytes of a text with A-Z and the accented capitals of Latin-1 in lower case."""
    after_lead = np.append(False, data[:-1] == 0xC3)
    capital = ((data >= ord("A")) & (data <= ord("Z"))) | (after_lead & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))
    return data + capital.astype(np.uint8) * np.uint8(32)


def with_leading_spaces(piece: TextSlice) -> TextSlice:
    """The same documents, each with a space before its text unless it is empty."""
    filled = (np.diff(piece.offsets) > 0).astype(np.int64)
    offsets = piece.offsets + np.append(0, np.cumsum(filled))
    own = np.ones(offsets[-1], dtype=bool)
    own[offsets[:-1][filled > 0]] = False
    data = np.full(offsets[-1], ord(" "), dtype=np.uint8)
    data[own] = piece.data
    return TextSlice(piece.first, offsets, data)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    totals = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of strings into slices of about ``limit`` bytes, one document at least; null reads as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield TextSlice(row, offsets[row : last + 1] - offsets[row], data[offsets[row] : offsets[last]])
        row = last


def set_sizes(keys: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Per owner, the number of its distinct keys."""
    distinct = np.unique(mix(keys ^ mix(owners.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    return np.bincount(owners[distinct], minlength=n)


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the given spans."""
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def batch_of(schema: dict[str, pa.DataType], columns: dict[str, object]) -> pa.RecordBatch:
    """A record batch with the columns of ``schema`` in order."""
    return pa.record_batch([c if isinstance(c := columns[k], pa.Array) else pa.array(c, type=t) for k, t in schema.items()], names=list(schema))
