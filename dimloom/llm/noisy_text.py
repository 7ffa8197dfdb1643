"""Read disguised words: a character language model chooses among the letters that symbols may stand for.

A disguised word is a noisy signal of a plain one: digits and symbols replace
letters, separators are put between letters, and letters are repeated. Every
observed character offers some readings, each with a cost; Viterbi finds the
reading with the highest total of language-model and channel log probability.
A single space between letters may be a separator or the end of a word, so a
whole sentence of spaced-out letters is read as words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.text_arrays import TextSlice, slices

# What a character may stand for besides itself; an empty reading drops it.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "(": "c", "*": "", ".": "", "-": "", "_": "", " ": "", "#": "", "'": "", ",": "",
}
SUBSTITUTION, DROPPED, DROPPED_LETTER, REPEATED, DOUBLED = -1.0, -0.5, -6.0, -0.3, -4.0
BOUNDARY, OTHER = 0, 27  # classes of the language model: 1 to 26 are letters, other bytes share the rest
N_CLASSES = 32
#: Results are remembered for this many disguised words of up to so many characters; longer ones are read anew each time.
REMEMBERED, REMEMBERED_CHARS = 100_000, 64
LONG_RUN = re.compile(r"(\S)\1{3,}")
WIDE_GAP = re.compile(r"\s{2,}")

_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[128:] = OTHER + np.arange(128) % (N_CLASSES - OTHER)
for _i in range(26):
    _CLASS[[ord("a") + _i, ord("A") + _i]] = _i + 1

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_STANDS_IN = np.zeros(256, dtype=bool)
_STANDS_IN[[ord(c) for c, letters in READINGS.items() if letters]] = True
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[ord(c) for c, letters in READINGS.items() if not letters and c != " "]] = True


def count_trigrams(documents: DataFrame) -> DataFrame:
    """How often each three character classes follow each other in all texts: ``code``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_CLASSES**3, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch.column(0)):
                kinds = _CLASS[piece.data]
                if len(kinds) > 2:
                    totals += np.bincount((kinds[:-2] * N_CLASSES + kinds[1:-1]) * N_CLASSES + kinds[2:], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], names=["code", "n"])

    return documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def language_model(documents: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, from all texts; at most ``N_CLASSES`` cubed numbers."""
    counts = np.full(N_CLASSES**3, 0.1)
    rows = count_trigrams(documents).toPandas()
    counts[rows["code"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=np.int64)
    counts = counts.reshape(N_CLASSES, N_CLASSES, N_CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Restores disguised words under a language model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self._remembered = lru_cache(maxsize=REMEMBERED)(self._restore)

    def __reduce__(self):
        return Restorer, (np.array(self.model),)

    def restore(self, observed: str) -> str:
        """The most likely plain text behind ``observed``: a word, or several with a space between them.

        Takes time in proportion to the length. More than three equal characters
        in a row say no more than three, and a wide gap always ends a word.
        """
        observed = WIDE_GAP.sub("\n", LONG_RUN.sub(r"\1\1\1", observed.lower().strip()))
        return (self._remembered if len(observed) <= REMEMBERED_CHARS else self._restore)(observed)

    def _restore(self, observed: str) -> str:
        model = self.model
        # A state is the last two letters; it has its best score and the letters so far, last one first.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(BOUNDARY, BOUNDARY): (0.0, None)}
        for place, character in enumerate(observed):
            collapse = REPEATED if character * 3 in observed[max(0, place - 2) : place + 3] else DOUBLED
            own = ord(character) - 96 if "a" <= character <= "z" else 0
            readings = [(own, 0.0)] if own else [(ord(c) - 96, SUBSTITUTION) for c in READINGS.get(character, "")]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, letters) in states.items():
                moves = [((b, c), score + cost + model[a][b][c], (letters, c)) for c, cost in readings]
                if character in " \n" and b != BOUNDARY:
                    moves.append(((b, BOUNDARY), score + model[a][b][BOUNDARY], (letters, BOUNDARY)))
                if not own and (character != "\n" or b == BOUNDARY):
                    moves.append(((a, b), score + (DROPPED_LETTER if readings else DROPPED), letters))
                if any(c == b for c, _ in readings):
                    moves.append(((a, b), score + collapse, letters))
                for state, total, trail in moves:
                    if state not in after or total > after[state][0]:
                        after[state] = (total, trail)
            states = after
        last = max(states, key=lambda pair: states[pair][0] + model[pair[0]][pair[1]][BOUNDARY])
        letters = states[last][1]
        read = []
        while letters:
            letters, c = letters
            read.append(chr(96 + c) if c else " ")
        return "".join(reversed(read)).strip()

    def disguised(self, piece: TextSlice) -> tuple[list[str], np.ndarray]:
        """Restored forms of the words of a slice that look disguised, and their documents."""
        starts, ends, data = piece.starts, piece.ends, piece.data

        def inside(flags: np.ndarray) -> np.ndarray:
            totals = np.append(0, np.cumsum(flags, dtype=np.int32))
            return totals[ends] - totals[starts]

        letters, length = _LETTER[data], ends - starts
        n_letters = inside(letters)
        between = np.zeros(len(data), dtype=bool)
        between[1:-1] = (_STANDS_IN | _SEPARATOR)[data[1:-1]] & letters[2:] & ~np.isin(data[1:-1], [ord("'"), ord(",")])
        leading = np.zeros(len(data), dtype=bool)
        leading[:-1] = _STANDS_IN[data[:-1]] & letters[1:]
        trebled = np.zeros(len(data), dtype=bool)
        trebled[2:] = letters[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        odd = (inside(between | leading | trebled) > 0) & (n_letters >= 2)
        found = [(i, bytes(data[starts[i] : ends[i]])) for i in np.flatnonzero(odd).tolist()]

        # Letters written one by one: at least four words in a row of one letter or stand-in each.
        single = (n_letters + inside(_STANDS_IN[data]) == 1) & (length <= 2)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], single.astype(np.int8), [0]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= 4 and piece.owners[a] == piece.owners[b - 1]:
                found.append((a, bytes(data[starts[a] : ends[b - 1]])))
        words, owners = [], []
        for i, text in found:
            read = self.restore(text.decode("utf-8", errors="ignore").rstrip(".,;:!?*#$%&")).split()
            words += read
            owners += [piece.owners[i]] * len(read)
        return words, np.array(owners, dtype=np.int64)
