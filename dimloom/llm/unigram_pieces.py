"""A unigram piece vocabulary: scores, a double-array trie, and the best segmentation of words.

A vocabulary is read from a SentencePiece model file. Unigram files hold log
probabilities. Files of merge-based vocabularies hold the rank of each piece;
Zipf's law turns a rank r into the log probability of a piece, -log(r + 1) up
to a constant that every piece shares.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from dimloom.llm.text_arrays import BYTE_WEIGHTS, SpanHasher, TextSlice

UNKNOWN_PENALTY = 10.0
LONG_WORD = 48
SEARCH_BLOCK = 256
SPACE_MARKER = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
NORMAL, UNIGRAM = 1, 1


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class DoubleArray:
    """A trie in two arrays: from state s, code c leads to base[s] + c if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, keys: dict[tuple[int, ...], int]) -> DoubleArray:
        """``keys`` maps code sequences (codes from 1) to piece ids."""
        children: dict[tuple[int, ...], list[int]] = defaultdict(list)
        seen = {()}
        for key in sorted(keys):
            for end in range(1, len(key) + 1):
                if key[:end] not in seen:
                    seen.add(key[:end])
                    children[key[: end - 1]].append(key[end - 1])
        widest = max(codes[-1] for codes in children.values())
        taken = np.zeros(8 * len(seen) + 4 * widest + 2 * SEARCH_BLOCK, dtype=bool)
        taken[0], slots, lowest = True, {}, 1
        # The widest branches go first, each to the first slot found where the places of all its children are free.
        for prefix in sorted((p for p in children if len(children[p]) > 1), key=lambda p: -len(children[p])):
            codes = np.array(children[prefix])
            slot = max(lowest - children[prefix][0], 0)
            while True:
                free = slot + np.flatnonzero(~taken[slot + codes[0] : slot + codes[0] + SEARCH_BLOCK])
                fits = free[~taken[free[:, None] + codes].any(axis=1)]
                if len(fits):
                    break
                slot += SEARCH_BLOCK
                lowest = slot + children[prefix][0]
            slots[prefix] = int(fits[0])
            taken[fits[0] + codes] = True
        single = [p for p in children if len(children[p]) == 1]
        for prefix, place in zip(single, (widest + np.flatnonzero(~taken[widest:])).tolist(), strict=False):
            slots[prefix] = place - children[prefix][0]
            taken[place] = True
        size = int(np.flatnonzero(taken)[-1]) + widest + 2
        base, check, piece = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
        states = {(): 0}
        for key in sorted(seen - {()}, key=len):
            parent = states[key[:-1]]
            states[key] = base[parent] = slots[key[:-1]]
            states[key] += key[-1]
            check[states[key]] = parent
        for key, i in keys.items():
            piece[states[key]] = i
        return cls(base, check, piece)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Next states, -1 where the trie has no such branch; codes of 0 lead nowhere."""
        after = self.base[states] + codes
        return np.where((self.check[after] == states) & (codes > 0) & (states >= 0), after, -1)


@dataclass
class DistinctWords:
    """Distinct words of a slice by their place in ``data``, ordered by hash.

    ``picks`` tells which of them stands at each place of the slice, and
    document i has the places ``places[i]:places[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    picks: np.ndarray
    places: np.ndarray

    def texts(self, chosen: np.ndarray | slice = slice(None)) -> list[str]:
        text = self.data.tobytes()
        return [text[a:b].decode() for a, b in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist(), strict=True)]


class PieceModel:
    """Pieces with log scores, and the segmentation of a word with the highest total score.

    Spaces belong to the word that follows them. A character without a piece of
    its own is spelled as the byte pieces of its UTF-8 form, at the cost of the
    rarest piece and a penalty.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        """``pieces``: text (with plain spaces) to id and log score; ``byte_ids``: the ids of the 256 byte pieces."""
        self.byte_ids = byte_ids
        size = 1 + max([i for i, _ in pieces.values()] + byte_ids)
        self.scores = np.zeros(size)
        for i, score in pieces.values():
            self.scores[i] = score
        self.unknown_score = min(score for _, score in pieces.values()) - UNKNOWN_PENALTY
        uses = Counter(c for text in pieces for c in text)
        alphabet = sorted(uses, key=lambda c: (-uses[c], c))  # small codes for frequent characters pack the trie
        self.codes = np.zeros(ord(max(alphabet)) + 2, dtype=np.int32)
        self.codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.own_piece = np.zeros(len(self.codes), dtype=bool)
        self.own_piece[[ord(c) for c in alphabet if c in pieces]] = True
        self.trie = DoubleArray.build({tuple(self.codes[[ord(c) for c in text]].tolist()): i for text, (i, _) in pieces.items()})
        self.longest = max(map(len, pieces))
        if any(" " in text.lstrip(" ") for text in pieces):
            raise ValueError("pieces that go on after a space inside them can't be found word by word")
        spelled = {i: text.encode() for text, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.piece_bytes = [spelled.get(i, b"") for i in range(size)]
        self.newline_alone = not any("\n" in text for text in pieces)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        ranked = proto.trainer_spec.model_type != UNIGRAM
        normal = {p.piece.replace(SPACE_MARKER, " "): (i, -float(np.log1p(-p.score)) if ranked else p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        found = {int(m[1], 16): i for i, p in enumerate(proto.pieces) if (m := BYTE_PIECE.fullmatch(p.piece))}
        return cls(normal, [found[b] for b in range(256)])

    def distinct_words(self, piece: TextSlice) -> DistinctWords:
        """The distinct words of some documents with leading spaces.

        A word is what no piece crosses: spaces and what follows them up to the
        next space, or a newline if no piece holds one.
        """
        data, before = piece.data, np.append(0, piece.data[:-1])
        begins = (data == ord(" ")) & (before != ord(" "))
        if self.newline_alone:
            begins |= (data == ord("\n")) | (before == ord("\n"))
        begins[piece.offsets[:-1][np.diff(piece.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, firsts, picks = np.unique(SpanHasher(BYTE_WEIGHTS[data]).spans(starts, ends), return_index=True, return_inverse=True)
        return DistinctWords(data, starts[firsts], ends[firsts], keys, picks, np.searchsorted(starts, piece.offsets))

    @cached_property
    def _lists(self) -> tuple[list, ...]:
        return self.trie.base.tolist(), self.trie.check.tolist(), self.trie.piece.tolist(), self.scores.tolist()

    def segment(self, word: str) -> list[int]:
        """The piece ids of one word, by Viterbi over its characters."""
        base, check, piece, scores = self._lists
        points = [ord(c) for c in word]
        n, limit = len(points), len(self.codes)
        codes = [int(self.codes[p]) if p < limit else 0 for p in points]
        best, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            state, here = 0, best[start]
            alone = False
            for end in range(start, min(n, start + self.longest)):
                after = base[state] + codes[end]
                if not codes[end] or check[after] != state:
                    break
                state = after
                if piece[state] >= 0:
                    alone |= end == start
                    if here + scores[piece[state]] > best[end + 1]:
                        best[end + 1], back[end + 1] = here + scores[piece[state]], (start, piece[state])
            if not alone and here + self.unknown_score > best[start + 1]:
                best[start + 1], back[start + 1] = here + self.unknown_score, (start, -1)
        parts, at = [], n
        while at:
            start, found = back[at]
            parts.append([found] if found >= 0 else [self.byte_ids[b] for b in word[start:at].encode()])
            at = start
        return [i for part in reversed(parts) for i in part]

    def segment_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after another, and their offsets; short words of one length go through the trie together."""
        owners, orders, ids = [], [], []

        def put(owner, order, found):
            owners.append(owner), orders.append(order), ids.append(found)

        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length)
            alone = members
            if length <= LONG_WORD:
                points = np.array([words[i] for i in members.tolist()], dtype=f"U{length}").view(np.uint32).reshape(len(members), length)
                points = np.minimum(points, len(self.codes) - 1)
                known = self.own_piece[points].all(axis=1)
                for owner, start, found in self._segment_equal(self.codes[points[known].T]):
                    put(members[known][owner], start, found)
                alone = members[~known]
            for i in alone.tolist():
                found = self.segment(words[i])
                put(np.full(len(found), i), np.arange(len(found)), np.array(found, dtype=np.int32))
        if not owners:
            return np.zeros(0, dtype=np.int32), np.zeros(len(words) + 1, dtype=np.int64)
        owner, start, found = (np.concatenate(x) for x in (owners, orders, ids))
        order = np.lexsort((start, owner))
        return found[order].astype(np.int32), np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))

    def _segment_equal(self, codes: np.ndarray):
        """Viterbi over the columns of ``codes``: words of one length whose characters all have pieces."""
        length, n = codes.shape
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        back, piece = np.zeros((2, length + 1, n), dtype=np.int32)
        for start in range(length):
            live, states = np.arange(n), np.zeros(n, dtype=np.int32)
            for end in range(start, min(length, start + self.longest)):
                states = self.trie.step(states, codes[end][live])
                live, states = live[states >= 0], states[states >= 0]
                if not len(live):
                    break
                ids = self.trie.piece[states]
                score = np.where(ids >= 0, best[start][live] + self.scores[ids], -np.inf)
                better = score > best[end + 1][live]
                at = live[better]
                best[end + 1, at], back[end + 1, at], piece[end + 1, at] = score[better], start, ids[better]
        at, owner = np.full(n, length), np.arange(n)
        while len(owner):
            start = back[at, owner]
            yield owner, start, piece[at, owner]
            owner, at = owner[start > 0], start[start > 0]
