"""Token counts of whole documents without listing tokens: one forward pass over a trie of their words.

Words with a common beginning share the forward scores of that beginning. The
trie is walked level by level, all words of a slice together; a word's count
is read where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.text_arrays import batch_of, slices, with_leading_spaces
from dimloom.llm.unigram_pieces import LONG_WORD, PieceModel, default_model
from dimloom.sources.tables import scan_table

COUNTS = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_tokens": pa.int64()}
COUNTS_SCHEMA = "doc_id long, n_words long, n_tokens long"
SLICE_BYTES = 2 << 20


def count_words(model: PieceModel, words: list[str]) -> np.ndarray:
    """For each distinct word, the number of tokens in its best segmentation."""
    counts = np.zeros(len(words), dtype=np.int64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        counts[i] = len(model.segment(words[i]))
    members = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    if not len(members):
        return counts
    width = int(lengths[members].max())
    points = np.array([words[i] for i in members.tolist()], dtype=f"U{width}").view(np.uint32).reshape(len(members), width)
    lengths = lengths[members]

    node = np.zeros(len(members), dtype=np.int64)  # of each word, at the current depth
    best, tokens = [np.zeros(1)], [np.zeros(1, dtype=np.int64)]  # by depth, one value for each node
    above: list[np.ndarray] = [np.zeros(1, dtype=np.int64)]  # for each earlier depth, the ancestor of every node
    states: dict[int, np.ndarray] = {}
    for depth in range(width):
        inside = lengths > depth
        members, points, lengths, node = members[inside], points[inside], lengths[inside], node[inside]
        letters = points[:, depth].astype(np.int64)
        keys, child = np.unique(node << 21 | letters, return_inverse=True)
        parent, letter = keys >> 21, keys & 0x1FFFFF
        code = model.codes[np.minimum(letter, len(model.codes) - 1)]
        above = [x[parent] for x in above]
        states = {start: s[parent] for start, s in states.items()} | {depth: np.zeros(len(keys), dtype=np.int32)}
        score, count = np.full(len(keys), -np.inf), np.zeros(len(keys), dtype=np.int64)
        for start in sorted(states):
            live = np.flatnonzero(states[start] >= 0)
            after = model.trie.step(states[start][live], code[live])
            states[start][live] = after
            piece = model.trie.piece[after]
            ends = (after >= 0) & (piece >= 0)
            at, piece = live[ends], piece[ends]
            origin = above[start][at]
            found = best[start][origin] + model.scores[piece]
            better = found > score[at]
            at, origin = at[better], origin[better]
            score[at], count[at] = found[better], tokens[start][origin] + 1
            if not (after >= 0).any():
                del states[start]
        strange = np.flatnonzero(~model.own_piece[np.minimum(letter, len(model.codes) - 1)])
        found = best[depth][parent[strange]] + model.unknown_score
        strange, found = strange[found > score[strange]], found[found > score[strange]]
        width_in_bytes = 1 + (letter[strange] > 0x7F) + (letter[strange] > 0x7FF) + (letter[strange] > 0xFFFF)
        score[strange], count[strange] = found, tokens[depth][parent[strange]] + width_in_bytes
        best.append(score), tokens.append(count), above.append(np.arange(len(keys)))
        node = child
        ended = lengths == depth + 1
        counts[members[ended]] = count[node[ended]]
    return counts


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """The number of unigram tokens in every whole text of ``documents`` (doc_id, text).

    Equals the number of ids that encoding gives. Null and empty texts count
    zero; repeated rows repeat their result and other columns are ignored.
    """
    model = PieceModel.load(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1), SLICE_BYTES):
                words = model.distinct_words(with_leading_spaces(piece))
                totals = np.append(0, np.cumsum(count_words(model, words.texts())[words.picks]))
                yield batch_of(COUNTS, {"doc_id": batch.column(0).slice(piece.first, len(piece)), "n_words": np.diff(piece.word_offsets), "n_tokens": np.diff(totals[words.places])})

    return documents.select("doc_id", "text").mapInArrow(count, COUNTS_SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``count_tokens`` over the whole documents table."""
    return count_tokens(scan_table(spark, folder, "documents"), default_model())
