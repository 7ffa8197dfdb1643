"""Packing into sequences: ids against the tokenizer itself, places without gaps, and few sequences. All texts are made up for these tests."""

import random
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm.sequence_packing import default_tokenizer, pack_documents, plan_sequences, training_sequences

ODD = ["", " ", None, "Straße 'tis it's DON'T <|endoftext|> <|EndOfText|>", "ÉCOLE café Σίσυφος 日本語 😀 x", "a\r\nb\x0bc", "12,5% (ok)...!?", "x" * 3000, "word " * 9000]


def ids_of(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["one", "two,", "Three", "4"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(0, "", 7), (None, "no id", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    got = pack_documents(table, capacity=256, keep_ids=True).toPandas()
    for i, text in enumerate(texts[1:], 1):
        pieces, ids = got[got.doc_id == i].sort_values("piece"), ids_of(text)
        assert [list(p) for p in pieces.ids] == [ids[k : k + 256] for k in range(0, len(ids), 256)]
        assert pieces.start.tolist() == list(range(0, len(ids), 256))
        assert pieces.ids_crc32.tolist() == [zlib.crc32(np.array(ids[k : k + 256], dtype="<u4").tobytes()) for k in range(0, len(ids), 256)]
    assert (got.doc_id == 0).sum() == 2 and got.doc_id.isna().sum() == 1
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1
    whole = training_sequences(table, capacity=256).agg(F.sum(F.size("input_ids")), F.max(F.size("input_ids"))).first()
    assert whole[0] == got.length.sum() and whole[1] <= 256


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def fewest(sizes, capacity):
    """The smallest possible number of bins, by trying all ways."""

    @lru_cache(None)
    def search(left, rooms):
        if not left:
            return len(rooms)
        tries = [search(left[1:], tuple(sorted((*rooms[:i], r - left[0], *rooms[i + 1 :])))) for i, r in enumerate(rooms) if r >= left[0] and r not in rooms[:i]]
        return min([*tries, search(left[1:], tuple(sorted((*rooms, capacity - left[0]))))])

    return search(tuple(sorted(sizes, reverse=True)), ())


def test_plans_use_every_piece_once_and_are_close_to_the_best():
    rng, worse = random.Random(11), 0
    for _ in range(150):
        sizes = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 9))]
        plan = plan_sequences(np.bincount(sizes, minlength=21), 20)
        used = np.zeros(21, dtype=int)
        for group in plan:
            assert sum(length * each for length, each in group.pieces) + group.room == 20 and group.room >= 0
            for length, each in group.pieces:
                used[length] += group.count * each
        assert used.tolist() == np.bincount(sizes, minlength=21).tolist()
        worse += sum(g.count for g in plan) - fewest(sizes, 20)
    assert worse <= 2
