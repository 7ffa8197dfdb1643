"""The trie of openings against a plain one. All conversations are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from dimloom.llm import turn_trie
from dimloom.llm.turn_trie import NODE_COLUMNS, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(paths):
    members, children, leaves, saved, rows = defaultdict(list), defaultdict(list), {}, {}, []
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below, ids = children[node], members[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(ids) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(ids) if paths[i] == node)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def by_place(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("chunk", [3, turn_trie.CHUNK_IDS])
def test_equals_a_plain_trie(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_trie, "CHUNK_IDS", chunk)
    rng = random.Random(5)
    paths = {i: tuple((rng.choice("ua"), rng.choice(["", "hé", "long text"])) for _ in range(rng.randrange(5))) for i in range(-5, 300)}
    paths |= {i: (("u", "the same"), ("a", "as all")) for i in range(1000, 1400)}  # a third or more are copies of one conversation
    paths[7] = tuple(("u", str(k % 3)) for k in range(700))
    paths[8] = (*paths[7][:650], ("a", "elsewhere"))
    rows = [(i, turn, role, text, "x") for i, path in paths.items() for turn, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in paths], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    assert got.columns == NODE_COLUMNS
    assert by_place(got.collect()) == by_place(plain_trie(paths))


def test_null_and_repeated_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "u", "b", ""), (2, 0, "", "", ""), (2, 1, "u", "b", ""), (3, 0, "u", "b", ""), (3, 0, "u", "b", ""), (None, 0, "u", "b", "")]
    paths = {1: (("", ""), ("u", "b")), 2: (("", ""), ("u", "b")), 3: (("u", "b"), ("u", "b"))}
    assert by_place(conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == by_place(plain_trie(paths))
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
