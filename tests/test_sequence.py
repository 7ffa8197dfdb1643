"""Bucketed per-entity ordering equals the plain per-entity window (brute force in Python)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dimloom.operators.ordering import desc_nulls_first, desc_nulls_last, latest_by, suffix_min_later
from dimloom.operators.sequence import previous_within_key, sequence_within_key

ORDER = ["ts", "nxt", "ing", "id"]


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 15)}"
        t = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.choice([0, 30, 61, 120, 600, 1441, 5000]) + rnd.randint(0, 3))
        nxt = None if rnd.random() < 0.7 else base + dt.timedelta(minutes=rnd.randint(0, 6000))
        ing = base + dt.timedelta(minutes=rnd.randint(0, 9000))
        rows.append((key, t, nxt, ing, f"e{i:04d}"))
    return rows


def _sort_key(r):
    return tuple((v is None, v) for v in r[1:])


def test_sequence_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, ts timestamp, nxt timestamp, ing timestamp, id string")
    got = {r.id: (r.following_ts, r.rank_order) for r in sequence_within_key(df, "key", "ts", ORDER).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=_sort_key)
        for i, r in enumerate(ordered):
            want[r[4]] = (ordered[i + 1][1] if i + 1 < len(ordered) else None, i + 1)
    assert got == want


def test_previous_within_key(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", 3, 30), ("b", 1, 5)], "k string, r bigint, v bigint")
    got = sorted((x.k, x.r, x.prev) for x in previous_within_key(df, "k", "r", "v", "prev").collect())
    assert got == [("a", 1, None), ("a", 2, 10), ("a", 3, 20), ("b", 1, None)]


def test_suffix_min_later_matches_brute_force(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "key string, ts timestamp, nxt timestamp, ing timestamp, id string")
    got = {r.id: r.m for r in suffix_min_later(df, "key", "ts", "ing", "m").collect()}
    for key, t, _, _, eid in rows:
        later = [r[3] for r in rows if r[0] == key and t is not None and r[1] is not None and r[1] > t]
        assert got[eid] == (min(later) if later else None)


def test_latest_by_orders_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", dt.datetime(2024, 1, 2), 2), ("b", dt.datetime(2024, 1, 1), 3), ("b", dt.datetime(2024, 1, 3), 4)],
        "k string, t timestamp, v bigint",
    )
    first = {r.k: r.v for r in latest_by(df, "k", [desc_nulls_first("t")]).collect()}
    last = {r.k: r.v for r in latest_by(df, "k", [desc_nulls_last("t")]).collect()}
    assert first == {"a": 1, "b": 4} and last == {"a": 2, "b": 4}
    assert latest_by(df, "k", [desc_nulls_last("t")]).where(F.col("k") == "a").count() == 1


def test_sequence_drops_exact_copies(spark):
    rows = _rows(200, seed=11)
    copies = rows + [r for i, r in enumerate(rows) if i % 7 == 0]
    df = spark.createDataFrame(copies, "key string, ts timestamp, nxt timestamp, ing timestamp, id string")
    got = sequence_within_key(df, "key", "ts", ORDER, dedupe_on="id").collect()
    assert len(got) == len(rows)
    plain = {r.id: (r.following_ts, r.rank_order) for r in sequence_within_key(
        spark.createDataFrame(rows, df.schema), "key", "ts", ORDER).collect()}
    assert {r.id: (r.following_ts, r.rank_order) for r in got} == plain
