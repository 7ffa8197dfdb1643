"""Overlaps of validity intervals against a comparison of all pairs."""

import datetime as dt
import random

import pytest

from dimloom.operators.intervals import interval_overlaps


@pytest.mark.parametrize("ident", [None, "row"])
def test_overlaps_equal_all_pairs(spark, ident):
    rng, t0 = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(150):
        start = rng.randrange(0, 300)
        rows.append((rng.choice(["a", "a", "b", None]), i, t0 + dt.timedelta(minutes=20 * start), t0 + dt.timedelta(minutes=20 * (start + rng.choice([0, 1, 2, 30, 400])))))
    df = spark.createDataFrame(rows, "key string, row int, lo timestamp_ntz, hi timestamp_ntz")
    found = sorted(tuple(r) for r in interval_overlaps(df, ["key"], "lo", "hi", ident=ident).collect())
    want = sorted((a[2], a[3], b[2], b[3]) for a in rows for b in rows if a[0] == b[0] and (a[1] != b[1] if ident else a[2] != b[2]) and a[2] < b[3] and b[2] < a[3])
    assert found == want and want
