"""Applying hourly batches one after another equals one full build."""

import datetime as dt

from pyspark.sql import functions as F

from dimloom.plans import rule_history as rh
from dimloom.streaming.rule_stream import apply_batch, late_entities
from tests.builders import EVENT_SCHEMA, event, lookups, ts

NON_AUDIT = [c for c in rh.FACT_COLUMNS if c not in ("load_date", "load_user")]


def _events():
    def h(d, hh, m=0):
        return dt.datetime(2024, 1, d, hh, m)

    return [
        event("a1", 1, ts(1, 1), ingest=h(1, 1, 5)),
        event("a2", 1, ts(1, 3), ingest=h(1, 3, 5)),
        event("a3", 1, ts(1, 2), ingest=h(1, 4, 5)),  # late: dated before a2, arrives after it
        event("b1", 2, ts(1, 1), ingest=h(1, 1, 10)),
        event("b2", 2, ts(1, 2), name="RULEDelete", ingest=h(1, 2, 10)),
        event("b3", 2, ts(1, 5), ingest=h(1, 5, 10)),  # re-created after a delete
        event("c1", 3, ts(1, 1), ingest=h(1, 1, 20), status=1),
        event("c2", 3, ts(1, 1), ingest=h(1, 3, 20), status=2),  # same time as c1, later ingest
        event("c3", 3, ts(1, 6), ingest=h(1, 6, 20), next_date=ts(1, 6)),  # zero length
        event("d1", 4, ts(1, 2), ingest=h(1, 2, 30), docs=[1, 2]),
        event("d2", 4, ts(1, 4), ingest=h(1, 4, 30), docs=[2]),
        event("d1", 4, ts(1, 2), ingest=h(1, 2, 30), docs=[1, 2]),  # exact re-delivery
    ]


def test_hourly_batches_equal_full_build(spark):
    events = spark.createDataFrame(_events(), EVENT_SCHEMA)
    lk = rh.Lookups.current(*lookups(spark))
    full = rh.build_fact(events, lk).select(*NON_AUDIT)
    hours = sorted({r.h for r in events.select(F.date_trunc("hour", "ingest_date").alias("h")).distinct().collect()})
    fact = spark.createDataFrame([], rh.build_fact(events.limit(0), lk).schema)
    for i, hour in enumerate(hours):
        batch = events.where(F.date_trunc("hour", "ingest_date") == F.lit(hour))
        prior = events.where(F.col("ingest_date") < F.lit(hour))
        step = apply_batch(fact, batch, prior, lk, None, F.lit(hour).cast("timestamp"), F.lit("tester"))
        fact = spark.createDataFrame(step.collect(), step.schema)
    got = fact.select(*NON_AUDIT)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_replayed_batch_changes_nothing(spark):
    events = spark.createDataFrame(_events(), EVENT_SCHEMA)
    lk = rh.Lookups.current(*lookups(spark))
    fact = rh.build_fact(events, lk)
    again = apply_batch(fact, events.where("event_id = 'd2'"), events, lk, None, F.current_timestamp(), F.lit("tester"))
    assert again.select(*NON_AUDIT).exceptAll(fact.select(*NON_AUDIT)).count() == 0


def test_late_entities(spark):
    events = spark.createDataFrame(_events(), EVENT_SCHEMA)
    batch = events.where("event_id = 'a3'")
    prior = events.where("event_id in ('a1', 'a2')")
    assert [r.event_pk for r in late_entities(batch, prior).collect()] == ["RULE#1"]
