"""Lineage, load audit and daily snapshot of the fact, on events made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from dimloom.plans import rule_history as rh
from dimloom.plans.rule_audit import event_outcomes, open_by_day
from tests.builders import EVENT_SCHEMA, event, lookups, ts

ROWS = [
    event("a1", 1, ts(1, 5), docs=[1, 2]),
    event("a2", 1, ts(3)),
    event("a2", 1, ts(3)),  # delivered again
    event("b1", 2, ts(1)),
    event("b2", 2, ts(2), name="RULEDelete"),
    event("c1", 3, ts(4), next_date=ts(4)),
    event("d1", 4, ts(2), ingest=ts(2, 1), next_date=ts(6)),
    event("d2", 4, ts(2), ingest=ts(2, 2), next_date=ts(5)),  # same grain as d1, ends earlier
    event("e1", 5, None, next_date=ts(2, 7), status=9),
    (*event("x1", 9, ts(1))[:-1], '{"RULE": {'),  # deliberately cut off
]


def fact_of(spark):
    return rh.build_fact(spark.createDataFrame(ROWS, EVENT_SCHEMA), rh.Lookups.current(*lookups(spark)))


def test_every_event_has_one_outcome(spark):
    got = {r.event_id: (r.outcome, r.copies, r.fact_rows) for r in event_outcomes(spark.createDataFrame(ROWS, EVENT_SCHEMA).repartition(3)).collect()}
    assert got == {
        "a1": ("stored", 1, 2), "a2": ("stored", 2, 1), "b1": ("stored", 1, 1), "b2": ("delete", 1, 0), "c1": ("zero_length", 1, 0),
        "d1": ("superseded", 1, 0), "d2": ("stored", 1, 1), "e1": ("stored", 1, 1), "x1": ("rejected", 1, 0),
    }
    assert sum(rows for _, _, rows in got.values()) == fact_of(spark).count()


def test_rows_name_the_event_that_they_came_from(spark):
    # Arrow-free and year 0 safe: only the object is read.
    got = {r.m.event_id: r.m for r in fact_of(spark).select(F.col("event_metadata").alias("m")).collect()}
    assert sorted(got) == ["a1", "a2", "b1", "d2", "e1"]
    assert got["a1"].asDict() == {"event_name": "RULEUpdate", "event_id": "a1", "event_pk": "RULE#1", "ingest_date": ts(1, 5, 5), "event_date": ts(1, 5), "next_event_date": ts(3), "event_entity": "rule_events"}
    assert got["a2"].next_event_date is None and got["e1"].event_date is None and got["d2"].next_event_date == ts(5)


def test_daily_series_equals_a_look_at_every_midnight(spark):
    fact = fact_of(spark)
    got = {(r.day, r.id_process_status): (r.open_rules, r.open_rows) for r in open_by_day(fact).collect()}
    want = {}
    for day in range(1, 4):
        now = F.lit(ts(day)).cast("timestamp")
        open_rows = fact.where((F.col("start_date") <= now) & (now < F.col("end_date")))
        for r in open_rows.groupBy("id_process_status").agg(F.count_distinct("id_process_rule").alias("rules"), F.count("*").alias("n")).collect():
            want[dt.date(2024, 1, day), r.id_process_status] = (r.rules, r.n)
    assert got == want and len(want) == 5
