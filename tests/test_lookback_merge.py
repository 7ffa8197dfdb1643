"""Merging recomputed history into the fact by grain, and the hourly lookback runs."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.plans import fact_maintenance as fm
from dimloom.plans import rule_history as rh
from dimloom.session import run_dir
from tests.builders import EVENT_SCHEMA, event, lookups, ts

NON_AUDIT = [c for c in rh.FACT_COLUMNS if c not in ("load_date", "load_user", "modification_date", "modification_user")]
RUN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def root(spark):
    folder = run_dir(spark, "lookback-input")
    for name, table in zip(("dim_article", "dim_raw", "dim_article_color", "raw_order"), lookups(spark), strict=True):
        table.write.parquet(f"{folder}/{name}.parquet")
    rows = [event("a1", 1, ts(1)), event("b1", 2, ts(1)), event("a2", 1, ts(5, 1)), event("c1", 3, ts(5, 4)), event("b2", 2, ts(5, 6), name="RULEDelete")]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{folder}/rule_events.parquet")
    return folder


def test_hourly_runs_reach_the_full_build_and_record_every_hour(spark, root):
    fact, runs = fm.replay_lookback_merges(spark, root, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    want = rh.history_fact_tombstone_build(spark, root).select(*NON_AUDIT)
    assert fact.select(*NON_AUDIT).exceptAll(want).isEmpty() and want.exceptAll(fact.select(*NON_AUDIT)).isEmpty()
    rows = runs.orderBy("run_start").select("run_id", "state", "rows_inserted", "rows_updated", "message").collect()
    # The last event arrives at 06:05, so the last run is that of 07:00.
    assert [r.run_id for r in rows] == [f"lookback-20240105T{hour:02}0000" for hour in range(8)]
    assert rows[0].rows_inserted >= 2 and rows[0].rows_updated >= 1
    assert all((r.rows_inserted, r.rows_updated, r.message) == (0, 0, "Inserted rows: 0. Updated rows: 0.") for r in rows[1:])
    assert {r.state for r in rows} == {"SUCCEEDED"}


def test_merge_updates_only_rows_that_differ(spark, root):
    events = rh.read_events(spark, root).where("event_id IN ('a1', 'b1', 'c1')")
    fact = rh.build_fact(events, rh.Lookups.read(spark, root))

    def version(rules: str, supplier_of_first: int | None) -> DataFrame:
        supplier = F.when(F.col("id_process_rule") == 1, F.lit(supplier_of_first)).cast("bigint")  # NULL for all other rules
        return fact.where(f"id_process_rule IN ({rules})").withColumn("id_supplier", supplier)

    for before, after, action in ((None, 8, "UPDATE"), (8, None, "UPDATE"), (None, None, "NONE"), (8, 8, "NONE")):
        merged = fm.merge_by_grain(version("1, 2", before), version("1, 3", after), fm.ts_lit(RUN), F.lit("merger"))
        got = {r.id_process_rule: (r.merge_action, r.id_supplier, r.modification_user == "merger") for r in merged.collect()}
        assert got == {1: (action, after, action == "UPDATE"), 2: ("NONE", None, False), 3: ("INSERT", None, False)}
        assert tuple(fm.merge_counts(merged).first()) == (1, int(action == "UPDATE"))
