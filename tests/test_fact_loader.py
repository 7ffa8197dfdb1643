"""The stream loader in several batches, over restarts and a refresh, equals one full build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom.plans import rule_history as rh
from dimloom.session import run_dir, table_root
from dimloom.streaming import rule_stream as rs
from tests.builders import EVENT_SCHEMA, event, lookups, ts

NON_AUDIT = [c for c in rh.FACT_COLUMNS if c not in ("load_date", "load_user", "modification_date", "modification_user")]
SAME = dt.datetime(2024, 1, 3)


def _add_events(spark, root, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/rule_events.parquet")


@pytest.fixture
def root(spark):
    folder = run_dir(spark, "loader-input")
    for name, table in zip(("dim_article", "dim_raw", "dim_article_color", "raw_order"), lookups(spark), strict=True):
        table.write.parquet(f"{folder}/{name}.parquet")
    marks = "source string, target string, delta_value timestamp, modification_date timestamp"
    spark.createDataFrame([], marks).write.parquet(f"{folder}/watermarks.parquet")
    # Both updates of rule 1 arrive at the same time, in different files.
    _add_events(spark, folder, [event("a1", 1, ts(1), ingest=SAME), event("b1", 2, ts(1), ingest=SAME)])
    _add_events(spark, folder, [event("a2", 1, ts(2), ingest=SAME)])
    return folder


def _assert_full(spark, root, fact):
    want = rh.full_build(spark, root).select(*NON_AUDIT)
    got = fact.select(*NON_AUDIT)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batches_restarts_and_refresh_equal_a_full_build(spark, root):
    base = run_dir(spark, "loader-test")
    for _ in range(2):
        rs.drain(rs.FactLoader(spark, root, f"{base}/fact"), rs.event_stream(spark, root, files_per_batch=1), f"{base}/checkpoint")
    assert rs.FactLoader(spark, root, f"{base}/fact").store.latest()["batch_id"] == 1
    _assert_full(spark, root, rs.FactLoader(spark, root, f"{base}/fact").current_fact())

    rs.full_refresh(spark, root, f"{base}/fact", f"{base}/second")
    _add_events(spark, root, [event("a3", 1, ts(1, 12), ingest=SAME), event("b2", 2, ts(4), name="RULEDelete", ingest=SAME)])
    loader = rs.FactLoader(spark, root, f"{base}/fact")
    rs.drain(loader, rs.event_stream(spark, root), f"{base}/second")
    _assert_full(spark, root, loader.current_fact())


def test_a_failed_batch_is_recorded_and_runs_again(spark, root, monkeypatch):
    base = run_dir(spark, "loader-failure")
    loader = rs.FactLoader(spark, root, f"{base}/fact")
    events = rh.read_events(spark, root)
    with monkeypatch.context() as patched:
        patched.setattr(rs.BucketStore, "commit", lambda *a, **k: (_ for _ in ()).throw(OSError("storage away")))
        with pytest.raises(OSError, match="storage away"):
            loader.process(events, 0)
    assert loader.store.latest() is None
    loader.process(events, 0)
    _assert_full(spark, root, loader.current_fact())
    runs = {(r.state, r.error_message) for r in spark.read.parquet(loader.runs_path).collect()}
    assert runs == {("FAILED", "storage away"), ("SUCCEEDED", None)}


def test_changed_lookups_reach_stored_rows_and_other_buckets_keep_their_files(spark, root):
    """Colours and orders too, with and without new events."""
    _add_events(spark, root, [event(f"r{i}", 100 + i, ts(1), ingest=SAME, article_id=1000 + i, color_id=3, order_raw_material_code=i) for i in range(12)])
    loader = rs.FactLoader(spark, root, f"{run_dir(spark, 'loader-lookups')}/fact")
    loader.process(rh.read_events(spark, root), 0)

    def renew(table, row):
        path = f"{root}/{table}.parquet"
        spark.createDataFrame([row], spark.read.parquet(path).schema).write.mode("append").parquet(path)

    before = loader.store.latest()["folders"]
    renew("dim_article_color", (555, 1004, 3, 1))
    loader.refresh_lookups()
    _assert_full(spark, root, loader.current_fact())
    after = loader.store.latest()["folders"]
    facts = {name for name in before if name.startswith("fact/")}
    assert len([name for name in facts if before[name] != after[name]]) == 1 < len(facts)
    assert [(r.cod_article, r.id_article) for r in loader.current_fact().where("modification_date IS NOT NULL").collect()] == [(555, 1004)]

    loader.refresh_lookups()
    assert {n: f for n, f in loader.store.latest()["folders"].items() if n.startswith("fact/")} == {n: f for n, f in after.items() if n.startswith("fact/")}
    renew("raw_order", (7, 777, None))
    renew("dim_article", (1009, 4, 4, 4, 4, 1, ts(9)))
    loader.process(spark.createDataFrame([event("a4", 1, ts(5), ingest=SAME)], EVENT_SCHEMA), 1)
    _add_events(spark, root, [event("a4", 1, ts(5), ingest=SAME)])
    _assert_full(spark, root, loader.current_fact())
    assert loader.watermarks().count() == 8


def test_a_malformed_payload_does_not_stop_the_build(spark):
    good = event("a1", 1, ts(1))
    broken = (*event("x1", 9, ts(1))[:-1], '{"RULE": {')  # deliberately cut off
    fact = rh.build_fact(spark.createDataFrame([good, broken], EVENT_SCHEMA), rh.Lookups.current(*lookups(spark)))
    assert [r.id_process_rule for r in fact.select("id_process_rule").distinct().collect()] == [1]


def test_published_tables_have_a_home_of_their_own(spark):
    one, other = table_root(spark, "fact", "/data/one"), table_root(spark, "fact", "/data/other")
    assert one != other and one == table_root(spark, "fact", "/data/one/")


def test_later_minimum_by_brute_force(spark):
    from dimloom.operators.ordering import suffix_min_later

    rows = [("k", ts(1 + i % 3, i % 7), (i * 37) % 101) for i in range(60)]
    got = suffix_min_later(spark.createDataFrame(rows, "k string, t timestamp, v long"), "k", "t", "v", "later").select(F.unix_seconds("t").alias("s"), "later").collect()
    whole = spark.createDataFrame(rows, "k string, t timestamp, v long").select(F.unix_seconds("t").alias("s"), "v").collect()
    assert all(r.later == min((w.v for w in whole if w.s > r.s), default=None) for r in got)
