"""Builds and loads move events between tasks, not the many fact rows that an event becomes."""

from pyspark.sql import functions as F

from dimloom.operators import buckets, intervals
from dimloom.operators.rule_events import LEGACY
from dimloom.plans import fact_comparison as fc
from dimloom.plans import fact_maintenance as fm
from dimloom.plans import rule_history as rh
from dimloom.session import run_dir
from dimloom.streaming import rule_stream as rs
from tests.builders import EVENT_SCHEMA, event, lookups, shuffled_by, shuffles_with, ts

LOG = [event("a1", 1, ts(1), docs=[1, 2]), event("a2", 1, ts(3), docs=[1, 2]), event("b1", 2, ts(1)), event("a1", 1, ts(1), docs=[1, 2])]


def _data_folder(spark):
    root = run_dir(spark, "moved-input")
    for name, table in zip(("dim_article", "dim_raw", "dim_article_color", "raw_order"), lookups(spark), strict=True):
        table.write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(LOG, EVENT_SCHEMA).write.parquet(f"{root}/rule_events.parquet")
    return root


def _fact(spark, variant=rh.OPTIMIZED):
    return rh.build_fact(spark.createDataFrame(LOG, EVENT_SCHEMA), rh.Lookups.current(*lookups(spark), variant=variant), variant)


def test_a_build_and_a_merge_of_builds_do_not_shuffle_by_grain(spark):
    fact = _fact(spark)
    assert shuffled_by(fact, "id_composition") == 0 and fact.count() == 5
    merged = fm.merge_by_grain(fact, fact.where("id_process_rule = 1"), F.current_timestamp(), F.lit("merger"))
    assert shuffled_by(merged, "id_composition") == 0
    assert [tuple(r) for r in merged.groupBy("merge_action").count().collect()] == [("NONE", 5)]


def test_the_comparison_of_builds_does_not_shuffle_by_grain(spark):
    compared = fc.compare_facts(_fact(spark, LEGACY), _fact(spark))
    assert shuffled_by(compared, "id_composition") == 0
    assert {r.rows for r in compared.where("difference LIKE 'only%'").collect()} == {0}


def test_a_lookback_run_shuffles_the_stored_fact_by_rule_and_start_only(spark):
    root = _data_folder(spark)
    _fact(spark, LEGACY).write.parquet(f"{root}/stored")
    merged = fm.lookback_merge_run(spark, root, spark.read.parquet(f"{root}/stored"), F.lit(ts(1)), F.current_timestamp())
    assert shuffled_by(merged, "id_composition") == 0 and merged.where("merge_action != 'NONE'").isEmpty()


def test_a_batch_leaves_stored_rows_and_events_where_they_are(spark):
    """Entity 1 has a late event and is rebuilt; entity 2 is closed in order; entity 3 is left as it is."""
    log = [event("a1", 1, ts(4)), event("b1", 2, ts(1)), event("c1", 3, ts(1))]
    prior, batch = (spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (log, [event("a2", 1, ts(2)), event("b2", 2, ts(5)), event("b1", 2, ts(1))]))
    tables = rh.Lookups.current(*lookups(spark))
    path = run_dir(spark, "moved-fact")
    rh.build_fact(prior, tables).write.parquet(path)
    now = rs.apply_batch(spark.read.parquet(path), batch, prior, tables, False, F.current_timestamp(), F.lit("loader"))
    # Only the build places events by entity; stored rows and the log meet the few touched entities where they lie.
    assert shuffled_by(now, "event_pk") == shuffled_by(_fact(spark), "event_pk")
    columns = [c for c in rh.FACT_COLUMNS if c not in ("load_date", "load_user")]
    want = rh.build_fact(prior.unionByName(batch), tables).select(*columns)
    assert now.select(*columns).exceptAll(want).isEmpty() and want.exceptAll(now.select(*columns)).isEmpty()


def test_bucketed_rows_are_gathered_only_once_their_files_are_many(spark, monkeypatch):
    store = buckets.BucketStore(spark, run_dir(spark, "moved-store"), "id", buckets=1)
    rows = spark.range(0, 40, 1, 4)
    store.commit({"t": buckets.Change(rows)})
    store.latest()
    written = store.read("t", rows.schema)
    assert len(written.inputFiles()) == 4 and written.count() == 40
    monkeypatch.setattr(buckets, "MOST_FILES", 3)
    store.commit({"t": buckets.Change(written)})
    store.latest()
    assert len(store.read("t", rows.schema).inputFiles()) == 1 and store.read("t", rows.schema).count() == 40


def test_only_keys_with_an_overlap_are_searched_for_pairs(spark, monkeypatch):
    searched = []

    def noted(df, name):
        searched.append(sorted(r[0] for r in df.collect()))
        return df

    monkeypatch.setattr(intervals, "set_aside", noted)
    rows = [(k, ts(d), ts(d + 1 + (k == 7))) for k in range(20) for d in (1, 2, 3)]
    pairs = intervals.interval_overlaps(spark.createDataFrame(rows, "k int, lo timestamp, hi timestamp"), ["k"], "lo", "hi", carry=["k"]).collect()
    assert [len(keys) for keys in searched] == [1]
    assert {r.k for r in pairs} == {7} and len(pairs) == 4


def test_recomputing_the_touched_entities_does_not_move_event_texts(spark):
    """Without broadcasts, as when very many entities are touched. Entity 1 has an event since the cutoff, entity 2 has not."""
    root, limit = _data_folder(spark), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        merged = fm.merge_changed_rows(spark, root, ts(2))
        assert shuffles_with(merged, "event_pk") > 0 == shuffles_with(merged, "payload")
        rows = sorted((r.id_process_rule, r.merge_action, r.is_actual) for r in merged.select("id_process_rule", "merge_action", "is_actual").collect())
    finally:
        spark.conf.set(limit, before)
    assert rows == [(1, "INSERT", 1), (1, "INSERT", 1), (1, "UPDATE", 0), (1, "UPDATE", 0), (2, "NONE", 1)]


def test_a_load_looks_for_known_events_once_and_stores_compact_files(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(rs, "set_aside", lambda df, name: searched.append(name) or df)
    loader = rs.FactLoader(spark, _data_folder(spark), f"{run_dir(spark, 'moved-load')}/fact")
    loader.process(spark.createDataFrame(LOG, EVENT_SCHEMA), 0)
    assert searched.count("known_events") == 1
    loader.store.latest()
    for table, schema in (("fact", loader.fact_schema), ("events", loader.event_schema)):
        files = loader.store.read(table, schema).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_a_refresh_of_lookups_searches_no_events(spark, monkeypatch):
    root = _data_folder(spark)
    loader = rs.FactLoader(spark, root, f"{run_dir(spark, 'moved-refresh')}/fact")
    loader.process(spark.createDataFrame(LOG, EVENT_SCHEMA), 0)
    spark.createDataFrame([(700, 7, -1, 1)], "cod_article bigint, id_article bigint, id_color bigint, is_last_version int").write.mode("append").parquet(f"{root}/dim_article_color.parquet")
    monkeypatch.setattr(rs, "set_aside", lambda df, name: (_ for _ in ()).throw(AssertionError(name)))
    loader.refresh_lookups()
    assert [tuple(r) for r in loader.current_fact().groupBy("cod_article").count().collect()] == [(700, 5)]
