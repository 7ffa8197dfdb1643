"""Worked cases of the history fact semantics on hand-built events."""

import pytest

from dimloom.operators.rule_events import LEGACY
from dimloom.plans import rule_history as rh
from tests.builders import EVENT_SCHEMA, event, lookups, ts


def build(spark, rows, variant=rh.OPTIMIZED):
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    lk = rh.Lookups.current(*lookups(spark), variant=variant)
    return rh.build_fact(events, lk, variant)


def intervals(fact):
    return sorted((r.start_date.day, r.end_date.year if r.end_date.year == 9999 else r.end_date.day, r.is_actual)
                  for r in fact.select("start_date", "end_date", "is_actual").collect())


def test_history_closes_previous_version(spark):
    fact = build(spark, [event("a", 1, ts(1)), event("b", 1, ts(2))])
    assert intervals(fact) == [(1, 2, 0), (2, 9999, 1)]


def test_delete_closes_and_is_not_stored(spark):
    rows = [event("a", 1, ts(1)), event("b", 1, ts(2), name="RULEDelete")]
    assert intervals(build(spark, rows)) == [(1, 2, 0)]
    assert intervals(build(spark, rows, LEGACY)) == [(1, 2, 0), (2, 2, 0)]


def test_recreate_after_delete(spark):
    rows = [event("a", 1, ts(1)), event("b", 1, ts(2), name="RULEDelete"), event("c", 1, ts(3))]
    assert intervals(build(spark, rows)) == [(1, 2, 0), (3, 9999, 1)]
    assert intervals(build(spark, rows, LEGACY)) == [(1, 2, 0), (2, 3, 0), (3, 9999, 1)]


def test_zero_length_events_give_no_row(spark):
    rows = [event("a", 1, ts(1), next_date=ts(1)), event("b", 2, None)]
    assert build(spark, rows).count() == 0


def test_fan_out_documents_times_materials(spark):
    mats = [{"composition_code": c, "composition_type_code": 2, "garment_zone_code": 3, "sustainable_MATERIAL_code": 4} for c in (10, 11, 12)]
    fact = build(spark, [event("a", 1, ts(1), docs=[100, 200], mats=mats)])
    assert fact.count() == 6


def test_empty_arrays_give_fallback_row(spark):
    fact = build(spark, [event("a", 1, ts(1), docs=[], mats=[])]).collect()
    assert len(fact) == 1
    row = fact[0]
    assert (row.id_document_process, row.id_composition, row.is_material_analytics_candidate) == (-1, 1, 1)


def test_subarticle_rules(spark):
    mats = [{"composition_code": i, "sustainable_MATERIAL_code": 4, "element_code": e} for i, e in ((1, 7), (2, 8), (3, None))]
    rows = build(spark, [event("a", 1, ts(1), mats=mats)]).select("id_composition", "id_subarticle", "is_subarticle").collect()
    assert sorted((r.id_composition, r.id_subarticle, r.is_subarticle) for r in rows) == [(1, -1, 0), (2, 8, 1), (3, -1, 0)]


def test_same_time_twice_keeps_later_ingest_open(spark):
    rows = [event("a", 1, ts(1), ingest=ts(1, 1), status=1), event("b", 1, ts(1), ingest=ts(1, 2), status=2)]
    fact = build(spark, rows).collect()
    assert len(fact) == 1 and fact[0].id_process_status == 2 and fact[0].is_actual == 1


def test_missing_urgent_flag_reads_true(spark):
    fact = build(spark, [event("a", 1, ts(1))]).collect()
    assert fact[0].is_urgent is True and fact[0].is_self_declaration is False


def test_attribute_fallback(spark):
    art, raw, color, order = lookups(spark)
    art = spark.createDataFrame([(7, None, 2, 10, 3, 1, None), (8, -1, 2, -1111, 3, 1, None)], art.schema)
    events = spark.createDataFrame([event("a", 1, ts(1)), event("b", 2, ts(1), article_id=8)], EVENT_SCHEMA)
    def brands(variant):
        lk = rh.Lookups.current(art, raw, color, order, variant=variant)
        return sorted((r.id_process_rule, r.id_brand, r.id_season) for r in rh.build_fact(events, lk, variant).collect())
    assert brands(rh.OPTIMIZED) == [(1, 5, 10), (2, -1, -1111)]
    assert brands(LEGACY) == [(1, 5, 10), (2, 5, 20)]


def test_missing_rule_id_is_rejected(spark):
    events = spark.createDataFrame([event("a", 1, ts(1), PROCESS_RULE_id=None)], EVENT_SCHEMA)
    kept, rejected = rh.split_rejected(rh.history_rows(events, rh.Lookups.current(*lookups(spark))))
    assert kept.count() == 0 and rejected.collect()[0].reason == "no_rule_id"


@pytest.mark.parametrize("text,rule", [('"12"', 12), ("12", 12)])
def test_numeric_text_counts_as_number(spark, text, rule):
    row = event("a", 1, ts(1))
    payload = row[7].replace('"PROCESS_RULE_id": 1', f'"PROCESS_RULE_id": {text}')
    events = spark.createDataFrame([row[:7] + (payload,)], EVENT_SCHEMA)
    lk = rh.Lookups.current(*lookups(spark))
    assert rh.build_fact(events, lk).collect()[0].id_process_rule == rule


def test_dimension_change_with_and_without_season_guard(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from dimloom.plans import fact_maintenance as fm

    art, raw, color, order = lookups(spark)
    events = spark.createDataFrame([event("a", 1, ts(1))], EVENT_SCHEMA)
    fact = rh.build_fact(events, rh.Lookups.current(art, raw, color, order))
    assert fact.collect()[0].id_season == 10
    # the only changed article moves from season 10 to 12 after the last watermark
    new_art = spark.createDataFrame([(7, 1, 2, 12, 3, 1, dt.datetime(2024, 2, 1))], art.schema)
    marks = spark.createDataFrame([("dim_article", "fact_rule_status", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15)),
                                   ("dim_raw", "fact_rule_status", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15))],
                                  "source string, target string, delta_value timestamp, modification_date timestamp")
    changed = fm.changed_members(new_art, raw, marks)
    assert [(r.id, r.is_new, r.min_changed_season) for r in changed.where("dimension = 'article'").collect()] == [(7, True, 12)]
    lk = rh.Lookups.current(new_art, raw, color, order)
    guarded = fm.propagate_dimensions(fact, lk, changed, F.current_timestamp(), F.lit("tester"), guard=True).collect()[0]
    open_ = fm.propagate_dimensions(fact, lk, changed, F.current_timestamp(), F.lit("tester"), guard=False).collect()[0]
    assert (guarded.id_season, guarded._updated) == (10, False)
    assert (open_.id_season, open_._updated, open_.modification_user) == (12, True, "tester")


def test_expiry_closes_at_first_new_event_and_flags_late_rows(spark):
    from dimloom.operators.rule_events import extract_events
    from dimloom.plans import fact_maintenance as fm

    fact = build(spark, [event("a", 1, ts(1)), event("b", 2, ts(5))])
    batch = extract_events(spark.createDataFrame([event("c", 1, ts(3)), event("d", 2, ts(4), name="RULEDelete")], EVENT_SCHEMA))
    got = {r.id_process_rule: r for r in fm.expire_current(fact, batch).collect()}
    assert (got[1].end_date.day, got[1].is_actual, got[1].needs_rebuild) == (3, 0, False)
    assert (got[2].end_date.year, got[2].is_actual, got[2].needs_rebuild) == (9999, 1, True)
