"""The fact against its lookups and against the legacy fact, on rows made up for these tests."""

from pyspark.sql import functions as F

from dimloom.operators.rule_events import LEGACY
from dimloom.plans import rule_history as rh
from dimloom.plans.fact_comparison import COMPARED, compare_facts, unresolved_keys
from tests.builders import EVENT_SCHEMA, event, lookups, ts


def test_keys_without_one_current_version_are_listed(spark):
    used = [(1, 10, 20, 30, 5), (1, 10, 20, 30, -1), (2, 10, 21, -1, 6), (2, 11, -1, 31, -1), (3, 12, 22, 32, 5), (3, 13, None, 30, -1), (3, -1, 20, 33, 7)]
    fact = spark.createDataFrame(used, "id_process_rule long, id_article long, id_raw long, id_order long, id_color long").repartition(3)
    article = [(10, 1, "a"), (10, 0, "b"), (11, 0, "a"), (12, 1, "a"), (12, 1, "b"), (13, 1, None), (13, 1, None), (99, 0, "unused")]
    tables = {
        "dim_article": spark.createDataFrame(article, "id_article long, is_last_version int, name string"),
        "dim_raw": spark.createDataFrame([(20, 1), (21, None)], "id_raw long, is_last_version int"),
        "dim_article_color": spark.createDataFrame([(10, 5, 1), (10, 6, 0), (7, 7, 1)], "id_article long, id_color long, is_last_version int"),
        "raw_order": spark.createDataFrame([(30,), (30,), (31,), (32,)], "id_order long"),
    }
    assert {tuple(r) for r in unresolved_keys(fact, tables).collect()} == {
        ("dim_article", 11, None, "no_current", 1, 1), ("dim_article", 12, None, "several_current", 1, 1), ("dim_raw", 21, None, "no_current", 1, 1),
        ("dim_raw", 22, None, "missing", 1, 1), ("dim_article_color", 10, 6, "no_current", 1, 1), ("dim_article_color", 12, 5, "missing", 1, 1), ("raw_order", 33, None, "missing", 1, 1),
    }
    again = unresolved_keys(fact.unionByName(fact), tables | {"dim_article": tables["dim_article"].limit(0)})
    assert {(r.id, r.fact_rows, r.rules) for r in again.where("lookup = 'dim_article'").collect()} == {(10, 6, 2), (11, 2, 1), (12, 2, 1), (13, 2, 1)}


def test_every_kind_of_difference_has_a_count(spark):
    events = [event("a1", 1, ts(1)), event("a2", 1, ts(3), name="RULEDelete"), event("b1", 2, ts(1), docs=[1, 2]), event("c1", 3, ts(2))]
    log, tables = spark.createDataFrame(events, EVENT_SCHEMA), lookups(spark)
    legacy, present = (rh.build_fact(log, rh.Lookups.current(*tables, variant=v), v) for v in (LEGACY, rh.OPTIMIZED))
    changed = present.withColumn("id_brand", F.when(F.col("id_process_rule") == 2, F.lit(None)).otherwise(F.col("id_brand"))).where("id_process_rule != 3")
    got = {r.difference: (r.rows, r.rules, r.delete_rows) for r in compare_facts(legacy, changed).collect()}
    assert len(got) == 2 + len(COMPARED)
    assert got["only_legacy"] == (2, 2, 1) and got["only_optimized"] == (0, 0, 0)
    assert got["differs:id_brand"] == (2, 1, 0) and got["differs:id_season"] == (0, 0, 0)
    assert legacy.count() - got["only_legacy"][0] == changed.count() - got["only_optimized"][0]
    swapped = {r.difference: (r.rows, r.rules, r.delete_rows) for r in compare_facts(changed, legacy).collect()}
    assert swapped["only_optimized"] == (2, 2, 0) and swapped["only_legacy"] == (0, 0, 0)
    assert {tuple(r)[1:] for r in compare_facts(legacy.limit(0), changed.limit(0)).collect()} == {(0, 0, 0)}
