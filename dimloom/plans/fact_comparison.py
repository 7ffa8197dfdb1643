"""Checks of the history fact against its lookups and against the fact of the legacy load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.scalars import UNKNOWN_ID
from dimloom.operators.rule_events import ACTION_DELETE, GRAIN, LEGACY, dedupe_to_grain, extract_events, flatten_to_grain
from dimloom.plans.rule_history import FACT_COLUMNS, full_build, read_events, split_rejected
from dimloom.sources.tables import scan_table

#: Lookups with a version flag, and their key columns.
VERSIONED = {"dim_article": ["id_article"], "dim_raw": ["id_raw"], "dim_article_color": ["id_article", "id_color"]}
COMPARED = [c for c in FACT_COLUMNS if c not in (*GRAIN, "load_date", "load_user")]


def unresolved_keys(fact: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Keys of ``fact`` without exactly one current version in their lookup, with the rows and rules that use them.

    ``tables`` are the lookups by name. An order has no versions and can only be
    missing. Exact repeats of a version count once; -1 is no reference.
    """
    no_color = F.lit(UNKNOWN_ID).cast("bigint")

    def key(columns: list[str]) -> list:
        return [F.col(columns[0]).cast("bigint").alias("id"), (F.col(columns[1]).cast("bigint") if columns[1:] else no_color).alias("id_color")]

    keys = VERSIONED | {"raw_order": ["id_order"]}
    references = [F.struct(F.lit(name).alias("lookup"), *key(c), F.lit(len(c) > 1).alias("has_color")) for name, c in keys.items()]
    used = fact.select("id_process_rule", F.inline(F.array(*references))).where((F.col("id") != UNKNOWN_ID) & (~F.col("has_color") | (F.col("id_color") != UNKNOWN_ID)))
    # First by rule, so that a key that most rows share is added up from few rows.
    by_rule = used.groupBy("lookup", "id", "id_color", "has_color", "id_process_rule").agg(F.count(F.lit(1)).alias("n"))
    used = by_rule.groupBy("lookup", "id", "id_color", "has_color").agg(F.sum("n").alias("fact_rows"), F.count("id_process_rule").alias("rules"))

    known = tables["raw_order"].select(F.lit("raw_order").alias("lookup"), *key(["id_order"])).distinct().withColumn("current", F.lit(1).cast("bigint"))
    for name, columns in VERSIONED.items():
        current = F.when(F.col("is_last_version") == 1, F.struct(*tables[name].columns))
        known = known.unionByName(tables[name].groupBy(F.lit(name).alias("lookup"), *key(columns)).agg(F.count_distinct(current).alias("current")))

    problem = F.when(F.col("current").isNull(), "missing").when(F.col("current") == 0, "no_current").when(F.col("current") > 1, "several_current")
    found = used.join(known, ["lookup", "id", "id_color"], "left").withColumn("problem", problem).where("problem IS NOT NULL")
    return found.select("lookup", "id", F.when(F.col("has_color"), F.col("id_color")).alias("id_color"), "problem", "fact_rows", "rules")


def unresolved_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """``unresolved_keys`` of the rows that a full build gives; they need no lookup attributes, so nothing is joined to them."""
    rows = dedupe_to_grain(flatten_to_grain(extract_events(read_events(spark, root)), drop_filled_zero_length=True))
    kept, _ = split_rejected(rows.where(F.col("action") != ACTION_DELETE))
    return unresolved_keys(kept, {name: scan_table(spark, root, name) for name in (*VERSIONED, "raw_order")})


def compare_facts(legacy: DataFrame, optimized: DataFrame) -> DataFrame:
    """Count every kind of difference between two facts whose rows are matched by grain.

    One row per kind, also where it never occurs: rows of one fact only, and for
    each column outside the grain the matched pairs whose values differ (two
    NULLs are equal). ``delete_rows`` counts those whose legacy row is a delete.
    """

    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select(*GRAIN, F.struct(*COMPARED).alias(name))

    rows = side(legacy, "old").unionByName(side(optimized, "new"), allowMissingColumns=True)
    pairs = rows.groupBy(*GRAIN).agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("old", "new")])
    old, new = F.col("old"), F.col("new")
    kinds = {"only_legacy": new.isNull(), "only_optimized": old.isNull()}
    kinds |= {f"differs:{c}": old.isNotNull() & new.isNotNull() & ~old[c].eqNullSafe(new[c]) for c in COMPARED}

    counts = [F.count_if(holds).alias(f"rows_{k}") for k, holds in enumerate(kinds.values())]
    deletes = [F.count_if(holds & (old["action"] == ACTION_DELETE)).alias(f"deletes_{k}") for k, holds in enumerate(kinds.values())]
    by_rule = pairs.groupBy("id_process_rule").agg(*counts, *deletes)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    summed = [
        F.struct(F.lit(kind).alias("difference"), total(f"rows_{k}").alias("rows"), F.count_if(F.col(f"rows_{k}") > 0).alias("rules"), total(f"deletes_{k}").alias("delete_rows"))
        for k, kind in enumerate(kinds)
    ]
    return by_rule.agg(F.array(*summed).alias("kinds")).select(F.inline("kinds"))


def legacy_fact_cutover_check(spark: SparkSession, root: str) -> DataFrame:
    """``compare_facts`` of the legacy and the present full build over the whole event log."""
    return compare_facts(full_build(spark, root, LEGACY), full_build(spark, root))
