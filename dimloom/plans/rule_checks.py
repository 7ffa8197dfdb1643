"""Reconciliation of the history fact against its source events.

The check looks at one month of ingestion ending at the last successful load
and leaves out what ingestion lag can still change: events ingested after that
load and entities whose real end time falls after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.scalars import accuracy_ratio, open_end, open_start
from dimloom.operators.rule_events import DELETE_EVENT_NAME, extract_events
from dimloom.plans.fact_maintenance import last_success
from dimloom.plans.rule_history import Lookups, build_fact, read_events
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

KEY_COLUMNS = ["event_pk", "id_process_rule", "start_date", "end_date"]
ERROR_LIMIT = 100


def trailing_month(ts: Column, anchor: Column) -> Column:
    """From one calendar month before ``anchor`` to ``anchor``, both inclusive (time of day kept)."""
    return ts.between(anchor - F.make_ym_interval(F.lit(0), F.lit(1)), anchor)


def _anchor(spark: SparkSession, root: str) -> Column:
    """The last successful load as a scalar subquery (one-row aggregate)."""
    return F.lit(last_success(scan_table(spark, root, "load_runs")).select("last_success").first()["last_success"]).cast("timestamp")


def unsettled_keys(extracted: DataFrame, anchor: Column) -> DataFrame:
    """Entities with an event in the window whose filled end lies after the anchor (and is real)."""
    window = extracted.where(trailing_month(F.col("ingest_date"), anchor))
    return window.where((F.col("filled_next") > anchor) & (F.coalesce(F.col("filled_next"), open_end()) < open_end())).select("event_pk").distinct()


def settled_rows(extracted: DataFrame, anchor: Column) -> DataFrame:
    window = extracted.where(trailing_month(F.col("ingest_date"), anchor))
    return window.join(unsettled_keys(extracted, anchor), "event_pk", "left_anti")


def settled_rule_rows(spark: SparkSession, root: str) -> DataFrame:
    anchor = _anchor(spark, root)
    ex = extract_events(read_events(spark, root))
    return settled_rows(ex, anchor).select(
        "event_id", "event_pk", "event_date", F.col("filled_next").alias("next_event_date"), "ingest_date"
    )


def reconciliation_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(source set, target set) of distinct (event_pk, rule, start, end) over settled keys."""
    anchor = _anchor(spark, root)
    events = read_events(spark, root)
    ex = extract_events(events)
    src = ex.where(
        F.col("event_name").isNotNull() & (F.col("event_name") != DELETE_EVENT_NAME) & trailing_month(F.col("ingest_date"), anchor)
    ).select(
        "event_pk", "id_process_rule",
        F.coalesce("event_date", open_start()).alias("start_date"),
        F.coalesce("filled_next", open_end()).alias("end_date"),
    ).where(F.col("start_date") != F.col("end_date")).distinct()
    fact = build_fact(events.where(F.col("ingest_date") <= anchor), Lookups.read(spark, root))
    tgt = fact.where(trailing_month(F.col("ingest_date"), anchor)).select(*KEY_COLUMNS).distinct()
    # Deletes and unnamed events have no rows in the source set, so they don't make an entity unsettled either.
    unsettled = src.where((F.col("end_date") > anchor) & (F.col("end_date") < open_end())).select("event_pk").distinct()
    return src.join(unsettled, "event_pk", "left_anti"), tgt.join(unsettled, "event_pk", "left_anti")


def one_sided(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows present on one side only; NULL keys never match."""
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in KEY_COLUMNS])
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in KEY_COLUMNS])
    cond = None
    for c in KEY_COLUMNS:
        e = F.col(f"s_{c}") == F.col(f"t_{c}")
        cond = e if cond is None else cond & e
    j = s.join(t, cond, "full")
    side = F.when(F.col("t_event_pk").isNull() & F.col("t_start_date").isNull(), F.lit("source")).otherwise(F.lit("target"))
    missing = j.where(
        (F.col("s_event_pk").isNull() & F.col("s_start_date").isNull() & F.col("s_end_date").isNull())
        | (F.col("t_event_pk").isNull() & F.col("t_start_date").isNull() & F.col("t_end_date").isNull())
    )
    return missing.select(
        side.alias("side"),
        *[F.when(side == "source", F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in KEY_COLUMNS],
    )


def history_consistency(source: DataFrame, target: DataFrame, limit: int = ERROR_LIMIT) -> DataFrame:
    """One row: validated, errors, accuracy, the first ``limit`` errors and OK/KO."""
    errors = one_sided(source, target)
    counts = source.agg(F.count(F.lit(1)).alias("n_src")).crossJoin(target.agg(F.count(F.lit(1)).alias("n_tgt"))).crossJoin(
        errors.agg(F.count(F.lit(1)).alias("total_errors"))
    )
    sample = errors.orderBy("event_pk", "start_date", "side", "end_date").limit(limit)
    ordered = sample.agg(
        F.sort_array(F.collect_list(F.struct("event_pk", "start_date", "side", "end_date", "id_process_rule"))).alias("_e")
    ).select(
        F.transform(F.col("_e"), lambda e: F.struct(
            e.getField("side").alias("side"), e.getField("event_pk").alias("event_pk"),
            e.getField("id_process_rule").alias("id_process_rule"), e.getField("start_date").alias("start_date"),
            e.getField("end_date").alias("end_date"),
        )).alias("errors")
    )
    validated = F.greatest("n_src", "n_tgt")
    return counts.crossJoin(ordered).select(
        validated.alias("total_validated"), "total_errors",
        accuracy_ratio(F.col("total_errors"), validated).alias("accuracy"),
        "errors", F.when(F.col("total_errors") > 0, F.lit("KO")).otherwise(F.lit("OK")).alias("result"),
    )


def check_report(result: DataFrame, source_table: str = "rule_events", target_table: str = "fact_rule_status") -> DataFrame:
    """The check as one JSON reason text plus OK/KO, as stored in the check log."""
    meta = F.struct(
        F.lit("CONSISTENCY").alias("CHECK_TYPE"), F.lit(source_table).alias("SOURCE_TABLE"), F.lit(target_table).alias("TARGET_TABLE"),
        F.lit(",".join(KEY_COLUMNS)).alias("KEY_COLUMNS"), F.col("total_validated").alias("TOTAL_VALIDATED"),
        F.col("total_errors").alias("TOTAL_ERRORS"), F.lit("HIGH").alias("CRITICALITY"), F.lit(1.0).alias("THRESHOLD"),
        F.col("accuracy").alias("ACCURACY"),
    )
    return result.select(F.to_json(F.struct(meta.alias("METADATA"), F.col("errors").alias("ERRORS"))).alias("reason"), "result")


def history_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile a month of events with the fact; the JSON report is also written to a check log."""
    src, tgt = reconciliation_sides(spark, root)
    result = history_consistency(src, tgt).cache()
    check_report(result).write.parquet(run_dir(spark, "check_results"))
    return result


def history_error_sample(spark: SparkSession, root: str, n: int = ERROR_LIMIT) -> DataFrame:
    """The first ``n`` one-sided rows (by key, start, side, end) with the total error count."""
    src, tgt = reconciliation_sides(spark, root)
    errors = one_sided(src, tgt)
    total = errors.agg(F.count(F.lit(1)).alias("total_errors"))
    return errors.orderBy("event_pk", "start_date", "side", "end_date").limit(n).crossJoin(total)
