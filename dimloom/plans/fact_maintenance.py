"""Keeping the history fact current: dimension changes, watermarks, expiry and merges.

Plain Parquet cannot be updated in place, so every mutation here is a function
from (stored rows, changes) to the new rows; callers write the result as a new
version (``operators.tables.write_version``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import change_summary, hour_window_start
from dimloom.operators import lookups as lk
from dimloom.operators.ordering import desc_nulls_last, latest_by
from dimloom.operators.rule_events import GRAIN, LEGACY, extract_events
from dimloom.operators.tables import append_rows, set_aside
from dimloom.plans.rule_history import (
    AUDIT_COLUMNS,
    FACT_COLUMNS,
    Lookups,
    build_fact,
    full_build,
    placed_by_start,
    read_events,
)
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

log = logging.getLogger(__name__)

FACT_TARGET = "fact_rule_status"
RUNS_TASK = "load_rule_status_fact"
DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 2, 4, 52, 0, 123456, tzinfo=dt.timezone.utc)
DEFAULT_NOW = dt.datetime(2024, 4, 1, 0, 30, tzinfo=dt.timezone.utc)
DIMENSIONS = {"article": ("dim_article", "id_article"), "raw": ("dim_raw", "id_raw")}


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# ---- lookups -----------------------------------------------------------------------------

def current_members_of(dim_article: DataFrame, dim_raw: DataFrame) -> DataFrame:
    """Current version of each article and raw material (unknown member dropped), stacked."""
    cols = ["id_brand", "id_section", "id_season", "id_product", "modification_date"]
    art = lk.current_members(dim_article, "id_article").select(F.lit("article").alias("dimension"), F.col("id_article").alias("id"), *cols)
    raw = lk.current_members(dim_raw, "id_raw").select(F.lit("raw").alias("dimension"), F.col("id_raw").alias("id"), *cols)
    return art.unionByName(raw)


def current_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    return current_members_of(scan_table(spark, root, "dim_article"), scan_table(spark, root, "dim_raw"))


def latest_raw_order(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each raw-material order (a missing time counts as newest)."""
    return lk.latest_order_versions(scan_table(spark, root, "raw_order"))


def latest_watermarks(watermarks: DataFrame, target: str = FACT_TARGET) -> DataFrame:
    """The maximum ``delta_value`` per source for ``target`` (one row per source)."""
    return watermarks.where(F.col("target") == target).groupBy("source").agg(F.max("delta_value").alias("watermark"))


def changed_members(dim_article: DataFrame, dim_raw: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Current members flagged ``is_new`` since their dimension's watermark, with the lowest changed season."""
    marks = latest_watermarks(watermarks)
    members = current_members_of(dim_article, dim_raw).withColumn(
        "source", F.when(F.col("dimension") == "article", F.lit("dim_article")).otherwise(F.lit("dim_raw"))
    )
    flagged = members.join(F.broadcast(marks), "source", "left").withColumn(
        "is_new", F.coalesce(F.col("modification_date") >= F.col("watermark"), F.lit(False))
    )
    lowest = flagged.where("is_new").groupBy("dimension").agg(F.min("id_season").alias("min_changed_season"))
    return flagged.join(F.broadcast(lowest), "dimension", "left").select(
        "dimension", "id", "id_season", "modification_date", "is_new", "min_changed_season"
    )


def changed_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    return changed_members(scan_table(spark, root, "dim_article"), scan_table(spark, root, "dim_raw"), scan_table(spark, root, "watermarks"))


# ---- watermarks and runs -----------------------------------------------------------------

def new_watermarks(spark: SparkSession, run_time: dt.datetime, sources=("dim_article", "dim_raw"), target: str = FACT_TARGET) -> DataFrame:
    """One watermark row per source: the run time cut to the second, stamped with the run time."""
    rows = [(s, target, run_time.replace(microsecond=0), run_time) for s in sources]
    return spark.createDataFrame(rows, "source string, target string, delta_value timestamp, modification_date timestamp")


def flag_latest_watermark(watermarks: DataFrame) -> DataFrame:
    """Mark the row with the maximum delta_value per (source, target), ties to the latest modification."""
    best = latest_by(
        watermarks.select("source", "target", "delta_value", "modification_date"),
        ["source", "target"], [desc_nulls_last("delta_value"), desc_nulls_last("modification_date")],
    ).select("source", "target", F.col("delta_value").alias("_bd"), F.col("modification_date").alias("_bm"), F.lit(True).alias("_best"))
    return watermarks.join(F.broadcast(best), ["source", "target"], "left").select(
        "source", "target", "delta_value", "modification_date",
        F.coalesce(F.col("_best") & F.col("delta_value").eqNullSafe(F.col("_bd")) & F.col("modification_date").eqNullSafe(F.col("_bm")), F.lit(False)).alias("latest"),
    )


def watermark_advance(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Append this run's watermarks to an append-only log and read back every watermark with the latest flagged."""
    log_path = run_dir(spark, "watermarks_appended")
    append_rows(new_watermarks(spark, run_time), log_path)
    table = scan_table(spark, root, "watermarks").unionByName(spark.read.parquet(log_path))
    return flag_latest_watermark(table)


def last_success(load_runs: DataFrame, task: str = RUNS_TASK) -> DataFrame:
    """One row: last successful start of ``task``, its row count, and failures since."""
    runs = load_runs.where(F.col("task_name") == task)
    stats = runs.agg(
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("query_start_time"))).alias("last_success"),
        F.count(F.lit(1)).alias("runs_considered"),
    )
    failed = runs.where(F.col("state") == "FAILED").select(F.col("query_start_time").alias("_t"))
    joined = stats.join(failed, F.col("last_success").isNotNull() & (F.col("_t") > F.col("last_success")), "left")
    return joined.groupBy("last_success", "runs_considered").agg(F.count("_t").alias("failed_since"))


def last_successful_run(spark: SparkSession, root: str) -> DataFrame:
    return last_success(scan_table(spark, root, "load_runs"))


# ---- expiry and propagation --------------------------------------------------------------

def expire_current(fact: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Close current rows of rules with new events at the first new event time.

    ``batch_events`` are extracted events. Rows starting at or after that time
    (late events) stay current and get ``needs_rebuild``.
    """
    firsts = batch_events.groupBy("id_process_rule").agg(F.min("event_date").alias("_first_new"))
    joined = fact.join(firsts, "id_process_rule", "left")
    current = (F.col("is_actual") == 1) & F.col("_first_new").isNotNull()
    closes = current & (F.col("_first_new") > F.col("start_date"))
    rebuild = current & (F.col("start_date") >= F.col("_first_new"))
    return joined.select(
        *[F.when(closes, F.col("_first_new")).otherwise(F.col("end_date")).alias(c) if c == "end_date"
          else F.when(closes, F.lit(0).cast("bigint")).otherwise(F.col("is_actual")).alias(c) if c == "is_actual"
          else F.col(c) for c in fact.columns if c != "_first_new"],
        rebuild.alias("needs_rebuild"),
    )


def expire_current_rows(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    events = read_events(spark, root)
    c = ts_lit(cutoff)
    fact = full_build(spark, root, ingested_before=c)
    batch = extract_events(events.where(F.col("ingest_date") >= c))
    return expire_current(fact, batch).select(*FACT_COLUMNS, "needs_rebuild")


def propagate_dimensions(fact: DataFrame, lookups: Lookups, changed: DataFrame, run_time: Column, run_user: Column, guard: bool = True) -> DataFrame:
    """Re-resolve brand, section, season and product on rows whose article or raw material changed.

    ``changed`` is the output of ``changed_members``. With ``guard``, rows
    whose stored season is below the dimension's lowest changed season are
    left as they are. Rows whose values change get the modification stamps.
    """
    new_art = changed.where("is_new AND dimension = 'article'").select(F.col("id").alias("_ca"), F.col("min_changed_season").alias("_ca_min"))
    new_raw = changed.where("is_new AND dimension = 'raw'").select(F.col("id").alias("_cr"), F.col("min_changed_season").alias("_cr_min"))
    staged = fact.withColumnsRenamed({c: f"_old_{c}" for c in lk.ATTRIBUTES})
    staged = staged.join(new_art, F.col("id_article") == F.col("_ca"), "left").join(new_raw, F.col("id_raw") == F.col("_cr"), "left")
    staged = lk.resolve_attributes(staged, lookups.articles, lookups.raws)
    affected = F.col("_ca").isNotNull() | F.col("_cr").isNotNull()
    if guard:
        bound = F.least(F.when(F.col("_ca").isNotNull(), F.col("_ca_min")), F.when(F.col("_cr").isNotNull(), F.col("_cr_min")))
        affected = affected & ~F.coalesce(F.col("_old_id_season") < bound, F.lit(False))
    differs = F.lit(False)
    for c in lk.ATTRIBUTES:
        differs = differs | ~F.col(f"_old_{c}").eqNullSafe(F.col(c))
    update = affected & differs
    out = []
    for c in fact.columns:
        if c in lk.ATTRIBUTES:
            out.append(F.when(update, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c == "modification_date":
            out.append(F.when(update, run_time.cast("timestamp")).otherwise(F.col(c)).alias(c))
        elif c == "modification_user":
            out.append(F.when(update, run_user.cast("string")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return staged.select(*out, update.alias("_updated"))


def dimension_change_propagation(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, guard: bool = True,
                                 run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Fact built with lookups as of the cutoff, then brought up to date with the current lookups."""
    c = ts_lit(cutoff)
    events = read_events(spark, root).where(F.col("ingest_date") < c)
    fact = build_fact(events, Lookups.read(spark, root, as_of=c))
    changed = changed_members(scan_table(spark, root, "dim_article"), scan_table(spark, root, "dim_raw"), scan_table(spark, root, "watermarks"))
    path = run_dir(spark, "propagated_fact")
    propagate_dimensions(fact, Lookups.read(spark, root), changed, ts_lit(run_time), F.current_user(), guard).write.parquet(path)
    result = spark.read.parquet(path)
    log.info("dimension propagation changed %d rows", result.where("_updated").count())
    return result.select(*FACT_COLUMNS)


# ---- legacy lookback merge ---------------------------------------------------------------

def lookback_touched(events: DataFrame, dim_article: DataFrame, dim_raw: DataFrame, window_start: Column) -> DataFrame:
    """Entities touched since ``window_start``: by an event, an article change or a raw-material change."""
    ev = events.select(
        "event_pk", "ingest_date",
        F.try_variant_get(F.try_parse_json("payload"), "$.RULE.article_id", "bigint").alias("_art"),
        F.try_variant_get(F.try_parse_json("payload"), "$.RULE.raw_material_code", "bigint").alias("_raw"),
    )
    by_event = ev.where(F.col("ingest_date") >= window_start).select("event_pk", F.lit(1).alias("_why"))
    arts = dim_article.where(F.col("modification_date") >= window_start).select(F.col("id_article").alias("_art")).distinct()
    raws = dim_raw.where(F.col("modification_date") >= window_start).select(F.col("id_raw").alias("_raw")).distinct()
    by_article = ev.join(arts, "_art", "left_semi").select("event_pk", F.lit(2).alias("_why"))
    by_raw = ev.join(raws, "_raw", "left_semi").select("event_pk", F.lit(3).alias("_why"))
    reasons = F.element_at(F.array(F.lit("event"), F.lit("article"), F.lit("raw")), F.col("_why"))
    return by_event.unionByName(by_article).unionByName(by_raw).groupBy("event_pk").agg(F.min("_why").alias("_why")).select(
        "event_pk", reasons.alias("reason")
    )


def lookback_changed_events(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, hours: int = 2) -> DataFrame:
    """The whole event history of every rule touched in the lookback window, with the reason."""
    events = read_events(spark, root)
    touched = lookback_touched(events, scan_table(spark, root, "dim_article"), scan_table(spark, root, "dim_raw"), hour_window_start(ts_lit(now), hours))
    narrow = events.select("event_id", "event_pk", "event_date", "ingest_date").distinct()
    return narrow.join(touched, "event_pk").select("event_id", "event_pk", "event_date", "ingest_date", "reason")


def merge_by_grain(target: DataFrame, source: DataFrame, run_time: Column, run_user: Column) -> DataFrame:
    """Merge ``source`` into ``target`` by grain; update only changed rows, insert new grains, delete nothing.

    Returns the merged rows with ``merge_action`` (UPDATE, INSERT or NONE).
    """
    compared = [c for c in FACT_COLUMNS if c not in GRAIN and c not in AUDIT_COLUMNS]
    cols = target.columns
    rows = target.withColumn("_in_t", F.lit(True)).unionByName(source.select(*cols, F.lit(False).alias("_in_t")))
    same_grain = Window.partitionBy(*GRAIN)
    in_t, new = F.col("_in_t"), F.col("_new")
    matched = rows.select(
        "*", F.max("_in_t").over(same_grain).alias("_held"),
        F.first(F.when(~in_t, F.struct(*[c for c in cols if c not in GRAIN])), ignorenulls=True).over(same_grain).alias("_new"),
    ).where(in_t | ~F.col("_held"))
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(new[c])
    action = F.when(~in_t, F.lit("INSERT")).when(new.isNotNull() & differs, F.lit("UPDATE")).otherwise(F.lit("NONE"))
    updated = matched.withColumn("merge_action", action)
    stamps = {"modification_date": run_time.cast("timestamp"), "modification_user": run_user.cast("string")}
    kept = {*GRAIN, "load_date", "load_user"}
    return updated.select(
        *[F.col(c) if c in kept else F.when(F.col("merge_action") == "UPDATE", stamps.get(c, new[c])).otherwise(F.col(c)).alias(c) for c in cols],
        "merge_action",
    )


def merge_counts(merged: DataFrame) -> DataFrame:
    """One row: rows inserted and updated by a merge."""
    return merged.agg(
        F.count_if(F.col("merge_action") == "INSERT").alias("rows_inserted"),
        F.count_if(F.col("merge_action") == "UPDATE").alias("rows_updated"),
    )


def _legacy_merge_inputs(spark: SparkSession, root: str, cutoff: dt.datetime):
    c = ts_lit(cutoff)
    events = read_events(spark, root)
    lookups = Lookups.read(spark, root, LEGACY)
    target = build_fact(events.where(F.col("ingest_date") < c), lookups, LEGACY)
    touched = events.where(F.col("ingest_date") >= c).select("event_pk").distinct()
    source = build_fact(events, lookups, LEGACY, entities=touched)
    return target, source


def merge_changed_rows(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    target, source = _legacy_merge_inputs(spark, root, cutoff)
    merged = merge_by_grain(target, source, ts_lit(run_time), F.current_user())
    return merged.select(*FACT_COLUMNS, "merge_action")


def run_metrics(merged: DataFrame, run_id: str, run_start: dt.datetime) -> DataFrame:
    """One run-table row summarising a merge."""
    counts = merge_counts(merged)
    return counts.select(
        F.lit(run_id).alias("run_id"), ts_lit(run_start).alias("run_start"), F.lit("SUCCEEDED").alias("state"),
        "rows_inserted", "rows_updated", F.lit(None).cast("string").alias("error_message"),
        change_summary(F.col("rows_inserted"), F.col("rows_updated")).alias("message"),
    )


def load_run_metrics(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run the legacy merge once and append its metrics to a run table; return the table."""
    target, source = _legacy_merge_inputs(spark, root, cutoff)
    merged = merge_by_grain(target, source, ts_lit(run_time), F.current_user())
    path = run_dir(spark, "load_runs_log")
    append_rows(run_metrics(merged, f"merge-{run_time:%Y%m%dT%H%M%S}", run_time), path)
    return spark.read.parquet(path)


def lookback_merge_run(spark: SparkSession, root: str, fact: DataFrame, now: Column, run_time: Column, hours: int = 2) -> DataFrame:
    """One legacy hourly run: recompute rules touched since the lookback start and merge them."""
    events = read_events(spark, root)
    touched = lookback_touched(events, scan_table(spark, root, "dim_article"), scan_table(spark, root, "dim_raw"), hour_window_start(now, hours))
    touched = set_aside(touched.select("event_pk"), "touched_entities")
    source = build_fact(events, Lookups.read(spark, root, LEGACY), LEGACY, run_time, F.current_user(), touched)
    return merge_by_grain(placed_by_start(fact), source, run_time, F.current_user())


def quiet_runs(spark: SparkSession, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Run-table rows of the hourly runs from ``first`` to ``last``, none of which changed a row."""
    none = F.lit(0).cast("bigint")
    hourly = spark.range(1).select(F.explode(F.sequence(ts_lit(first), ts_lit(last), F.make_dt_interval(F.lit(0), F.lit(1)))).alias("run_start"))
    return hourly.select(
        F.concat(F.lit("lookback-"), F.date_format("run_start", "yyyyMMdd'T'HHmmss")).alias("run_id"), "run_start",
        F.lit("SUCCEEDED").alias("state"), none.alias("rows_inserted"), none.alias("rows_updated"),
        F.lit(None).cast("string").alias("error_message"), change_summary(none, none).alias("message"),
    )


def replay_lookback_merges(spark: SparkSession, root: str, cutoff: dt.datetime, hours: int = 2) -> tuple[DataFrame, DataFrame]:
    """The fact built up to ``cutoff`` and brought up to date by hourly lookback merges, and one run-table row per hour.

    The lookback window has no upper bound, so each run covers the rules of all
    later ones. Once a run over the same log has changed nothing, no later one
    can: the remaining hours are recorded without repeating the comparison.
    """
    events, hour = read_events(spark, root), dt.timedelta(hours=1)
    base = run_dir(spark, "fact_lookback")
    build_fact(events.where(F.col("ingest_date") < ts_lit(cutoff)), Lookups.read(spark, root, LEGACY), LEGACY).write.parquet(f"{base}/v0")
    current = spark.read.parquet(f"{base}/v0")
    boundary = cutoff.replace(minute=0, second=0, microsecond=0)
    latest = events.agg(F.unix_seconds(F.date_trunc("hour", F.max("ingest_date")))).first()[0]
    last = boundary if latest is None else max(boundary, dt.datetime.fromtimestamp(latest, dt.timezone.utc) + hour)
    number, changed = 0, True
    while changed and boundary <= last:
        number += 1
        merged = lookback_merge_run(spark, root, current, ts_lit(boundary), ts_lit(boundary), hours)
        merged.write.parquet(f"{base}/v{number}")
        written = spark.read.parquet(f"{base}/v{number}")
        append_rows(run_metrics(written, f"lookback-{boundary:%Y%m%dT%H%M%S}", boundary), f"{base}/_runs")
        changed = not written.where("merge_action != 'NONE'").isEmpty()
        current = written.drop("merge_action")
        boundary += hour
    if boundary <= last:
        append_rows(quiet_runs(spark, boundary, last), f"{base}/_runs")
    return current, spark.read.parquet(f"{base}/_runs")


def history_fact_lookback_merge(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, hours: int = 2) -> DataFrame:
    """Legacy incremental load: a tombstone build up to the cutoff, then a lookback merge at every hour."""
    fact, _ = replay_lookback_merges(spark, root, cutoff, hours)
    return fact.select(*FACT_COLUMNS)
