"""Where the rows of the history fact come from, what became of every event, and how the fact developed by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import open_start
from dimloom.operators.rule_events import ACTION_DELETE, GRAIN, extract_events, flatten_to_grain, rank_in_grain
from dimloom.plans.rule_history import full_build, read_events, write_fact
from dimloom.session import table_root


def fact_event_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The grain of every stored fact row and the event that it came from."""
    stored = write_fact(spark, full_build(spark, root), table_root(spark, "fact_rule_status", root))
    return stored.select(*GRAIN, "event_metadata")


def event_outcomes(events: DataFrame) -> DataFrame:
    """What a fact load makes of each event: its copies, the fact rows it gives and one outcome.

    An event is ``zero_length`` if it ends when it starts, a ``delete``, ``rejected``
    without a rule or status, ``superseded`` if another event wins each of its
    grains, and otherwise ``stored``. Zero-length events have no flattened row,
    so a missing one tells them.
    """
    copies = events.groupBy("event_id").agg(F.any_value("event_pk").alias("event_pk"), F.count(F.lit(1)).alias("copies"))
    ranked = rank_in_grain(flatten_to_grain(extract_events(events), drop_filled_zero_length=True))
    loaded = ranked.groupBy("event_id").agg(
        F.count_if(F.col("_grain_rank") == 1).alias("won"),
        F.bool_or(F.col("action") == ACTION_DELETE).alias("is_delete"),
        F.bool_or(F.col("id_process_rule").isNull() | F.col("id_process_status").isNull()).alias("is_rejected"),
    )
    outcome = (
        F.when(F.col("won").isNull(), "zero_length").when(F.col("is_delete"), "delete").when(F.col("is_rejected"), "rejected")
        .when(F.col("won") == 0, "superseded").otherwise("stored")
    )
    joined = copies.join(loaded, "event_id", "left").withColumn("outcome", outcome)
    return joined.select("event_id", "event_pk", "outcome", "copies", F.when(F.col("outcome") == "stored", F.col("won")).otherwise(F.lit(0)).cast("bigint").alias("fact_rows"))


def rule_event_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """``event_outcomes`` of the whole event log."""
    return event_outcomes(read_events(spark, root))


def _next_midnight(ts: Column) -> Column:
    day = F.to_date(ts)
    return F.when(day.cast("timestamp") == ts, day).otherwise(F.date_add(day, 1))


def open_by_day(fact: DataFrame) -> DataFrame:
    """Per day and status the rows, and the distinct rules, that were open at midnight.

    Each interval counts once where it begins and once where it ends, never for
    the days between. A rule's rows are first added up by day, so a rule
    with many rows leaves at most one row for each day and status.
    """
    real_start = F.when(F.col("start_date") != open_start(), F.col("start_date"))
    bounds = fact.agg(F.to_date(F.min(real_start)).alias("first"), F.to_date(F.max("ingest_date")).alias("last"))
    rows = fact.join(F.broadcast(bounds)).select(
        "id_process_rule", "id_process_status", "last", F.greatest(_next_midnight(F.col("start_date")), "first").alias("opens"), _next_midnight(F.col("end_date")).alias("closes"),
    )
    ends = F.inline(F.array(F.struct(F.col("opens").alias("day"), F.lit(1).alias("change")), F.struct(F.col("closes").alias("day"), F.lit(-1).alias("change"))))
    changes = rows.where("opens < closes").select("id_process_rule", "id_process_status", "last", ends).where("day <= last")
    by_rule = changes.groupBy("id_process_rule", "id_process_status", "day").agg(F.sum("change").alias("rows"))

    earlier = Window.partitionBy("id_process_rule", "id_process_status").orderBy("day")
    is_open = by_rule.withColumn("open", (F.sum("rows").over(earlier) > 0).cast("int"))
    turned = is_open.withColumn("rules", F.col("open") - F.coalesce(F.lag("open").over(earlier), F.lit(0)))
    by_status = turned.groupBy("id_process_status", "day").agg(F.sum("rows").alias("rows"), F.sum("rules").alias("rules"))

    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    every = by_status.select("id_process_status").distinct().join(F.broadcast(days))
    so_far = Window.partitionBy("id_process_status").orderBy("day")
    series = every.join(by_status, ["id_process_status", "day"], "left").select(
        "day", "id_process_status", F.sum("rules").over(so_far).alias("open_rules"), F.sum("rows").over(so_far).alias("open_rows"),
    )
    return series.where("open_rows > 0")


def rule_status_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """How many rules and rule lines stood in each status at the start of every day."""
    return open_by_day(full_build(spark, root))
