"""Ordering events within an entity without one task per entity.

A per-entity window (``partitionBy(event_pk)``) sends every event of an entity
to one task. One rule can hold a large share of all events, so that task would
hold a large share of the data. Here the entity's events are cut into time
buckets (one hour by default): the window runs per (entity, bucket), and a small
per-bucket summary, windowed per entity, supplies what crosses a bucket
boundary (the first event time of the next bucket and the count of earlier
events). The result equals the plain per-entity window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events with no event time sort last; they go to a bucket after every real one.
_LAST_BUCKET = "timestamp'9999-12-31 23:00:00'"


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    """The ordering bucket of an event time; events without a time go after every bucket."""
    return F.coalesce(F.date_trunc(unit, ts), F.expr(_LAST_BUCKET))


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def sequence_within_key(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    next_ts_out: str = "following_ts",
    rank_out: str = "rank_order",
    bucket_unit: str = "hour",
    bucket_col: str | None = None,
    dedupe_on: str | None = None,
) -> DataFrame:
    """Add the following event's ``ts`` and the 1-based position within ``key``.

    Events are ordered by ``order`` (all ascending, NULLs last); ``order[0]``
    must be ``ts`` so that time buckets respect the order. ``bucket_col``
    names a bucket column the caller already added with ``time_bucket`` (for
    example to partition by it once for an earlier step); it is dropped.
    With ``dedupe_on``, rows equal to the previous row in that column (exact
    re-deliveries, which sort next to each other) are dropped first, inside
    the same sorted partitions, so de-duplication costs no extra shuffle.
    """
    if order[0] != ts:
        raise ValueError("the first ordering column must be the bucketed time")
    bucket = bucket_col or "_seq_bucket"
    staged = df if bucket_col else df.withColumn(bucket, time_bucket(F.col(ts), bucket_unit))
    w = Window.partitionBy(key, bucket).orderBy(*_order_cols(order))
    # The summary reads only the key, bucket, time (and id) columns, so Catalyst prunes
    # everything else from its branch; counting distinct ids discounts re-deliveries.
    size = F.count_distinct(dedupe_on) if dedupe_on else F.count(F.lit(1))
    summary = staged.groupBy(key, bucket).agg(size.alias("_seq_n"), F.min(ts).alias("_seq_first"))
    if dedupe_on:
        prev = F.lag(dedupe_on).over(w)
        staged = staged.withColumn("_seq_prev", prev).where(
            F.col("_seq_prev").isNull() | (F.col("_seq_prev") != F.col(dedupe_on))
        ).drop("_seq_prev")
    staged = (
        staged.withColumn("_seq_lead", F.lead(ts).over(w))
        .withColumn("_seq_last", F.lead(F.lit(True)).over(w).isNull())
        .withColumn("_seq_pos", F.row_number().over(w))
    )
    ws = Window.partitionBy(key).orderBy(bucket)
    summary = summary.select(
        key,
        bucket,
        F.lead("_seq_first").over(ws).alias("_seq_next_first"),
        F.coalesce(F.sum("_seq_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_seq_offset"),
    )
    joined = staged.join(summary, [key, bucket], "inner")
    following = F.when(F.col("_seq_last"), F.col("_seq_next_first")).otherwise(F.col("_seq_lead"))
    return joined.withColumn(next_ts_out, following).withColumn(
        rank_out, (F.col("_seq_offset") + F.col("_seq_pos")).cast("bigint")
    ).drop(bucket, "_seq_lead", "_seq_last", "_seq_pos", "_seq_next_first", "_seq_offset")


def previous_within_key(
    df: DataFrame,
    key: str,
    rank_col: str,
    value: str,
    out: str,
) -> DataFrame:
    """Attach the ``value`` of the event ranked just before each event of ``key``.

    Uses an equi join on (key, rank - 1), which spreads a hot key over all
    partitions instead of one window task.
    """
    prev = df.select(F.col(key).alias("_pk"), (F.col(rank_col) + 1).alias("_pr"), F.col(value).alias(out))
    return df.join(prev, (F.col(key) == F.col("_pk")) & (F.col(rank_col) == F.col("_pr")), "left").drop("_pk", "_pr")
