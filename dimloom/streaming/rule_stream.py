"""Stream-driven loading of the history fact.

New rule events are read as a Structured Streaming source and applied in
``foreachBatch``. The fact and the events it holds are stored in buckets by
entity. Each batch:

* closes the current rows of entities that received in-order events at the
  time of their first new event and appends the new rows;
* rebuilds entities with late events (an event not after everything already
  loaded for the entity) from their stored events, since the fact does not
  keep deletes and cannot be patched in place for them;
* compares the lookups with those of the last load, and resolves the looked-up
  columns anew in every bucket that uses a changed key;
* reads and rewrites only the buckets that this touches, and publishes them
  together with the lookups and watermarks of the run.

A batch id that is already published is skipped, so a replayed batch after a
failure changes nothing (``foreachBatch`` is at-least-once).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.buckets import BucketStore, Change
from dimloom.operators.rule_events import OPTIMIZED, LoadVariant, drop_zero_length
from dimloom.operators.tables import append_rows, set_aside
from dimloom.plans.fact_maintenance import new_watermarks
from dimloom.plans.rule_history import FACT_COLUMNS, STORED_COLUMNS, Lookups, build_fact, read_events, renew_attributes
from dimloom.session import run_dir, table_path
from dimloom.sources.tables import scan_table

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def late_entities(batch: DataFrame, prior: DataFrame) -> DataFrame:
    """Entities of ``batch`` whose new events do not all come after their loaded events.

    Conservative on NULL event times (they sort last, so any NULL on either
    side sends the entity to a rebuild); a rebuild is always correct.
    """
    b = batch.groupBy("event_pk").agg(
        F.min("event_date").alias("_b_min"), F.count_if(F.col("event_date").isNull()).alias("_b_null")
    )
    p = prior.groupBy("event_pk").agg(
        F.max("event_date").alias("_p_max"), F.count_if(F.col("event_date").isNull()).alias("_p_null")
    )
    j = b.join(p, "event_pk")
    late = (F.col("_b_min") <= F.col("_p_max")) | (F.col("_b_null") > 0) | (F.col("_p_null") > 0) | F.col("_b_min").isNull()
    return j.where(late).select("event_pk")


def new_events(batch_raw: DataFrame, prior_raw: DataFrame) -> DataFrame:
    """Events of the batch that are not among the loaded ones. Copies within the batch stay: every build keeps one of them."""
    known = batch_raw.select("event_id").join(prior_raw.select("event_id"), "event_id", "left_semi").distinct()
    return batch_raw.join(set_aside(known, "known_events"), "event_id", "left_anti")


def apply_batch(
    fact: DataFrame,
    batch_raw: DataFrame,
    prior_raw: DataFrame,
    lookups: Lookups,
    renew: bool,
    run_time: Column,
    run_user: Column,
    variant: LoadVariant = OPTIMIZED,
) -> DataFrame:
    """The fact after applying one batch of raw events (stored columns).

    ``prior_raw`` holds the raw events already reflected in ``fact``; events
    of the batch that are already there (re-deliveries) are ignored. With
    ``renew``, all rows get their looked-up columns from ``lookups``.
    """
    return apply_new_events(fact, new_events(batch_raw, prior_raw), prior_raw, lookups, renew, run_time, run_user, variant)


def apply_new_events(
    fact: DataFrame,
    batch: DataFrame,
    prior_raw: DataFrame,
    lookups: Lookups,
    renew: bool,
    run_time: Column,
    run_user: Column,
    variant: LoadVariant = OPTIMIZED,
) -> DataFrame:
    """``apply_batch`` for a batch without re-deliveries, as ``new_events`` returns it."""
    late = set_aside(late_entities(batch, prior_raw), "late_entities")
    in_order = batch.join(late, "event_pk", "left_anti")
    firsts = set_aside(drop_zero_length(in_order).groupBy("event_pk").agg(F.min("event_date").alias("_first_new")), "first_events")

    kept = fact.join(late, "event_pk", "left_anti").join(firsts, "event_pk", "left")
    closes = (F.col("is_actual") == 1) & F.col("_first_new").isNotNull() & (F.col("_first_new") > F.col("start_date"))
    expired = kept.select(
        *[
            F.when(closes, F.col("_first_new")).otherwise(F.col(c)).alias(c) if c == "end_date"
            else F.when(closes, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "is_actual"
            else F.when(closes, run_time.cast("timestamp")).otherwise(F.col(c)).alias(c) if c == "modification_date"
            else F.when(closes, F.col(c).withField("next_event_date", F.col("_first_new"))).otherwise(F.col(c)).alias(c) if c == "event_metadata"
            else F.when(closes, run_user.cast("string")).otherwise(F.col(c)).alias(c) if c == "modification_user"
            else F.col(c)
            for c in STORED_COLUMNS
        ]
    )
    log_all = prior_raw.unionByName(batch.select(*prior_raw.columns))
    events = in_order.unionByName(log_all.join(late, "event_pk", "left_semi"))
    result = expired.unionByName(build_fact(events, lookups, variant, run_time, run_user))
    if renew:
        result = renew_attributes(result, lookups, run_time, run_user, variant)
    return result.select(*STORED_COLUMNS)


def changed_keys(new: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose row was added, removed or changed between two states of a lookup."""
    return new.unionByName(old).groupBy(*new.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select(*key).distinct()


class FactLoader:
    """Applies stream batches to a stored fact and commits fact, events, lookups and watermarks together.

    Batch ids count within one stream, that is one checkpoint. A full refresh
    starts another stream; the loader goes on with that of the latest commit.
    """

    def __init__(self, spark: SparkSession, root: str, fact_root: str, variant: LoadVariant = OPTIMIZED, stream: str | None = None):
        self.spark, self.root, self.fact_root, self.variant = spark, root, fact_root, variant
        self.runs_path = f"{fact_root.rstrip('/')}/_load_runs"
        self.store = BucketStore(spark, fact_root, "event_pk")
        latest = self.store.latest()
        self.stream = stream or (latest["stream"] if latest else None)
        self.event_schema = read_events(spark, root).schema
        self.fact_schema = build_fact(read_events(spark, root).limit(0), Lookups.read(spark, root)).schema

    def current_fact(self) -> DataFrame:
        self.store.latest()
        return self.store.read("fact", self.fact_schema)

    def watermarks(self) -> DataFrame:
        """Watermarks of the source table plus those committed with the loads."""
        self.store.latest()
        base = scan_table(self.spark, self.root, "watermarks")
        return base.unionByName(self.store.read("watermarks", new_watermarks(self.spark, dt.datetime.now(dt.timezone.utc)).schema))

    def process(self, batch_raw: DataFrame, batch_id: int) -> None:
        """Apply one batch of events; one that is already published is skipped."""
        latest = self.store.latest()
        if latest and latest["stream"] == self.stream and latest["batch_id"] is not None and batch_id <= latest["batch_id"]:
            log.info("batch %d already published; skipped", batch_id)
            return
        self._recorded(batch_raw, batch_id)

    def refresh_lookups(self) -> None:
        """Bring the stored fact up to date with the lookups when no event arrives."""
        latest = self.store.latest()
        self._recorded(read_events(self.spark, self.root).limit(0), latest["batch_id"] if latest else None)

    def _recorded(self, batch_raw: DataFrame, batch_id: int | None) -> None:
        read_time = dt.datetime.now(dt.timezone.utc)
        try:
            self._load(batch_raw.select(*self.event_schema.names), batch_id, read_time)
        except Exception as error:
            self._record_run(batch_id, read_time, "FAILED", str(error)[:2000])
            raise
        self._record_run(batch_id, read_time, "SUCCEEDED", None)

    def _load(self, batch_raw: DataFrame, batch_id: int | None, read_time: dt.datetime) -> None:
        lookups = Lookups.read(self.spark, self.root, self.variant)
        renewed, changes = self._changed_lookups(lookups)
        arrived = self.store.buckets_of(batch_raw)
        touched = sorted({*arrived, *renewed})
        fact = self.store.read("fact", self.fact_schema, touched)
        stamps = F.lit(read_time).cast("timestamp"), F.current_user()
        if arrived:
            prior = self.store.read("events", self.event_schema, arrived)
            batch = new_events(batch_raw, prior)
            changes["fact"] = Change(apply_new_events(fact, batch, prior, lookups, bool(renewed), *stamps, self.variant), touched)
            changes["events"] = Change(batch.select(*self.event_schema.names), append=True)
        elif renewed:
            changes["fact"] = Change(renew_attributes(fact, lookups, *stamps, self.variant), touched)
        changes["watermarks"] = Change(new_watermarks(self.spark, read_time), append=True, bucketed=False)
        self.store.commit(changes, batch_id, self.stream)

    def _changed_lookups(self, lookups: Lookups) -> tuple[list[int], dict[str, Change]]:
        """Buckets whose rows use a key that changed since the last load, and the lookups to store for the next one."""
        buckets, changes = set(), {}
        for name, (new, key) in lookups.keyed().items():
            changed = changed_keys(new, self.store.read(name, new.schema), key)
            if not changed.isEmpty():
                buckets.update(self.store.buckets_of(self.store.read("fact", self.fact_schema).select("event_pk", *key).join(changed, key, "left_semi")))
                changes[name] = Change(new, bucketed=False)
        return sorted(buckets), changes

    def _record_run(self, batch_id: int | None, read_time: dt.datetime, state: str, message: str | None) -> None:
        row = (batch_id, read_time, state, message)
        append_rows(self.spark.createDataFrame([row], "batch_id bigint, run_start timestamp, state string, error_message string"), self.runs_path)


def event_stream(spark: SparkSession, root: str, since: Column | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``rule_events`` of ``root``, a file or a folder of files in any store, as a streaming source with an explicit schema."""
    reader = spark.readStream.schema(read_events(spark, root).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may be a single file too; a plain stream path must be a folder.
    stream = reader.parquet(table_path(root, "rule_event[s]"))
    return stream if since is None else stream.where(F.col("ingest_date") >= since)


def drain(loader: FactLoader, stream: DataFrame, checkpoint: str) -> None:
    """Process every available batch and stop (the scheduled incremental task)."""
    query = (
        stream.writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def publish_initial(spark: SparkSession, root: str, fact_root: str, before: Column | None = None, lookups: Lookups | None = None) -> None:
    """Build the fact from the events ingested before a time and publish it as the start of a stream."""
    events = read_events(spark, root) if before is None else read_events(spark, root).where(F.col("ingest_date") < before)
    lookups = lookups or Lookups.read(spark, root)
    changes = {"fact": Change(build_fact(events, lookups)), "events": Change(events)}
    changes |= {name: Change(rows, bucketed=False) for name, (rows, _) in lookups.keyed().items()}
    BucketStore(spark, fact_root, "event_pk").commit(changes, batch_id=-1, stream=uuid.uuid4().hex)


def history_fact_stream_load(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Full build up to the cutoff, then the remaining events as a stream, drained twice (a restart adds nothing)."""
    base = run_dir(spark, "fact_stream")
    fact_root, checkpoint = f"{base}/fact", f"{base}/checkpoint"
    c = F.lit(cutoff).cast("timestamp")
    publish_initial(spark, root, fact_root, c)
    for _ in range(2):
        drain(FactLoader(spark, root, fact_root), event_stream(spark, root, since=c), checkpoint)
    return FactLoader(spark, root, fact_root).current_fact().select(*FACT_COLUMNS)


def full_refresh(spark: SparkSession, root: str, fact_root: str, checkpoint: str) -> DataFrame:
    """Replay every event into an empty target through the stream, under a new checkpoint.

    The previous fact stays published until the replacement is committed; a
    failure leaves it as it was. Incremental runs then go on from ``checkpoint``
    as a stream of their own, so the batch ids of earlier streams don't count.
    """
    stream = uuid.uuid4().hex
    replay = FactLoader(spark, root, f"{fact_root.rstrip('/')}_refresh-{stream}", stream=stream)
    drain(replay, event_stream(spark, root), checkpoint)
    done = replay.store.latest()
    if done is None:
        replay.refresh_lookups()
    BucketStore(spark, fact_root, "event_pk").adopt(replay.store, done["batch_id"] if done else -1, stream)
    return FactLoader(spark, root, fact_root).current_fact()


def history_fact_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh over an existing fact, then an incremental drain that finds nothing new."""
    base = run_dir(spark, "fact_refresh")
    fact_root = f"{base}/fact"
    publish_initial(spark, root, fact_root, F.lit(DEFAULT_CUTOFF).cast("timestamp"))
    full_refresh(spark, root, fact_root, f"{base}/checkpoint")
    loader = FactLoader(spark, root, fact_root)
    drain(loader, event_stream(spark, root), f"{base}/checkpoint")
    return loader.current_fact().select(*FACT_COLUMNS)


def replay_in_batches(spark: SparkSession, root: str, unit: str = "hour") -> DataFrame:
    """Load the fact from empty through consecutive ingest batches of one ``unit`` each.

    Every batch is loaded and recorded as the scheduled incremental task would do
    it; the final fact equals one full build (audit columns aside). The batch
    boundaries (one per ``unit`` with events) are the only values collected.
    """
    events = read_events(spark, root)
    loader = FactLoader(spark, root, f"{run_dir(spark, f'fact_replay_{unit}')}/fact")
    begin = F.date_trunc(unit, "ingest_date")
    for i, row in enumerate(events.select(begin.alias("b")).where("b IS NOT NULL").distinct().orderBy("b").collect()):
        loader.process(events.where(begin == F.lit(row["b"]).cast("timestamp")), i)
    return loader.current_fact().select(*FACT_COLUMNS)


def history_fact_monthly_replay(spark: SparkSession, root: str) -> DataFrame:
    """The fact loaded through monthly ingest batches from empty; equals the full build."""
    return replay_in_batches(spark, root, "month")
