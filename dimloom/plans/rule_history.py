"""The rule-status history fact: full builds and the reports read from it.

The fact has one row per grain (rule, document, material line, sub-article,
start) with a validity interval ``[start_date, end_date)``; the row of the
latest event of a rule line is current (``is_actual = 1``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.scalars import open_start
from dimloom.operators import lookups as lk
from dimloom.operators.rule_events import (
    ACTION_DELETE,
    GRAIN,
    LEGACY,
    OPTIMIZED,
    LoadVariant,
    dedupe_to_grain,
    extract_events,
    flatten_to_grain,
)
from dimloom.operators.tables import write_version
from dimloom.session import table_root
from dimloom.sources.tables import scan_table

FACT_COLUMNS = [
    "id_process_rule", "event_pk", "id_process_status", "id_process_status_reason", "id_article", "id_raw",
    "id_color", "cod_article", "id_document_process", "id_document_type", "id_supplier",
    "id_negotiation_order", "id_order", "id_raw_material_order", "id_buying_center", "id_rule_level",
    "id_sustainable_material_group", "delivery_number", "order_number", "id_composition",
    "id_composition_type", "id_product_zone", "id_sustainable_material", "id_subarticle", "is_subarticle",
    "is_material_analytics_candidate", "is_mmpp", "id_brand", "id_section", "id_season", "id_product",
    "deadline_date", "date_created", "urgent_date", "is_urgent", "is_first_order", "is_self_declaration",
    "start_date", "end_date", "is_actual", "ingest_date", "action", "load_date", "load_user",
]
# Columns stored with the fact but not part of its published projection.
AUDIT_EXTRA = ["modification_date", "modification_user", "event_metadata"]
STORED_COLUMNS = FACT_COLUMNS + AUDIT_EXTRA
AUDIT_COLUMNS = ["load_date", "load_user", "modification_date", "modification_user"]
REQUIRED_COLUMNS = ["id_process_rule", "id_process_status", "id_document_process", "start_date", "end_date",
                    "is_actual", "id_subarticle", "is_subarticle", "load_date", "load_user"]
CONSUMER_COLUMNS = [c for c in FACT_COLUMNS if c not in ("ingest_date", "action")]
LINE = [c for c in GRAIN if c != "start_date"]


class Lookups:
    """The four lookups of the fact, reduced to one row per key."""

    def __init__(self, articles: DataFrame, raws: DataFrame, colors: DataFrame, orders: DataFrame):
        self.articles, self.raws, self.colors, self.orders = articles, raws, colors, orders

    @classmethod
    def current(cls, dim_article: DataFrame, dim_raw: DataFrame, dim_article_color: DataFrame, raw_order: DataFrame, variant: LoadVariant = OPTIMIZED) -> "Lookups":
        if variant.keep_deletes:
            articles = lk.current_members(dim_article, "id_article", drop_unknown=False)
            raws = lk.current_members(dim_raw, "id_raw", drop_unknown=False, by="from_timestamp")
        else:
            articles = lk.current_members(dim_article, "id_article")
            raws = lk.current_members(dim_raw, "id_raw")
        return cls(articles, raws, lk.current_colors(dim_article_color), lk.latest_order_versions(raw_order))

    def keyed(self) -> dict[str, tuple[DataFrame, list[str]]]:
        """Each lookup with only the columns that reach the fact, and the fact columns that are its key."""
        return {
            "articles": (self.articles.select("id_article", *lk.ATTRIBUTES), ["id_article"]),
            "raws": (self.raws.select("id_raw", *lk.ATTRIBUTES), ["id_raw"]),
            "colors": (self.colors.select("id_article", "id_color", "cod_article"), ["id_article", "id_color"]),
            "orders": (self.orders.select("id_order", "id_raw_material_order"), ["id_order"]),
        }

    @classmethod
    def read(cls, spark: SparkSession, root: str, variant: LoadVariant = OPTIMIZED, as_of: Column | None = None) -> "Lookups":
        tables = [scan_table(spark, root, t) for t in ("dim_article", "dim_raw", "dim_article_color", "raw_order")]
        if as_of is not None:
            tables[0] = tables[0].where(F.col("modification_date").isNull() | (F.col("modification_date") <= as_of))
            tables[1] = tables[1].where(F.col("modification_date").isNull() | (F.col("modification_date") <= as_of))
        return cls.current(*tables, variant=variant)


def enrich(rows: DataFrame, lookups: Lookups, variant: LoadVariant = OPTIMIZED) -> DataFrame:
    """Attach lookup attributes to grain rows; never adds or removes rows."""
    with_attrs = lk.resolve_attributes(rows, lookups.articles, lookups.raws, skip_unknown_article_values=variant.keep_deletes)
    return lk.attach_color_and_order(with_attrs, lookups.colors, lookups.orders, missing_order_key=0 if variant.keep_deletes else None)


RESOLVED = [*lk.ATTRIBUTES, "cod_article", "id_raw_material_order"]


def renew_attributes(fact: DataFrame, lookups: Lookups, run_time: Column, run_user: Column, variant: LoadVariant = OPTIMIZED) -> DataFrame:
    """Stored rows with their six looked-up columns as the lookups have them now; only rows that change get the modification stamps."""
    stored = fact.select(*[c for c in fact.columns if c not in RESOLVED], F.struct(*RESOLVED).alias("_stored"))
    resolved = enrich(stored, lookups, variant)
    changed = ~F.struct(*RESOLVED).eqNullSafe(F.col("_stored"))
    stamps = {"modification_date": run_time.cast("timestamp"), "modification_user": run_user.cast("string")}
    return resolved.select(*[F.when(changed, stamps[c]).otherwise(F.col(c)).alias(c) if c in stamps else F.col(c) for c in fact.columns])


def mark_tombstones(rows: DataFrame) -> DataFrame:
    """A final delete is kept as a closed zero-length row: end = start, not current."""
    final_delete = (F.col("action") == ACTION_DELETE) & F.col("filled_next").isNull()
    return rows.withColumn("end_date", F.when(final_delete, F.col("start_date")).otherwise(F.col("end_date"))).withColumn(
        "is_actual", F.when(final_delete, F.lit(0).cast("bigint")).otherwise(F.col("is_actual"))
    )


def history_rows(events: DataFrame, lookups: Lookups, variant: LoadVariant = OPTIMIZED, entities: DataFrame | None = None) -> DataFrame:
    """Extract, enrich, flatten, deduplicate; deletes dropped (or kept as tombstones).

    The lookups depend on the event alone, so they are joined before an event
    becomes many rows. The events are then placed by ``placed_by_start``, and
    no later step moves the rows again.
    """
    enriched = enrich(extract_events(events, variant, entities), lookups, variant)
    starting = enriched.withColumn("start_date", F.coalesce(F.col("event_date"), open_start()))
    flat = flatten_to_grain(placed_by_start(starting), drop_filled_zero_length=True)
    if variant.keep_deletes:
        flat = mark_tombstones(flat)
    rows = dedupe_to_grain(flat)
    return rows if variant.keep_deletes else rows.where(F.col("action") != ACTION_DELETE)


def placed_by_start(rows: DataFrame) -> DataFrame:
    """Rows partitioned by rule and start, two columns of the grain: grouping by the whole grain then needs no shuffle."""
    return rows.repartition("id_process_rule", "start_date")


def lineage(rows: DataFrame) -> Column:
    """The event that a row came from; its end is null while the row is current."""
    return F.struct(
        "event_name", "event_id", "event_pk", "ingest_date", "event_date", rows["filled_next"].alias("next_event_date"), F.lit("rule_events").alias("event_entity"),
    )


def conform(rows: DataFrame, load_date: Column, load_user: Column) -> DataFrame:
    """Cast to the fact schema and stamp the load; flags become booleans (-1 reads true)."""
    return rows.select(
        *[c for c in FACT_COLUMNS if c in rows.columns and c not in ("is_urgent", "is_first_order", "is_self_declaration", "load_date", "load_user")],
        F.col("is_urgent").cast("boolean").alias("is_urgent"),
        F.col("is_first_order").cast("boolean").alias("is_first_order"),
        F.col("is_self_declaration").cast("boolean").alias("is_self_declaration"),
        load_date.cast("timestamp").alias("load_date"),
        load_user.cast("string").alias("load_user"),
        F.lit(None).cast("timestamp").alias("modification_date"),
        F.lit(None).cast("string").alias("modification_user"),
        lineage(rows).alias("event_metadata"),
    ).select(*STORED_COLUMNS)


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows missing a required id are rejected (returned apart, with a reason)."""
    missing = F.col("id_process_rule").isNull() | F.col("id_process_status").isNull()
    reason = F.when(F.col("id_process_rule").isNull(), F.lit("no_rule_id")).otherwise(F.lit("no_status"))
    return rows.where(~missing), rows.where(missing).withColumn("reason", reason)


def build_fact(events: DataFrame, lookups: Lookups, variant: LoadVariant = OPTIMIZED, load_date: Column | None = None, load_user: Column | None = None,
               entities: DataFrame | None = None) -> DataFrame:
    """The whole history fact over ``events``, or that of some ``entities`` (distinct ``event_pk``), as a lazy DataFrame (stored columns)."""
    load_date = F.current_timestamp() if load_date is None else load_date
    load_user = F.current_user() if load_user is None else load_user
    kept, _ = split_rejected(history_rows(events, lookups, variant, entities))
    return conform(kept, load_date, load_user)


def write_fact(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """Publish ``fact`` as a new version clustered by start date; return it read back."""
    path = write_version(spark, fact, root, cluster_by="start_date")
    return spark.read.parquet(f"{path}/data")


# ---- queries over the data folder -------------------------------------------------------

def read_events(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "rule_events")


def full_build(spark: SparkSession, root: str, variant: LoadVariant = OPTIMIZED, ingested_before: Column | None = None) -> DataFrame:
    """Full build over the events of ``root`` (optionally only those ingested before a time)."""
    events = read_events(spark, root)
    if ingested_before is not None:
        events = events.where(F.col("ingest_date") < ingested_before)
    return build_fact(events, Lookups.read(spark, root, variant), variant)


def history_fact_full_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, conform and publish the fact as a new version of the fact table.

    Readers keep seeing the previous version until the new one is complete.
    """
    fact = full_build(spark, root)
    stored = write_fact(spark, fact, table_root(spark, "fact_rule_status", root))
    return stored.select(*FACT_COLUMNS)


def history_fact_tombstone_build(spark: SparkSession, root: str) -> DataFrame:
    """Legacy full build: deletes kept as tombstones, raw-material fallback on unknown article values."""
    return full_build(spark, root, LEGACY).select(*FACT_COLUMNS)


def history_consumption_view(spark: SparkSession, root: str) -> DataFrame:
    """Consumer projection: all history rows, without event metadata, ingest date and action."""
    fact = full_build(spark, root)
    fact.select(*CONSUMER_COLUMNS).createOrReplaceTempView("v_fact_rule_status")
    return spark.table("v_fact_rule_status")


def status_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per status: history rows and distinct rules with a current row in it."""
    fact = full_build(spark, root)
    return fact.groupBy("id_process_status").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct(F.when(F.col("is_actual") == 1, F.col("id_process_rule"))).alias("current_rules"),
    )
