"""Rule change events: extraction, flattening to the fact grain, deduplication.

Input is the raw event log: one row per delivered change event with a JSON
payload under ``RULE``. Fields are read once per event, before any fan-out,
and only typed columns travel through the shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import (
    UNKNOWN_ID,
    flag_to_int,
    json_path,
    json_path_or,
    open_end,
    open_start,
    parse_iso_timestamp,
)
from dimloom.operators.sequence import sequence_within_key, time_bucket

# Event name that marks a delete in the optimized load.
DELETE_EVENT_NAME = "RULEDelete"
ACTION_DELETE = "DELETE"
ACTION_UPSERT = "INSERT/UPDATE"

# Payload key (case-sensitive, under RULE) -> output column, for ids that default to -1.
ID_FIELDS = [
    ("article_id", "id_article"),
    ("raw_material_code", "id_raw"),
    ("color_id", "id_color"),
    ("order_raw_material_code", "id_order"),
    ("supplier_code", "id_supplier"),
    ("document_type_code", "id_document_type"),
    ("PROCESS_status_reason_id", "id_process_status_reason"),
    ("draft_order_garment_code", "id_negotiation_order"),
    ("BUYING_CENTER_code", "id_buying_center"),
    ("RULE_level", "id_rule_level"),
    ("sustainable_MATERIAL_group_id", "id_sustainable_material_group"),
    ("delivery_number", "delivery_number"),
    ("purchase_order_number", "order_number"),
]
DATE_FIELDS = ["deadline_date", "date_created", "urgent_date"]

# Material codes of a MATERIALs element (and of the top-level fallback material).
MATERIAL_FIELDS = [
    ("composition_code", "id_composition"),
    ("composition_type_code", "id_composition_type"),
    ("garment_zone_code", "id_product_zone"),
    ("sustainable_MATERIAL_code", "id_sustainable_material"),
]

# Order of events within an entity.
EVENT_ORDER = ["event_date", "next_event_date", "ingest_date", "event_id"]

GRAIN = [
    "id_process_rule",
    "id_document_process",
    "id_composition",
    "id_composition_type",
    "id_product_zone",
    "id_sustainable_material",
    "id_subarticle",
    "start_date",
]

EXTRACT_COLUMNS = [
    "event_id", "event_pk", "event_name", "action", "ingest_date", "event_date", "next_event_date",
    "rank_order", "id_process_rule", "id_process_status", "id_article", "id_raw", "id_color", "id_order",
    "id_supplier", "id_document_type", "id_process_status_reason", "id_negotiation_order",
    "id_buying_center", "id_rule_level", "id_sustainable_material_group", "delivery_number",
    "order_number", "deadline_date", "date_created", "urgent_date", "is_urgent", "is_first_order",
    "is_self_declaration",
]


@dataclass(frozen=True)
class LoadVariant:
    """Options where the optimized and the legacy (tombstone) loads differ."""

    delete_from_metadata: bool = False  # delete marker: metadata action instead of event name
    keep_deletes: bool = False  # store delete rows (final delete as a zero-length tombstone)
    missing_ids_as_unknown: bool = False  # NULL rule / status id becomes -1 instead of rejection


OPTIMIZED = LoadVariant()
LEGACY = LoadVariant(delete_from_metadata=True, keep_deletes=True, missing_ids_as_unknown=True)


def drop_zero_length(df: DataFrame, start: str = "event_date", end: str = "next_event_date") -> DataFrame:
    """Drop events whose two times are equal, or both NULL."""
    return df.where(~F.col(start).eqNullSafe(F.col(end)))


def _rule(path: str) -> str:
    return f"$.RULE.{path}"


def payload_columns(payload: Column, variant: LoadVariant = OPTIMIZED) -> list[Column]:
    """Typed payload fields of one event, plus its typed document and material arrays."""
    v = payload
    cols = [
        json_path(v, _rule("PROCESS_RULE_id"), "bigint").alias("id_process_rule"),
        json_path(v, _rule("PROCESS_status_id"), "bigint").alias("id_process_status"),
    ]
    cols += [json_path_or(v, _rule(k), "bigint", UNKNOWN_ID).alias(out) for k, out in ID_FIELDS]
    cols += [parse_iso_timestamp(json_path(v, _rule(k), "string")).alias(k) for k in DATE_FIELDS]
    cols += [
        flag_to_int(v, _rule("is_urgent"), -1).alias("is_urgent"),
        flag_to_int(v, _rule("is_first_purchase_order_color"), -1).alias("is_first_order"),
        flag_to_int(v, _rule("self_declaration"), 0).alias("is_self_declaration"),
    ]
    cols += [json_path_or(v, _rule(k), "bigint", UNKNOWN_ID).alias(f"top_{out}") for k, out in MATERIAL_FIELDS]
    docs = json_path(v, _rule("documentList"), "array<variant>")
    mats = json_path(v, _rule("MATERIALs"), "array<variant>")
    cols.append(
        F.transform(docs, lambda d: json_path(d, "$.PROCESS_document_id", "bigint")).alias("_docs")
    )
    cols.append(
        F.transform(
            mats,
            lambda m: F.struct(
                *[json_path(m, f"$.{k}", "bigint").alias(out) for k, out in MATERIAL_FIELDS],
                json_path(m, "$.element_code", "bigint").alias("element_code"),
            ),
        ).alias("_mats")
    )
    return cols


def classify_action(event_name: Column, metadata_action: Column, variant: LoadVariant) -> Column:
    """DELETE for a delete event, else INSERT/UPDATE (NULL included)."""
    is_delete = (metadata_action == F.lit(ACTION_DELETE)) if variant.delete_from_metadata else (event_name == F.lit(DELETE_EVENT_NAME))
    return F.when(F.coalesce(is_delete, F.lit(False)), F.lit(ACTION_DELETE)).otherwise(F.lit(ACTION_UPSERT))


def extract_events(events: DataFrame, variant: LoadVariant = OPTIMIZED, entities: DataFrame | None = None) -> DataFrame:
    """One typed row per usable event with its filled next time and rank.

    Steps: drop zero-length events; parse the payload (once, before the
    shuffle, dropping the free text); keep one copy of re-delivered events;
    order the events of each entity to fill the next time and the rank.
    With ``entities`` (distinct ``event_pk``), only their events are taken.

    The result carries the public columns plus internal ones
    (``filled_next``, ``metadata``, ``_docs``, ``_mats``, ``top_*``).
    """
    ev = drop_zero_length(events).withColumn("_bucket", time_bucket(F.col("event_date")))
    payload = F.try_parse_json(F.col("payload"))
    meta_action = F.get_json_object(F.col("metadata"), "$.action")
    typed = ev.select(
        "event_id", "event_pk", "event_name", "event_date", "next_event_date", "ingest_date", "metadata",
        classify_action(F.col("event_name"), meta_action, variant).alias("action"),
        *payload_columns(payload, variant),
        "_bucket",
    )
    if variant.missing_ids_as_unknown:
        typed = typed.withColumn("id_process_rule", F.coalesce("id_process_rule", F.lit(UNKNOWN_ID).cast("bigint")))
        typed = typed.withColumn("id_process_status", F.coalesce("id_process_status", F.lit(UNKNOWN_ID).cast("bigint")))
    if entities is not None:
        # Joined after parsing, and by the columns that the ordering window is partitioned by: if this join has to
        # shuffle, it moves typed columns instead of the free text, and the window needs no shuffle of its own.
        # An inner join, since Spark would move a semi join below the parsing.
        wanted = ev.select("event_pk", "_bucket").distinct().join(entities, "event_pk")
        typed = typed.join(wanted, ["event_pk", "_bucket"])
    # Copies of an event share its entity, time bucket and sort position, so the ordering
    # window's shuffle (typed columns only) also serves the de-duplication.
    seq = sequence_within_key(typed, "event_pk", "event_date", EVENT_ORDER, next_ts_out="_following", rank_out="rank_order",
                              bucket_col="_bucket", dedupe_on="event_id")
    return seq.withColumn("filled_next", F.coalesce(F.col("next_event_date"), F.col("_following"))).drop("_following")


def event_extract_view(extracted: DataFrame) -> DataFrame:
    """The public projection of extracted events (next time shown filled)."""
    return extracted.withColumn("next_event_date", F.col("filled_next")).select(*EXTRACT_COLUMNS)


def flatten_to_grain(extracted: DataFrame, drop_filled_zero_length: bool = False) -> DataFrame:
    """Documents x materials per event, with flags and validity bounds.

    An absent or empty document list gives one document -1; absent or empty
    materials give one material built from the top-level codes.
    """
    ev = extracted
    if drop_filled_zero_length:
        ev = ev.where(~F.coalesce(F.col("event_date"), open_start()).eqNullSafe(F.coalesce(F.col("filled_next"), open_end())))
    fallback = F.array(
        F.struct(
            *[F.col(f"top_{out}").alias(out) for _, out in MATERIAL_FIELDS],
            F.lit(None).cast("bigint").alias("element_code"),
        )
    )
    mats = F.when(F.size(F.col("_mats")) > 0, F.col("_mats")).otherwise(fallback)
    docs = F.when(F.size(F.col("_docs")) > 0, F.col("_docs"))
    exploded = ev.withColumn("_doc", F.explode_outer(docs)).withColumn("_mat", F.explode(mats))
    m = F.col("_mat")
    element = m.getField("element_code")
    subarticle = F.when(element.isNull() | (element == F.col("id_article")), F.lit(UNKNOWN_ID)).otherwise(element)
    cols = [
        F.coalesce(F.col("_doc"), F.lit(UNKNOWN_ID)).cast("bigint").alias("id_document_process"),
        *[F.coalesce(m.getField(out), F.lit(UNKNOWN_ID)).cast("bigint").alias(out) for _, out in MATERIAL_FIELDS],
        subarticle.cast("bigint").alias("id_subarticle"),
    ]
    flat = exploded.select("*", *cols).drop("_doc", "_mat", "_docs", "_mats")
    start = F.col("start_date") if "start_date" in flat.columns else F.coalesce(F.col("event_date"), open_start())
    candidate = F.col("id_sustainable_material") == F.col("top_id_sustainable_material")
    return flat.select(
        *[c for c in flat.columns if c != "start_date"],
        F.when(F.col("id_subarticle") != UNKNOWN_ID, 1).otherwise(0).cast("bigint").alias("is_subarticle"),
        (F.col("id_order") != UNKNOWN_ID).alias("is_mmpp"),
        F.when(candidate, 1).otherwise(0).cast("bigint").alias("is_material_analytics_candidate"),
        start.alias("start_date"),
        F.coalesce(F.col("filled_next"), open_end()).alias("end_date"),
        F.when(F.col("filled_next").isNull(), 1).otherwise(0).cast("bigint").alias("is_actual"),
    )


def rank_in_grain(rows: DataFrame, grain: list[str] = GRAIN) -> DataFrame:
    """Number the rows of each grain in ``_grain_rank``: the earliest end first, then the later ingest, then the smaller event id."""
    w = Window.partitionBy(*grain).orderBy(
        F.col("end_date").asc_nulls_last(), F.col("ingest_date").desc_nulls_last(), F.col("event_id").asc_nulls_last()
    )
    return rows.withColumn("_grain_rank", F.row_number().over(w))


def dedupe_to_grain(rows: DataFrame, grain: list[str] = GRAIN) -> DataFrame:
    """The first row of each grain.

    The grain includes the start time, so each group is small; the filter on
    the rank plans as a per-group top-1.
    """
    return rank_in_grain(rows, grain).where(F.col("_grain_rank") == 1).drop("_grain_rank")


GRAIN_ROW_COLUMNS = [
    "event_id", "id_process_rule", "id_document_process", "id_composition", "id_composition_type",
    "id_product_zone", "id_sustainable_material", "id_subarticle", "is_subarticle",
    "is_material_analytics_candidate", "is_mmpp", "start_date", "end_date", "is_actual", "action",
]


def grain_rows(events: DataFrame, variant: LoadVariant = OPTIMIZED, drop_filled_zero_length: bool = False) -> DataFrame:
    """Usable events flattened and deduplicated to one row per fact grain (all columns kept)."""
    return dedupe_to_grain(flatten_to_grain(extract_events(events, variant), drop_filled_zero_length))
