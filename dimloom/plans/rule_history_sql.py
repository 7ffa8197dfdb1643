"""Reference SQL (DuckDB dialect) for the rule history queries.

Written independently of the DataFrame code, over tables registered under
their own names, and used by the tests to check the Spark jobs. The CTE chain
mirrors the stated semantics step by step with plain per-entity windows.
"""

# Events: one row per event id, zero-length dropped, next time filled, typed payload.
EXTRACT_CTES = r"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_date) AS rn FROM rule_events WHERE __EVENT_FILTER__) WHERE rn = 1
), usable AS (
  SELECT * FROM dedup WHERE NOT (event_date IS NOT DISTINCT FROM next_event_date)
), seq AS (
  SELECT *, lead(event_date) OVER w AS following, row_number() OVER w AS rank_order
  FROM usable
  WINDOW w AS (PARTITION BY event_pk ORDER BY event_date ASC NULLS LAST, next_event_date ASC NULLS LAST,
               ingest_date ASC NULLS LAST, event_id ASC NULLS LAST)
), ext AS (
  SELECT event_id, event_pk, event_name,
    CASE WHEN event_name = 'RULEDelete' THEN 'DELETE' ELSE 'INSERT/UPDATE' END AS action,
    ingest_date, event_date, coalesce(next_event_date, following) AS next_event_date, rank_order,
    TRY_CAST(json_extract_string(payload, '$.RULE.PROCESS_RULE_id') AS BIGINT) AS id_process_rule,
    TRY_CAST(json_extract_string(payload, '$.RULE.PROCESS_status_id') AS BIGINT) AS id_process_status,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.article_id') AS BIGINT), -1) AS id_article,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.raw_material_code') AS BIGINT), -1) AS id_raw,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.color_id') AS BIGINT), -1) AS id_color,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.order_raw_material_code') AS BIGINT), -1) AS id_order,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.supplier_code') AS BIGINT), -1) AS id_supplier,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.document_type_code') AS BIGINT), -1) AS id_document_type,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.PROCESS_status_reason_id') AS BIGINT), -1) AS id_process_status_reason,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.draft_order_garment_code') AS BIGINT), -1) AS id_negotiation_order,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.BUYING_CENTER_code') AS BIGINT), -1) AS id_buying_center,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.RULE_level') AS BIGINT), -1) AS id_rule_level,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.sustainable_MATERIAL_group_id') AS BIGINT), -1) AS id_sustainable_material_group,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.delivery_number') AS BIGINT), -1) AS delivery_number,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.purchase_order_number') AS BIGINT), -1) AS order_number,
    coalesce(TRY_CAST(replace(replace(json_extract_string(payload, '$.RULE.deadline_date'), 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS deadline_date,
    coalesce(TRY_CAST(replace(replace(json_extract_string(payload, '$.RULE.date_created'), 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS date_created,
    coalesce(TRY_CAST(replace(replace(json_extract_string(payload, '$.RULE.urgent_date'), 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS urgent_date,
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(payload, '$.RULE.is_urgent') AS BOOLEAN) AS INTEGER), -1) AS is_urgent,
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(payload, '$.RULE.is_first_purchase_order_color') AS BOOLEAN) AS INTEGER), -1) AS is_first_order,
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(payload, '$.RULE.self_declaration') AS BOOLEAN) AS INTEGER), 0) AS is_self_declaration,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.composition_code') AS BIGINT), -1) AS top_comp,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.composition_type_code') AS BIGINT), -1) AS top_type,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.garment_zone_code') AS BIGINT), -1) AS top_zone,
    coalesce(TRY_CAST(json_extract_string(payload, '$.RULE.sustainable_MATERIAL_code') AS BIGINT), -1) AS top_sust,
    CASE WHEN json_type(payload, '$.RULE.documentList') = 'ARRAY' THEN json_extract(payload, '$.RULE.documentList') END AS docs,
    CASE WHEN json_type(payload, '$.RULE.MATERIALs') = 'ARRAY' THEN json_extract(payload, '$.RULE.MATERIALs') END AS mats
  FROM seq
)
"""

EXTRACT_COLUMNS_SQL = """event_id, event_pk, event_name, action, ingest_date, event_date, next_event_date, rank_order,
  id_process_rule, id_process_status, id_article, id_raw, id_color, id_order, id_supplier, id_document_type,
  id_process_status_reason, id_negotiation_order, id_buying_center, id_rule_level, id_sustainable_material_group,
  delivery_number, order_number, deadline_date, date_created, urgent_date, is_urgent, is_first_order, is_self_declaration"""

def with_events(ctes: str, event_filter: str = "TRUE") -> str:
    """The CTE chain over the rule_events rows matching ``event_filter``."""
    return ctes.replace("__EVENT_FILTER__", event_filter)


RULE_EVENT_EXTRACT_SQL = "WITH " + with_events(EXTRACT_CTES) + " SELECT " + EXTRACT_COLUMNS_SQL + " FROM ext"

# Grain rows of the optimized full build: filled zero-length dropped, flattened, deduplicated,
# deletes dropped, lookups attached, required ids present.
FACT_CTES = EXTRACT_CTES + r""",
kept AS (
  SELECT * FROM ext
  WHERE NOT (coalesce(event_date, TIMESTAMPTZ '0000-01-01 00:00:00+00') = coalesce(next_event_date, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
), doc_rows AS (
  SELECT k.*, d.doc FROM kept k
  LEFT JOIN LATERAL (SELECT unnest(from_json(k.docs, '["json"]')) AS doc) d ON true
), mat_rows AS (
  SELECT r.*, m.mat FROM doc_rows r
  LEFT JOIN LATERAL (SELECT unnest(from_json(r.mats, '["json"]')) AS mat) m ON true
), flat AS (
  SELECT *,
    coalesce(TRY_CAST(json_extract_string(doc, '$.PROCESS_document_id') AS BIGINT), -1) AS id_document_process,
    CASE WHEN mat IS NULL THEN top_comp ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.composition_code') AS BIGINT), -1) END AS id_composition,
    CASE WHEN mat IS NULL THEN top_type ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.composition_type_code') AS BIGINT), -1) END AS id_composition_type,
    CASE WHEN mat IS NULL THEN top_zone ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.garment_zone_code') AS BIGINT), -1) END AS id_product_zone,
    CASE WHEN mat IS NULL THEN top_sust ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.sustainable_MATERIAL_code') AS BIGINT), -1) END AS id_sustainable_material,
    TRY_CAST(json_extract_string(mat, '$.element_code') AS BIGINT) AS element_code
  FROM mat_rows
), flags AS (
  SELECT *,
    CASE WHEN element_code IS NULL OR element_code = id_article THEN -1 ELSE element_code END AS id_subarticle,
    coalesce(event_date, TIMESTAMPTZ '0000-01-01 00:00:00+00') AS start_date,
    coalesce(next_event_date, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_date,
    CASE WHEN next_event_date IS NULL THEN 1 ELSE 0 END AS is_actual,
    CASE WHEN id_sustainable_material = top_sust THEN 1 ELSE 0 END AS is_material_analytics_candidate
  FROM flat
), grain AS (
  SELECT * EXCLUDE (gr) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_process_rule, id_document_process, id_composition, id_composition_type,
      id_product_zone, id_sustainable_material, id_subarticle, start_date
      ORDER BY end_date ASC, ingest_date DESC, event_id ASC) AS gr FROM flags) WHERE gr = 1
), art AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_article ORDER BY modification_date DESC NULLS FIRST,
    id_brand DESC NULLS LAST, id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST) AS r
    FROM dim_article WHERE is_last_version = 1 AND id_article <> -1) WHERE r = 1
), raw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_raw ORDER BY modification_date DESC NULLS FIRST,
    id_brand DESC NULLS LAST, id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST) AS r
    FROM dim_raw WHERE is_last_version = 1 AND id_raw <> -1) WHERE r = 1
), col AS (
  SELECT id_article, id_color, max(cod_article) AS cod_article FROM dim_article_color WHERE is_last_version = 1 GROUP BY ALL
), ord AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_order ORDER BY modification_date DESC NULLS FIRST,
    id_raw_material_order DESC) AS r FROM raw_order) WHERE r = 1
), fact AS (
  SELECT g.id_process_rule, g.event_pk, g.id_process_status, g.id_process_status_reason, g.id_article, g.id_raw,
    g.id_color, coalesce(c.cod_article, -1) AS cod_article, g.id_document_process, g.id_document_type, g.id_supplier,
    g.id_negotiation_order, g.id_order, coalesce(o.id_raw_material_order, -1) AS id_raw_material_order,
    g.id_buying_center, g.id_rule_level, g.id_sustainable_material_group, g.delivery_number, g.order_number,
    g.id_composition, g.id_composition_type, g.id_product_zone, g.id_sustainable_material, g.id_subarticle,
    CASE WHEN g.id_subarticle <> -1 THEN 1 ELSE 0 END AS is_subarticle, g.is_material_analytics_candidate,
    g.id_order <> -1 AS is_mmpp,
    coalesce(a.id_brand, w.id_brand, -1) AS id_brand, coalesce(a.id_section, w.id_section, -1) AS id_section,
    coalesce(a.id_season, w.id_season, -1111) AS id_season, coalesce(a.id_product, w.id_product, -1) AS id_product,
    g.deadline_date, g.date_created, g.urgent_date, g.is_urgent <> 0 AS is_urgent, g.is_first_order <> 0 AS is_first_order,
    g.is_self_declaration <> 0 AS is_self_declaration, g.start_date, g.end_date, g.is_actual, g.ingest_date, g.action
  FROM grain g
  LEFT JOIN art a ON a.id_article = g.id_article
  LEFT JOIN raw w ON w.id_raw = g.id_raw
  LEFT JOIN col c ON c.id_article = g.id_article AND c.id_color = g.id_color
  LEFT JOIN ord o ON o.id_order = g.id_order AND g.id_order <> -1
  WHERE g.action <> 'DELETE' AND g.id_process_rule IS NOT NULL AND g.id_process_status IS NOT NULL
)
"""

STATUS_HISTORY_SUMMARY_SQL = "WITH " + with_events(FACT_CTES) + """
SELECT id_process_status, count(*) AS history_rows,
  count(DISTINCT CASE WHEN is_actual = 1 THEN id_process_rule END) AS current_rules
FROM fact GROUP BY id_process_status"""

SUPPLIER_RULE_BACKLOG_SQL = "WITH " + with_events(FACT_CTES) + """
SELECT id_supplier, id_process_status, count(DISTINCT id_process_rule) AS open_rules, count(*) AS open_rows,
  min(start_date) AS oldest_start
FROM fact WHERE is_actual = 1 GROUP BY id_supplier, id_process_status"""

FACT_ROWS_SQL = "WITH " + with_events(FACT_CTES) + " SELECT * FROM fact"

# Lookups: current members and latest order versions.
CURRENT_DIMENSION_MEMBERS_SQL = """
SELECT dimension, id, id_brand, id_section, id_season, id_product, modification_date FROM (
  SELECT 'article' AS dimension, id_article AS id, id_brand, id_section, id_season, id_product, modification_date,
    row_number() OVER (PARTITION BY id_article ORDER BY modification_date DESC NULLS FIRST, id_brand DESC NULLS LAST,
      id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST) AS r
  FROM dim_article WHERE is_last_version = 1 AND id_article <> -1
  UNION ALL
  SELECT 'raw', id_raw, id_brand, id_section, id_season, id_product, modification_date,
    row_number() OVER (PARTITION BY id_raw ORDER BY modification_date DESC NULLS FIRST, id_brand DESC NULLS LAST,
      id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST)
  FROM dim_raw WHERE is_last_version = 1 AND id_raw <> -1
) WHERE r = 1"""

LATEST_RAW_ORDER_SQL = """
SELECT id_order, id_raw_material_order, modification_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id_order ORDER BY modification_date DESC NULLS FIRST,
    id_raw_material_order DESC NULLS LAST) AS r FROM raw_order) WHERE r = 1"""

LAST_SUCCESSFUL_RUN_SQL = """
WITH runs AS (SELECT * FROM load_runs WHERE task_name = 'load_rule_status_fact'),
last AS (SELECT max(query_start_time) FILTER (WHERE state = 'SUCCEEDED') AS last_success, count(*) AS runs_considered FROM runs)
SELECT last_success, runs_considered,
  (SELECT count(*) FROM runs WHERE state = 'FAILED' AND query_start_time > last.last_success) AS failed_since
FROM last"""

# Consecutive non-delete events of an entity, by a plain per-entity window.
RULE_STATUS_TRANSITIONS_SQL = "WITH " + with_events(EXTRACT_CTES) + """,
nd AS (SELECT event_pk, id_process_status,
  lag(id_process_status) OVER (PARTITION BY event_pk ORDER BY rank_order) AS prev_status,
  row_number() OVER (PARTITION BY event_pk ORDER BY rank_order) AS pos
  FROM ext WHERE action <> 'DELETE')
SELECT prev_status AS from_status, id_process_status AS to_status, count(*) AS pairs, count(DISTINCT event_pk) AS rules
FROM nd WHERE pos > 1 GROUP BY ALL"""

# Late events by brute force: a later-dated event of the same entity ingested earlier.
LATE_EVENT_RULES_SQL = "WITH " + with_events(EXTRACT_CTES) + """,
d AS (SELECT event_id, event_pk, event_date, ingest_date FROM ext WHERE event_date IS NOT NULL),
later AS (
  SELECT a.event_id, a.event_pk, a.ingest_date, min(b.ingest_date) AS later_min
  FROM d a JOIN d b ON a.event_pk = b.event_pk AND b.event_date > a.event_date
  GROUP BY a.event_id, a.event_pk, a.ingest_date
)
SELECT event_pk, count(*) AS late_events,
  max(CAST(trunc((epoch_us(ingest_date) - epoch_us(later_min)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM later WHERE later_min < ingest_date GROUP BY event_pk"""

# Grain rows over every usable event (no second zero-length drop, deletes kept).
GRAIN_CTES = EXTRACT_CTES.replace("kept AS (", "unused AS (") + r""",
g_doc AS (
  SELECT k.*, d.doc FROM ext k LEFT JOIN LATERAL (SELECT unnest(from_json(k.docs, '["json"]')) AS doc) d ON true
), g_mat AS (
  SELECT r.*, m.mat FROM g_doc r LEFT JOIN LATERAL (SELECT unnest(from_json(r.mats, '["json"]')) AS mat) m ON true
), g_flat AS (
  SELECT *,
    coalesce(TRY_CAST(json_extract_string(doc, '$.PROCESS_document_id') AS BIGINT), -1) AS id_document_process,
    CASE WHEN mat IS NULL THEN top_comp ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.composition_code') AS BIGINT), -1) END AS id_composition,
    CASE WHEN mat IS NULL THEN top_type ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.composition_type_code') AS BIGINT), -1) END AS id_composition_type,
    CASE WHEN mat IS NULL THEN top_zone ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.garment_zone_code') AS BIGINT), -1) END AS id_product_zone,
    CASE WHEN mat IS NULL THEN top_sust ELSE coalesce(TRY_CAST(json_extract_string(mat, '$.sustainable_MATERIAL_code') AS BIGINT), -1) END AS id_sustainable_material,
    TRY_CAST(json_extract_string(mat, '$.element_code') AS BIGINT) AS element_code
  FROM g_mat
), g_flags AS (
  SELECT *,
    CASE WHEN element_code IS NULL OR element_code = id_article THEN -1 ELSE element_code END AS id_subarticle,
    coalesce(event_date, TIMESTAMPTZ '0000-01-01 00:00:00+00') AS start_date,
    coalesce(next_event_date, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_date,
    CASE WHEN next_event_date IS NULL THEN 1 ELSE 0 END AS is_actual,
    CASE WHEN id_sustainable_material = top_sust THEN 1 ELSE 0 END AS is_material_analytics_candidate
  FROM g_flat
), g_rows AS (
  SELECT * EXCLUDE (gr) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_process_rule, id_document_process, id_composition, id_composition_type,
      id_product_zone, id_sustainable_material, id_subarticle, start_date
      ORDER BY end_date ASC, ingest_date DESC, event_id ASC) AS gr FROM g_flags) WHERE gr = 1
)
"""

RULE_GRAIN_ROWS_SQL = "WITH " + with_events(GRAIN_CTES) + """
SELECT event_id, id_process_rule, id_document_process, id_composition, id_composition_type, id_product_zone,
  id_sustainable_material, id_subarticle, CASE WHEN id_subarticle <> -1 THEN 1 ELSE 0 END AS is_subarticle,
  is_material_analytics_candidate, id_order <> -1 AS is_mmpp, start_date, end_date, is_actual, action
FROM g_rows"""

RULES_AS_OF_SQL = "WITH " + with_events(FACT_CTES) + """
SELECT id_process_rule, id_document_process, id_composition, id_composition_type, id_product_zone, id_sustainable_material,
  id_subarticle, start_date, id_process_status, id_article, id_supplier, id_brand
FROM fact WHERE start_date <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00' < end_date"""

FACT_GRAIN_UNIQUE_CHECK_SQL = "WITH " + with_events(FACT_CTES) + """
SELECT id_process_rule, id_document_process, id_composition, id_composition_type, id_product_zone, id_sustainable_material,
  id_subarticle, start_date, count(*) AS rows
FROM fact GROUP BY ALL HAVING count(*) > 1"""

SETTLED_RULE_ROWS_SQL = "WITH " + with_events(EXTRACT_CTES) + """,
anchor AS (SELECT max(query_start_time) AS l FROM load_runs WHERE task_name = 'load_rule_status_fact' AND state = 'SUCCEEDED'),
win AS (SELECT e.* FROM ext e, anchor a WHERE e.ingest_date BETWEEN a.l - INTERVAL 1 MONTH AND a.l),
unsettled AS (SELECT DISTINCT event_pk FROM win, anchor a
  WHERE next_event_date > a.l AND next_event_date < TIMESTAMPTZ '9999-12-31 00:00:00+00')
SELECT event_id, event_pk, event_date, next_event_date, ingest_date FROM win
WHERE event_pk NOT IN (SELECT event_pk FROM unsettled)"""

DELETED_RULE_STILL_CURRENT_CHECK_SQL = "WITH " + with_events(FACT_CTES, "ingest_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'") + """,
all_events AS (SELECT DISTINCT * FROM rule_events WHERE event_date IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_pk ORDER BY event_date DESC, ingest_date DESC, event_id DESC) AS r
  FROM all_events) WHERE r = 1),
deleted AS (SELECT event_pk, TRY_CAST(json_extract_string(payload, '$.RULE.PROCESS_RULE_id') AS BIGINT) AS id_process_rule,
  event_date AS delete_date FROM latest
  WHERE json_extract_string(metadata, '$.action') = 'DELETE' AND event_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
cur AS (SELECT id_process_rule, count(*) AS current_rows FROM fact WHERE is_actual = 1 GROUP BY id_process_rule)
SELECT d.event_pk, d.id_process_rule, d.delete_date, c.current_rows FROM deleted d JOIN cur c USING (id_process_rule)"""

# Lookup attributes of every grain row (deletes included), as the fact enrichment resolves them.
RULE_FACT_ENRICHMENT_SQL = "WITH " + with_events(GRAIN_CTES) + """,
art AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_article ORDER BY modification_date DESC NULLS FIRST,
    id_brand DESC NULLS LAST, id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST) AS r
    FROM dim_article WHERE is_last_version = 1 AND id_article <> -1) WHERE r = 1
), raw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_raw ORDER BY modification_date DESC NULLS FIRST,
    id_brand DESC NULLS LAST, id_season DESC NULLS LAST, id_section DESC NULLS LAST, id_product DESC NULLS LAST) AS r
    FROM dim_raw WHERE is_last_version = 1 AND id_raw <> -1) WHERE r = 1
), col AS (
  SELECT id_article, id_color, max(cod_article) AS cod_article FROM dim_article_color WHERE is_last_version = 1 GROUP BY ALL
), ord AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_order ORDER BY modification_date DESC NULLS FIRST,
    id_raw_material_order DESC) AS r FROM raw_order) WHERE r = 1
)
SELECT g.id_process_rule, g.id_article, g.id_raw, g.id_color, g.id_order, g.start_date, g.id_document_process,
  coalesce(c.cod_article, -1) AS cod_article, coalesce(o.id_raw_material_order, -1) AS id_raw_material_order,
  coalesce(a.id_brand, w.id_brand, -1) AS id_brand, coalesce(a.id_section, w.id_section, -1) AS id_section,
  coalesce(a.id_season, w.id_season, -1111) AS id_season, coalesce(a.id_product, w.id_product, -1) AS id_product
FROM g_rows g
LEFT JOIN art a ON a.id_article = g.id_article
LEFT JOIN raw w ON w.id_raw = g.id_raw
LEFT JOIN col c ON c.id_article = g.id_article AND c.id_color = g.id_color
LEFT JOIN ord o ON o.id_order = g.id_order AND g.id_order <> -1"""

# Events that cannot enter the fact, with the first failing reason.
RULE_EVENT_QUARANTINE_SQL = r"""
WITH ev AS (SELECT DISTINCT event_id, event_pk, payload FROM rule_events),
ids AS (
  SELECT event_id, event_pk, payload,
    json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.RULE') = 'OBJECT' AS good,
    json_type(payload, '$.RULE.PROCESS_RULE_id') AS rt, json_extract_string(payload, '$.RULE.PROCESS_RULE_id') AS rv,
    json_type(payload, '$.RULE.PROCESS_status_id') AS st, json_extract_string(payload, '$.RULE.PROCESS_status_id') AS sv
  FROM ev
),
checked AS (
  SELECT *,
    CASE WHEN rt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rv AS BIGINT)
         WHEN rt = 'VARCHAR' AND regexp_full_match(trim(rv), '[+-]?[0-9]+') THEN TRY_CAST(trim(rv) AS BIGINT)
         WHEN rt = 'DOUBLE' AND TRY_CAST(rv AS DOUBLE) = floor(TRY_CAST(rv AS DOUBLE)) THEN TRY_CAST(TRY_CAST(rv AS DOUBLE) AS BIGINT) END AS rule_id,
    CASE WHEN st IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(sv AS BIGINT)
         WHEN st = 'VARCHAR' AND regexp_full_match(trim(sv), '[+-]?[0-9]+') THEN TRY_CAST(trim(sv) AS BIGINT)
         WHEN st = 'DOUBLE' AND TRY_CAST(sv AS DOUBLE) = floor(TRY_CAST(sv AS DOUBLE)) THEN TRY_CAST(TRY_CAST(sv AS DOUBLE) AS BIGINT) END AS status_id
  FROM ids
)
SELECT event_id, event_pk, reason FROM (
  SELECT event_id, event_pk,
    CASE WHEN NOT coalesce(good, false) THEN 'bad_payload'
         WHEN rule_id IS NULL THEN 'no_rule_id'
         WHEN status_id IS NULL THEN 'no_status'
         WHEN event_pk IS DISTINCT FROM 'RULE#' || CAST(rule_id AS VARCHAR) THEN 'key_mismatch' END AS reason
  FROM checked) WHERE reason IS NOT NULL"""

# Entities touched since 2024-03-31 22:00 UTC (two hour boundaries before 2024-04-01 00:30), with their whole history.
LOOKBACK_CHANGED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, event_pk, event_date, ingest_date, payload FROM rule_events),
w AS (SELECT TIMESTAMPTZ '2024-03-31 22:00:00+00' AS ws),
t1 AS (SELECT DISTINCT event_pk, 1 AS why FROM ev, w WHERE ingest_date >= ws),
arts AS (SELECT DISTINCT id_article FROM dim_article, w WHERE modification_date >= ws),
raws AS (SELECT DISTINCT id_raw FROM dim_raw, w WHERE modification_date >= ws),
t2 AS (SELECT DISTINCT e.event_pk, 2 AS why FROM ev e
       JOIN arts a ON TRY_CAST(json_extract_string(e.payload, '$.RULE.article_id') AS BIGINT) = a.id_article),
t3 AS (SELECT DISTINCT e.event_pk, 3 AS why FROM ev e
       JOIN raws r ON TRY_CAST(json_extract_string(e.payload, '$.RULE.raw_material_code') AS BIGINT) = r.id_raw),
t AS (SELECT event_pk, min(why) AS why FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3) GROUP BY event_pk)
SELECT e.event_id, e.event_pk, e.event_date, e.ingest_date,
  CASE t.why WHEN 1 THEN 'event' WHEN 2 THEN 'article' ELSE 'raw' END AS reason
FROM (SELECT DISTINCT event_id, event_pk, event_date, ingest_date FROM ev) e JOIN t USING (event_pk)"""

# Current members flagged as changed since their dimension's latest watermark.
CHANGED_DIMENSION_MEMBERS_SQL = """
WITH marks AS (SELECT source, max(delta_value) AS w FROM watermarks WHERE target = 'fact_rule_status' GROUP BY source),
members AS (""" + CURRENT_DIMENSION_MEMBERS_SQL + """),
flagged AS (
  SELECT m.dimension, m.id, m.id_season, m.modification_date,
    coalesce(m.modification_date >= k.w, false) AS is_new
  FROM members m LEFT JOIN marks k ON k.source = CASE WHEN m.dimension = 'article' THEN 'dim_article' ELSE 'dim_raw' END
)
SELECT f.*, (SELECT min(id_season) FROM flagged g WHERE g.dimension = f.dimension AND g.is_new) AS min_changed_season
FROM flagged f"""

# The watermark log after this run's two rows (run time 2024-07-02 04:52:00.123456 UTC), latest flagged.
WATERMARK_ADVANCE_SQL = """
WITH log AS (
  SELECT source, target, delta_value, modification_date FROM watermarks
  UNION ALL SELECT 'dim_article', 'fact_rule_status', TIMESTAMPTZ '2024-07-02 04:52:00+00', TIMESTAMPTZ '2024-07-02 04:52:00.123456+00'
  UNION ALL SELECT 'dim_raw', 'fact_rule_status', TIMESTAMPTZ '2024-07-02 04:52:00+00', TIMESTAMPTZ '2024-07-02 04:52:00.123456+00'
)
SELECT source, target, delta_value, modification_date,
  row_number() OVER (PARTITION BY source, target ORDER BY delta_value DESC, modification_date DESC) = 1 AS latest
FROM log"""
