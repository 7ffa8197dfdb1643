"""Small rule-event inputs built in the tests (all values are made up for the tests)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import re

EVENT_SCHEMA = (
    "event_id string, event_pk string, event_name string, event_date timestamp, next_event_date timestamp, "
    "ingest_date timestamp, metadata string, payload string"
)


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def event(eid: str, rule: int, when: dt.datetime | None, name: str = "RULEUpdate", ingest: dt.datetime | None = None,
          next_date: dt.datetime | None = None, status: int = 1, docs=None, mats=None, **fields) -> tuple:
    body = {"PROCESS_RULE_id": rule, "PROCESS_status_id": status, "article_id": 7, "raw_material_code": 5,
            "composition_code": 1, "composition_type_code": 2, "garment_zone_code": 3, "sustainable_MATERIAL_code": 4}
    body.update(fields)
    if docs is not None:
        body["documentList"] = [{"PROCESS_document_id": d} for d in docs]
    if mats is not None:
        body["MATERIALs"] = mats
    action = "DELETE" if name == "RULEDelete" else "UPDATE"
    ingest = ingest or ((when or ts(1)) + dt.timedelta(minutes=5))
    return (eid, f"RULE#{rule}", name, when, next_date, ingest, json.dumps({"action": action}), json.dumps({"RULE": body}))


def lookups(spark):
    """Tiny lookup tables: article 7 (brand 1, season 10), raw 5 (brand 5, season 20)."""
    art = spark.createDataFrame(
        [(7, 1, 2, 10, 3, 1, dt.datetime(2024, 1, 1)), (-1, -1, -1, -1111, -1, 1, None)],
        "id_article bigint, id_brand bigint, id_section bigint, id_season bigint, id_product bigint, is_last_version int, modification_date timestamp",
    )
    raw = spark.createDataFrame(
        [(5, 5, 6, 20, 7, 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
        "id_raw bigint, id_brand bigint, id_section bigint, id_season bigint, id_product bigint, is_last_version int, "
        "modification_date timestamp, from_timestamp timestamp",
    )
    color = spark.createDataFrame([(70, 7, -1, 1)], "cod_article bigint, id_article bigint, id_color bigint, is_last_version int")
    order = spark.createDataFrame([(0, 99, None)], "id_order bigint, id_raw_material_order bigint, modification_date timestamp")
    return art, raw, color, order


def shuffled_by(df, column: str) -> int:
    """Shuffles in the plan of ``df`` that deal its rows out by ``column``."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return len(re.findall(rf"Exchange hashpartitioning\([^\n]*\b{column}#", plan.getvalue()))


def shuffles_with(df, column: str) -> int:
    """Shuffles in the plan of ``df`` that carry ``column``."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan.getvalue()))
