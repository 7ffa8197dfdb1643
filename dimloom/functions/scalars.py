"""Column expressions used across the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open bounds of a validity interval and the unknown members of the lookups.
OPEN_START = "0000-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"
UNKNOWN_ID = -1
UNKNOWN_SEASON = -1111


def open_start() -> Column:
    return F.expr(f"timestamp'{OPEN_START}'")


def open_end() -> Column:
    return F.expr(f"timestamp'{OPEN_END}'")


def open_end_ntz() -> Column:
    return F.expr(f"timestamp_ntz'{OPEN_END}'")


def json_path(variant: Column, path: str, type_name: str) -> Column:
    """Typed value at a JSON path of a variant; NULL when absent, null or not castable.

    Numeric text counts as its number (``"12"`` reads as 12 for a bigint).
    """
    return F.try_variant_get(variant, path, type_name)


def json_path_or(variant: Column, path: str, type_name: str, default) -> Column:
    """``json_path`` with a default for absent, null or uncastable values."""
    return F.coalesce(json_path(variant, path, type_name), F.lit(default).cast(type_name))


def parse_iso_timestamp(text: Column, default: str | None = OPEN_END) -> Column:
    """ISO-8601 UTC text (``2024-01-02T03:04:05.678Z``) to a timestamp.

    Missing or unreadable text gives ``default`` (the open end by default).
    """
    parsed = text.try_cast("timestamp")
    if default is None:
        return parsed
    return F.coalesce(parsed, F.expr(f"timestamp'{default}'"))


def flag_to_int(variant: Column, path: str, missing: int) -> Column:
    """A JSON flag as 1/0: booleans, 0/1 numbers and true/false text; ``missing`` otherwise."""
    as_bool = json_path(variant, path, "boolean")
    return F.coalesce(as_bool.cast("int"), F.lit(missing))


def null_markers_to_null(text: Column, markers: tuple[str, ...] = ("", "NULL", "null")) -> Column:
    """Text equal to one of the landing NULL markers becomes SQL NULL."""
    return F.when(text.isin(*markers), F.lit(None).cast("string")).otherwise(text)


def parse_money(text: Column) -> tuple[Column, Column]:
    """Split price text into (amount, currency symbol).

    The amount keeps only digits, ``.``, ``+`` and ``-``; the currency is what
    is left without digits, ``.``, ``,``, ``+``, ``-`` and spaces, ``''`` when
    nothing is left, ``'-'`` when the price is NULL.
    """
    clean = null_markers_to_null(text, ("NULL", "null"))
    amount = F.regexp_replace(clean, r"[^0-9.+\-]", "").try_cast("double")
    currency = F.coalesce(F.regexp_replace(clean, r"[0-9.,+\- ]", ""), F.lit("-"))
    return amount, currency


def parse_grouped_number(text: Column, type_name: str = "double") -> Column:
    """Number text with thousands separators (``1,234.5``) to a number."""
    return F.regexp_replace(text, ",", "").try_cast(type_name)


def parse_bool_text(text: Column) -> Column:
    """``true``/``false`` text in any case to a boolean; anything else NULL."""
    low = F.lower(F.trim(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def surrogate_key(*cols: Column | str) -> Column:
    """A 64-bit id determined by the values alone, NULL being a value.

    Each value is encoded with a presence marker and its length before
    hashing, so NULL differs from any text and field boundaries cannot shift.
    The id is the first 15 hex digits of the MD5 digest (60 bits), so equal
    inputs give equal ids on any engine that has MD5.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        parts.append(F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def version_key(*cols: Column | str) -> Column:
    """A text id (full MD5 hex) for versions, e.g. (airport code, valid_from)."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        parts.append(F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)))
    return F.md5(F.concat_ws("|", *parts))


def shift_hours(ts: Column, hours: int) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def hour_window_start(now: Column, hours: int) -> Column:
    """Start of a lookback counted in hour boundaries: trunc(now, hour) - hours."""
    return F.date_trunc("hour", now) - F.make_dt_interval(F.lit(0), F.lit(hours))


def accuracy_ratio(errors: Column, validated: Column) -> Column:
    """1 - errors / validated; NULL when nothing was validated."""
    return F.lit(1.0) - F.try_divide(errors.cast("double"), validated.cast("double"))


def change_summary(inserted: Column, updated: Column) -> Column:
    """The load log message for a run."""
    return F.format_string("Inserted rows: %d. Updated rows: %d.", inserted, updated)
