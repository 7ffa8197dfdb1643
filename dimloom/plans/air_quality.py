"""Air-quality API responses landed as JSON: typed entities, clean readings and daily indicators.

Each landed response is ``{"meta": {...}, "results": [...]}``; a failed
request was landed as the JSON value ``null``. Bodies are parsed once into a
variant and flattened with generators, never in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

# Daily-average thresholds and hourly alert levels per pollutant, in the units the API reports.
DEFAULT_THRESHOLDS = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "o3": 100.0, "so2": 40.0, "co": 4.0}
DEFAULT_ALERT_LEVELS = {"pm25": 35.0, "pm10": 100.0, "no2": 100.0, "o3": 120.0, "so2": 75.0, "co": 9.0}
DEFAULT_RANGE = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 3, 6, 0, tzinfo=dt.timezone.utc)

# Fields of the entities that the API returns.
NAMED = "id bigint, name string"
ENTITY_FIELDS = {
    "countries": "id bigint, code string, name string",
    "instruments": NAMED,
    "licenses": NAMED,
    "locations": "id bigint, name string, locality string, country struct<id: bigint, code: string>, "
    "coordinates struct<latitude: double, longitude: double>, "
    "sensors array<struct<id: bigint, name: string, parameter: struct<id: bigint, name: string, units: string>>>",
    "manufacturers": NAMED,
    "measurements": "sensor_id bigint, location_id bigint, parameter string, value double, datetime struct<utc: timestamp>",
    "owners": NAMED,
    "parameters": "id bigint, name string, units string, displayName string",
    "providers": NAMED,
    "sensors": "id bigint, location_id bigint",
}


def is_failed(body: Column) -> Column:
    """The body is the JSON value null (surrounding white space ignored)."""
    return body.rlike(r"\A\s*null\s*\z")


def response_elements(landing: DataFrame) -> DataFrame:
    """One row per element of ``results`` of every non-failed response: entity, path, landed_at, position, element."""
    ok = landing.where(~is_failed(F.col("body")))
    results = F.try_variant_get(F.try_parse_json(F.col("body")), "$.results", "array<variant>")
    return ok.select("entity", "path", "landed_at", F.posexplode(results).alias("position", "element"))


def failed_responses(landing: DataFrame) -> DataFrame:
    """Per entity and landing day: failed responses and all responses (days with a failure only)."""
    daily = landing.groupBy("entity", F.to_date("landed_at").alias("day")).agg(
        F.count_if(is_failed(F.col("body"))).alias("failed"), F.count(F.lit(1)).alias("landed")
    )
    return daily.where(F.col("failed") > 0)


def typed_entities(landing: DataFrame) -> DataFrame:
    """Elements as (entity, path, position, id, name, element text)."""
    e = response_elements(landing)
    el = F.col("element")
    ident = F.when(F.col("entity") == "measurements", F.try_variant_get(el, "$.sensor_id", "bigint")).otherwise(
        F.try_variant_get(el, "$.id", "bigint")
    )
    return e.select(
        "entity", "path", F.col("position").cast("bigint").alias("position"), ident.alias("id"),
        F.try_variant_get(el, "$.name", "string").alias("name"), F.to_json(el).alias("element"),
    )


def ingest_landing(landing: DataFrame, folder: str) -> DataFrame:
    """Write the elements of all landed responses under ``folder`` and return them.

    ``elements`` holds every entity, with the element as text; each known entity
    also has a table of its own with typed fields (NULL where a value has
    another type). ``failed_counts`` has the failed responses per entity.
    """
    spark = landing.sparkSession
    rows = typed_entities(landing)
    rows.write.partitionBy("entity").parquet(f"{folder}/elements")
    landing.groupBy("entity").agg(F.count_if(is_failed(F.col("body"))).alias("failed")).write.parquet(f"{folder}/failed_counts")
    elements = spark.read.schema(rows.schema).parquet(f"{folder}/elements")
    for entity, fields in ENTITY_FIELDS.items():
        typed = elements.where(F.col("entity") == entity).select("path", "position", F.from_json("element", fields).alias("fields"))
        typed.select("path", "position", "fields.*").write.parquet(f"{folder}/{entity}")
    return elements.select("entity", "path", "position", "id", "name", "element")


def air_quality_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every landed response; one table per entity and the failure counts are written."""
    return ingest_landing(scan_table(spark, root, "air_landing"), run_dir(spark, "air_ingest"))


def air_failed_responses(spark: SparkSession, root: str) -> DataFrame:
    return failed_responses(scan_table(spark, root, "air_landing"))


def location_sensors(landing: DataFrame) -> DataFrame:
    """One row per (location, sensor) from the latest landed response holding the location."""
    e = response_elements(landing.where(F.col("entity") == "locations"))
    el = F.col("element")
    locations = e.select(
        "landed_at", "path",
        F.try_variant_get(el, "$.id", "bigint").alias("location_id"),
        F.try_variant_get(el, "$.name", "string").alias("location_name"),
        F.try_variant_get(el, "$.locality", "string").alias("locality"),
        F.try_variant_get(el, "$.country.code", "string").alias("country_code"),
        F.try_variant_get(el, "$.coordinates.latitude", "double").alias("latitude"),
        F.try_variant_get(el, "$.coordinates.longitude", "double").alias("longitude"),
        F.try_variant_get(el, "$.sensors", "array<variant>").alias("sensors"),
    ).where(F.col("location_id").isNotNull())
    w = Window.partitionBy("location_id").orderBy(F.col("landed_at").desc(), F.col("path").desc())
    latest = locations.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    s = F.col("sensor")
    return latest.select("*", F.explode("sensors").alias("sensor")).select(
        "location_id", F.try_variant_get(s, "$.id", "bigint").alias("sensor_id"), "location_name", "locality",
        "country_code", "latitude", "longitude",
        F.try_variant_get(s, "$.parameter.name", "string").alias("parameter"),
        F.try_variant_get(s, "$.parameter.units", "string").alias("units"),
    ).where(F.col("sensor_id").isNotNull())


def air_location_sensors(spark: SparkSession, root: str) -> DataFrame:
    return location_sensors(scan_table(spark, root, "air_landing"))


def clean_measurements(landing: DataFrame) -> DataFrame:
    """One reading per (sensor, time): the first in landing path order; invalid values flagged, not dropped."""
    e = response_elements(landing.where(F.col("entity") == "measurements"))
    el = F.col("element")
    rows = e.select(
        "path", "position",
        F.try_variant_get(el, "$.sensor_id", "bigint").alias("sensor_id"),
        F.try_variant_get(el, "$.datetime.utc", "string").try_cast("timestamp").alias("ts"),
        F.try_variant_get(el, "$.location_id", "bigint").alias("location_id"),
        F.try_variant_get(el, "$.parameter", "string").alias("parameter"),
        F.try_variant_get(el, "$.value", "double").alias("value"),
    ).where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    first = rows.groupBy("sensor_id", "ts").agg(
        F.min_by(F.struct("location_id", "parameter", "value"), F.struct("path", "position")).alias("_r")
    )
    return first.select(
        "sensor_id", "ts", "_r.location_id", "_r.parameter", "_r.value",
        F.coalesce(F.col("_r.value") >= 0, F.lit(False)).alias("is_valid"),
    )


def air_measurements_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_measurements(scan_table(spark, root, "air_landing"))


def measurements_range(readings: DataFrame, sensors: DataFrame, location_id: Column, start: Column, end: Column) -> DataFrame:
    """Readings of the location's sensors with start <= ts < end."""
    own = sensors.where(F.col("location_id") == location_id).select("sensor_id").distinct()
    return readings.join(own, "sensor_id", "left_semi").where((F.col("ts") >= start) & (F.col("ts") < end)).select(
        "sensor_id", "ts", "parameter", "value"
    )


def sensor_measurements_range(spark: SparkSession, root: str, location_id: int | None = None,
                              start: dt.datetime = DEFAULT_RANGE[0], end: dt.datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Measurements of one location's sensors in a time range (default: the lowest location id landed)."""
    landing = scan_table(spark, root, "air_landing")
    sensors = location_sensors(landing)
    loc = F.lit(location_id) if location_id is not None else sensors.agg(F.min("location_id")).first()[0]
    loc_col = loc if isinstance(loc, Column) else F.lit(loc)
    return measurements_range(clean_measurements(landing), sensors, loc_col, F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))


def measurement_pages(readings: DataFrame, sensors: DataFrame, per_sensor: int = 1000, page: int = 1, limit: int = 1000) -> DataFrame:
    """At most ``per_sensor`` readings per sensor (earliest first) of the sensors on one page of locations."""
    locations = sensors.select("location_id").distinct().orderBy("location_id").offset((page - 1) * limit).limit(limit)
    on_page = sensors.join(locations, "location_id", "left_semi").select("sensor_id").distinct()
    w = Window.partitionBy("sensor_id").orderBy("ts")
    ranked = readings.join(on_page, "sensor_id", "left_semi").withColumn("rank_in_sensor", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank_in_sensor") <= per_sensor).select("sensor_id", "ts", "value", "rank_in_sensor")


def sensor_measurement_pages(spark: SparkSession, root: str, per_sensor: int = 1000, page: int = 1, limit: int = 1000) -> DataFrame:
    landing = scan_table(spark, root, "air_landing")
    return measurement_pages(clean_measurements(landing), location_sensors(landing), per_sensor, page, limit)


def daily_averages(readings: DataFrame) -> DataFrame:
    """Per location, pollutant and UTC day: average, minimum, maximum, count and hours of valid readings."""
    valid = readings.where("is_valid")
    return valid.groupBy("location_id", "parameter", F.to_date("ts").alias("day")).agg(
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("readings"), F.count_distinct(F.date_trunc("hour", "ts")).alias("hours_covered"),
    )


def air_daily_pollutant_averages(spark: SparkSession, root: str) -> DataFrame:
    return daily_averages(clean_measurements(scan_table(spark, root, "air_landing")))


def _levels(levels: dict[str, float]) -> Column:
    return F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(float(v)))])


def days_above(daily: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Per location and pollutant with a threshold: days, days above it and their share."""
    with_thr = daily.withColumn("_thr", _levels(thresholds)[F.col("parameter")]).where(F.col("_thr").isNotNull())
    agg = with_thr.groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("avg_value") > F.col("_thr")).alias("days_above")
    )
    return agg.withColumn("share_above", F.col("days_above") / F.col("days"))


def air_days_above_threshold(spark: SparkSession, root: str, thresholds: dict[str, float] | None = None) -> DataFrame:
    daily = daily_averages(clean_measurements(scan_table(spark, root, "air_landing")))
    return days_above(daily, thresholds or DEFAULT_THRESHOLDS)


def measurement_gaps(readings: DataFrame) -> DataFrame:
    """Maximal runs of whole UTC hours without any reading, between a sensor's first and last reading."""
    hours = readings.select("sensor_id", F.date_trunc("hour", "ts").alias("hour")).distinct()
    w = Window.partitionBy("sensor_id").orderBy("hour")
    nxt = hours.withColumn("_next", F.lead("hour").over(w))
    gap_hours = ((F.unix_seconds("_next") - F.unix_seconds("hour")) / 3600).cast("bigint") - 1
    return nxt.where(gap_hours >= 1).select(
        "sensor_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), F.col("_next").alias("gap_end"),
        gap_hours.alias("missing_hours"),
    )


def air_measurement_gaps(spark: SparkSession, root: str) -> DataFrame:
    return measurement_gaps(clean_measurements(scan_table(spark, root, "air_landing")))


def alert_flags(readings: DataFrame, levels: dict[str, float], min_hours: int = 1) -> DataFrame:
    """Per location, pollutant and day: hours with a valid reading above the alert level, the flag and the peak."""
    valid = readings.where("is_valid").withColumn("_lvl", _levels(levels)[F.col("parameter")])
    over = F.when(F.col("value") > F.col("_lvl"), F.date_trunc("hour", "ts"))
    agg = valid.groupBy("location_id", "parameter", F.to_date("ts").alias("day")).agg(
        F.count_distinct(over).alias("hours_over"), F.max("value").alias("peak")
    )
    return agg.select("location_id", "parameter", "day", "hours_over", (F.col("hours_over") >= min_hours).alias("alert"), "peak")


def air_daily_alert_flags(spark: SparkSession, root: str, levels: dict[str, float] | None = None, min_hours: int = 1) -> DataFrame:
    return alert_flags(clean_measurements(scan_table(spark, root, "air_landing")), levels or DEFAULT_ALERT_LEVELS, min_hours)


def land_json(landing: DataFrame, folder: str, run_time: dt.datetime, stage: str = "raw") -> None:
    """Write each body as a JSON line under stage / entity / run_ts (UTC yyyyMMddTHHmmss)."""
    run_ts = run_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    landing.where(~is_failed(F.col("body"))).select(
        F.lit(stage).alias("stage"), "entity", F.lit(run_ts).alias("run_ts"), F.regexp_replace("body", "[\r\n]+", " ").alias("value")
    ).write.partitionBy("stage", "entity", "run_ts").text(folder)


def landed_json_write(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write the landed responses partitioned by stage, entity and run time, then read the files back."""
    folder = run_dir(spark, "air_landed_json")
    land_json(scan_table(spark, root, "air_landing"), folder, run_time)
    back = spark.read.schema("value string, stage string, entity string, run_ts string").text(folder)
    return back.select("stage", "entity", "run_ts", F.col("value").alias("body"))


# Reference SQL (DuckDB) for the failure count, used by the tests.
AIR_FAILED_RESPONSES_SQL = """
SELECT entity, CAST(landed_at AS DATE) AS day, count(*) FILTER (WHERE trim(body) = 'null') AS failed, count(*) AS landed
FROM air_landing GROUP BY ALL HAVING count(*) FILTER (WHERE trim(body) = 'null') > 0"""

# Reference SQL (DuckDB) for the flattened readings and the daily indicators, used by the tests.
_MEASUREMENT_CTES = """
m AS (SELECT path, body FROM air_landing WHERE entity = 'measurements' AND trim(body) <> 'null'),
e AS (
  SELECT path, pos, json_extract(body, '$.results[' || pos || ']') AS el
  FROM m, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.results')), 0) AS BIGINT))) AS pos)
),
r AS (
  SELECT path, pos, TRY_CAST(json_extract_string(el, '$.sensor_id') AS BIGINT) AS sensor_id,
    TRY_CAST(json_extract_string(el, '$.datetime.utc') AS TIMESTAMPTZ) AS ts,
    TRY_CAST(json_extract_string(el, '$.location_id') AS BIGINT) AS location_id,
    json_extract_string(el, '$.parameter') AS parameter,
    TRY_CAST(json_extract_string(el, '$.value') AS DOUBLE) AS value
  FROM e
),
clean AS (
  SELECT sensor_id, ts, location_id, parameter, value, coalesce(value >= 0, false) AS is_valid FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY path, pos) AS rn
    FROM r WHERE sensor_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
)
"""

AIR_MEASUREMENTS_CLEAN_SQL = "WITH " + _MEASUREMENT_CTES + " SELECT * FROM clean"

AIR_DAILY_POLLUTANT_AVERAGES_SQL = "WITH " + _MEASUREMENT_CTES + """
SELECT location_id, parameter, CAST(ts AS DATE) AS day, avg(value) AS avg_value, min(value) AS min_value,
  max(value) AS max_value, count(*) AS readings, count(DISTINCT date_trunc('hour', ts)) AS hours_covered
FROM clean WHERE is_valid GROUP BY ALL"""

AIR_MEASUREMENT_GAPS_SQL = "WITH " + _MEASUREMENT_CTES + """,
h AS (SELECT DISTINCT sensor_id, date_trunc('hour', ts) AS hour FROM clean),
n AS (SELECT sensor_id, hour, lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS nxt FROM h)
SELECT sensor_id, hour + INTERVAL 1 HOUR AS gap_start, nxt AS gap_end,
  CAST(date_diff('hour', hour, nxt) - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND date_diff('hour', hour, nxt) > 1"""

_LEVELS_SQL = "(VALUES " + ", ".join(f"('{k}', {v})" for k, v in DEFAULT_ALERT_LEVELS.items()) + ") AS lv(parameter, level)"
_THRESHOLDS_SQL = "(VALUES " + ", ".join(f"('{k}', {v})" for k, v in DEFAULT_THRESHOLDS.items()) + ") AS th(parameter, threshold)"

AIR_DAILY_ALERT_FLAGS_SQL = "WITH " + _MEASUREMENT_CTES + """
SELECT c.location_id, c.parameter, CAST(c.ts AS DATE) AS day,
  count(DISTINCT CASE WHEN c.value > lv.level THEN date_trunc('hour', c.ts) END) AS hours_over,
  count(DISTINCT CASE WHEN c.value > lv.level THEN date_trunc('hour', c.ts) END) >= 1 AS alert,
  max(c.value) AS peak
FROM clean c LEFT JOIN """ + _LEVELS_SQL + """ USING (parameter)
WHERE c.is_valid GROUP BY ALL"""

AIR_DAYS_ABOVE_THRESHOLD_SQL = "WITH " + _MEASUREMENT_CTES + """,
daily AS (SELECT location_id, parameter, CAST(ts AS DATE) AS day, avg(value) AS avg_value FROM clean WHERE is_valid GROUP BY ALL)
SELECT d.location_id, d.parameter, count(*) AS days, count(*) FILTER (WHERE d.avg_value > th.threshold) AS days_above,
  count(*) FILTER (WHERE d.avg_value > th.threshold) / count(*) AS share_above
FROM daily d JOIN """ + _THRESHOLDS_SQL + """ USING (parameter) GROUP BY d.location_id, d.parameter"""

AIR_LOCATION_SENSORS_SQL = """
WITH l AS (SELECT path, landed_at, body FROM air_landing WHERE entity = 'locations' AND trim(body) <> 'null'),
e AS (
  SELECT path, landed_at, json_extract(body, '$.results[' || pos || ']') AS loc
  FROM l, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.results')), 0) AS BIGINT))) AS pos)
),
latest AS (
  SELECT * FROM (SELECT *, TRY_CAST(json_extract_string(loc, '$.id') AS BIGINT) AS location_id,
    row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(loc, '$.id') AS BIGINT) ORDER BY landed_at DESC, path DESC) AS r
    FROM e) WHERE r = 1 AND location_id IS NOT NULL
),
s AS (
  SELECT latest.*, json_extract(loc, '$.sensors[' || i || ']') AS sensor
  FROM latest, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(loc, '$.sensors')), 0) AS BIGINT))) AS i)
)
SELECT location_id, TRY_CAST(json_extract_string(sensor, '$.id') AS BIGINT) AS sensor_id,
  json_extract_string(loc, '$.name') AS location_name, json_extract_string(loc, '$.locality') AS locality,
  json_extract_string(loc, '$.country.code') AS country_code,
  TRY_CAST(json_extract_string(loc, '$.coordinates.latitude') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(loc, '$.coordinates.longitude') AS DOUBLE) AS longitude,
  json_extract_string(sensor, '$.parameter.name') AS parameter, json_extract_string(sensor, '$.parameter.units') AS units
FROM s WHERE TRY_CAST(json_extract_string(sensor, '$.id') AS BIGINT) IS NOT NULL"""
