"""Air quality as a star schema, hourly facts with their dimensions, and weekly trends by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.plans.air_quality import _MEASUREMENT_CTES, AIR_LOCATION_SENSORS_SQL, clean_measurements, location_sensors
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table


def location_dimension(sensors: DataFrame) -> DataFrame:
    """One row per location."""
    return sensors.select("location_id", "location_name", "locality", "country_code", "latitude", "longitude").distinct()


def hourly_facts(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location, pollutant and UTC hour: mean, maximum and number of valid readings.

    Readings without a location or pollutant are left out. Facts of locations
    that ``locations`` doesn't know are kept, without country and locality.
    """
    usable = readings.where("is_valid AND location_id IS NOT NULL AND parameter IS NOT NULL")
    hourly = usable.groupBy("location_id", "parameter", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("readings")
    )
    placed = hourly.join(locations.select("location_id", "country_code", "locality"), "location_id", "left")
    return placed.select("location_id", "parameter", "hour", "country_code", "locality", "avg_value", "max_value", "readings")


def time_dimension(facts: DataFrame) -> DataFrame:
    """One row per hour that has a fact."""
    hours = facts.select("hour").distinct()
    return hours.select(
        "hour", F.to_date("hour").alias("day"), F.year("hour").alias("year"), F.month("hour").alias("month"),
        F.weekday("hour").alias("weekday"), F.hour("hour").alias("hour_of_day"),
    )


def pollutant_dimension(facts: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per pollutant that has a fact, with the units that most of its sensors report (NULL if none does)."""
    counted = sensors.where("units IS NOT NULL").groupBy("parameter", "units").agg(F.count(F.lit(1)).alias("n"))
    units = counted.groupBy("parameter").agg(F.max_by("units", F.struct("n", "units")).alias("units"))
    return facts.select("parameter").distinct().join(units, "parameter", "left")


def build_star(landing: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``location``, ``hourly``, ``time`` and ``pollutant`` under ``folder`` and return the hourly facts."""
    spark, sensors = landing.sparkSession, location_sensors(landing)
    location_dimension(sensors).write.parquet(f"{folder}/location")
    hourly_facts(clean_measurements(landing), spark.read.parquet(f"{folder}/location")).write.parquet(f"{folder}/hourly")
    facts = spark.read.parquet(f"{folder}/hourly")
    time_dimension(facts).write.parquet(f"{folder}/time")
    pollutant_dimension(facts, sensors).write.parquet(f"{folder}/pollutant")
    return facts


def air_quality_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema from every landed response; returns its hourly facts."""
    return build_star(scan_table(spark, root, "air_landing"), run_dir(spark, "air_star"))


def region_trends(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country, pollutant and week from Monday: the mean of valid readings, and its ratio to the week before.

    Readings of unknown locations form a region of their own. A week without
    readings has no row, and the week after it nothing to compare with.
    """
    placed = readings.where("is_valid").join(locations.select("location_id", "country_code"), "location_id", "left")
    weekly = placed.groupBy("country_code", "parameter", F.to_date(F.date_trunc("week", "ts")).alias("week_start")).agg(
        F.avg("value").alias("avg_value"), F.count_distinct("location_id").alias("locations"), F.count(F.lit(1)).alias("readings")
    )
    before = Window.partitionBy("country_code", "parameter").orderBy("week_start")
    follows = F.lag("week_start").over(before) == F.date_sub("week_start", 7)
    compared = weekly.withColumn("previous_avg", F.when(follows, F.lag("avg_value").over(before)))
    return compared.withColumn("ratio", F.when(F.col("previous_avg") != 0, F.col("avg_value") / F.col("previous_avg")))


def air_region_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trends by region over every landed response."""
    landing = scan_table(spark, root, "air_landing")
    return region_trends(clean_measurements(landing), location_dimension(location_sensors(landing)))


# Reference SQL (DuckDB) for the hourly facts and the weekly trends, used by the tests.
_STAR_CTES = "WITH " + _MEASUREMENT_CTES + ", locations AS (SELECT DISTINCT location_id, country_code, locality FROM (" + AIR_LOCATION_SENSORS_SQL + "))"

AIR_QUALITY_STAR_SQL = _STAR_CTES + """
SELECT c.location_id, c.parameter, date_trunc('hour', c.ts) AS hour, l.country_code, l.locality,
  avg(c.value) AS avg_value, max(c.value) AS max_value, count(*) AS readings
FROM clean c LEFT JOIN locations l USING (location_id)
WHERE c.is_valid AND c.location_id IS NOT NULL AND c.parameter IS NOT NULL GROUP BY ALL"""

AIR_REGION_TRENDS_SQL = _STAR_CTES + """,
weekly AS (
  SELECT l.country_code, c.parameter, CAST(date_trunc('week', c.ts) AS DATE) AS week_start,
    avg(c.value) AS avg_value, count(DISTINCT c.location_id) AS locations, count(*) AS readings
  FROM clean c LEFT JOIN locations l USING (location_id) WHERE c.is_valid GROUP BY ALL
)
SELECT w.*, p.avg_value AS previous_avg, CASE WHEN p.avg_value <> 0 THEN w.avg_value / p.avg_value END AS ratio
FROM weekly w LEFT JOIN weekly p ON w.country_code IS NOT DISTINCT FROM p.country_code
  AND w.parameter IS NOT DISTINCT FROM p.parameter AND w.week_start = p.week_start + 7"""
