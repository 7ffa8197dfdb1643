"""The flight star schema: bronze strings -> silver -> airport history -> dimensions -> fact.

Bronze holds 27 nullable strings per flight as landed. Silver types them and
keeps one row per (flight number, departure). Airports get a type-2 history
from both ends of every flight; city, country, weather, currency and delay
type are rebuilt as type-1 dimensions; the fact carries the measures and the
surrogate keys valid at departure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import (
    null_markers_to_null,
    parse_bool_text,
    parse_grouped_number,
    parse_money,
    surrogate_key,
)
from dimloom.operators import dimensions as dims
from dimloom.operators.intervals import interval_overlaps, point_in_time_join
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

# Bronze column order of the landed flight CSV files (loaded by position).
BRONZE_COLUMNS = [
    "avgticketprice", "cancelled", "dest", "destairportid", "destcityname", "destcountry", "destlocation",
    "destregion", "destweather", "distancekilometers", "distancemiles", "flightdelay", "flightdelaymin",
    "flightdelaytype", "flightnum", "flighttimehour", "flighttimemin", "origin", "originairportid",
    "origincityname", "origincountry", "originlocation", "originregion", "originweather", "dayofweek",
    "hour_of_day", "departure_timestamp",
]
BRONZE_SCHEMA = ", ".join(f"{c} string" for c in BRONZE_COLUMNS)

SILVER_COLUMNS = [
    "flight_id", "flight_number", "departure_timestamp", "origin_airport_name", "origin_airport_id", "origin_city",
    "origin_country", "origin_latitude", "origin_longitude", "origin_weather", "destination_airport_name",
    "destination_airport_id", "destination_city", "destination_country", "destination_latitude",
    "destination_longitude", "destination_weather", "avg_ticket_price", "currency", "is_cancelled", "distance_km",
    "distance_miles", "is_flight_delayed", "flight_delay_min", "flight_delay_type", "flight_time_hours",
    "flight_time_minutes",
]
FACT_COLUMNS = [
    "flight_id", "flight_number", "departure_timestamp", "avg_ticket_price", "distance_km", "distance_miles",
    "is_cancelled", "is_flight_delayed", "flight_delay_min", "flight_time_hours", "flight_time_minutes",
    "origin_airport_id", "destination_airport_id", "origin_city_id", "destination_city_id", "origin_country_id",
    "destination_country_id", "flight_delay_type_id", "currency_id",
]
AIRPORT_ATTRS = ["airport_name", "city_name", "country", "latitude", "longitude"]
ROLES = {"origin": "origin", "destination": "destination"}
DEFAULT_NOW = dt.datetime(2024, 7, 2, 0, 0)


# ---- silver ------------------------------------------------------------------------------

def _location(text: Column, field: str) -> Column:
    return F.try_variant_get(F.try_parse_json(text), f"$.{field}", "double")


def _whole_number(text: Column) -> Column:
    return F.round(F.regexp_replace(text, ",", "").try_cast("decimal(38,6)")).cast("bigint")


def type_flights(bronze: DataFrame) -> DataFrame:
    """All-string bronze rows typed to the silver columns (no deduplication yet)."""
    b = bronze.select(
        *[null_markers_to_null(F.col(c)).alias(c) for c in BRONZE_COLUMNS]
    )
    amount, currency = parse_money(F.col("avgticketprice"))
    departure = F.regexp_replace(F.col("departure_timestamp"), "T", " ").try_cast("timestamp_ntz")
    typed = b.select(
        F.col("flightnum").alias("flight_number"),
        departure.alias("departure_timestamp"),
        F.col("origin").alias("origin_airport_name"),
        F.col("originairportid").alias("origin_airport_id"),
        F.col("origincityname").alias("origin_city"),
        F.col("origincountry").alias("origin_country"),
        _location(F.col("originlocation"), "lat").alias("origin_latitude"),
        _location(F.col("originlocation"), "lon").alias("origin_longitude"),
        F.col("originweather").alias("origin_weather"),
        F.col("dest").alias("destination_airport_name"),
        F.col("destairportid").alias("destination_airport_id"),
        F.col("destcityname").alias("destination_city"),
        F.col("destcountry").alias("destination_country"),
        _location(F.col("destlocation"), "lat").alias("destination_latitude"),
        _location(F.col("destlocation"), "lon").alias("destination_longitude"),
        F.col("destweather").alias("destination_weather"),
        amount.alias("avg_ticket_price"),
        currency.alias("currency"),
        parse_bool_text(F.col("cancelled")).alias("is_cancelled"),
        parse_grouped_number(F.col("distancekilometers")).alias("distance_km"),
        parse_grouped_number(F.col("distancemiles")).alias("distance_miles"),
        parse_bool_text(F.col("flightdelay")).alias("is_flight_delayed"),
        _whole_number(F.col("flightdelaymin")).alias("flight_delay_min"),
        F.col("flightdelaytype").alias("flight_delay_type"),
        parse_grouped_number(F.col("flighttimehour")).alias("flight_time_hours"),
        parse_grouped_number(F.col("flighttimemin")).alias("flight_time_minutes"),
    )
    return typed.select(surrogate_key("flight_number", "departure_timestamp").alias("flight_id"), *typed.columns)


def one_per_flight(typed: DataFrame) -> DataFrame:
    """One whole row per (flight number, departure); the choice among differing rows is deterministic."""
    w = Window.partitionBy("flight_number", "departure_timestamp").orderBy(F.md5(F.to_json(F.struct(*[F.col(c) for c in typed.columns]))))
    return typed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def split_flight_rows(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a flight number and a departure, rejected rows with a reason)."""
    ok = F.col("flight_number").isNotNull() & F.col("departure_timestamp").isNotNull()
    reason = F.when(F.col("flight_number").isNull(), F.lit("no_flight_number")).otherwise(F.lit("no_departure"))
    return typed.where(ok), typed.where(~ok).withColumn("reason", reason)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    kept, _ = split_flight_rows(type_flights(bronze))
    return one_per_flight(kept).select(*SILVER_COLUMNS)


def silver_flights_build(spark: SparkSession, root: str) -> DataFrame:
    """Type bronze flights into silver; rows without flight number or departure go to quarantine."""
    kept, rejected = split_flight_rows(type_flights(scan_table(spark, root, "raw_flights")))
    rejected.write.parquet(run_dir(spark, "silver_flights_quarantine"))
    return one_per_flight(kept).select(*SILVER_COLUMNS)


def money_parse(raw: DataFrame) -> DataFrame:
    """Distinct price texts split into amount and currency (NULL, 'NULL' and 'null' read as no price)."""
    prices = raw.select(F.col("avgticketprice").alias("price_text")).distinct()
    amount, currency = parse_money(F.col("price_text"))
    return prices.select("price_text", amount.alias("amount"), currency.alias("currency"))


def flight_money_parse(spark: SparkSession, root: str) -> DataFrame:
    return money_parse(scan_table(spark, root, "raw_flights"))


def after_high_water(source: DataFrame, target: DataFrame, ts: str = "departure_timestamp", lookback_hours: int = 0) -> DataFrame:
    """Source rows strictly newer than the target's latest ``ts`` (all of them when the target is empty)."""
    high = target.agg(F.max(ts).alias("_high"))
    bound = F.col("_high") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    return source.where(F.col(ts).isNotNull()).crossJoin(F.broadcast(high)).where(F.col("_high").isNull() | (F.col(ts) > bound)).drop("_high")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace target rows with the same key, add the rest."""
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def incremental_silver(silver: DataFrame, new_bronze: DataFrame) -> DataFrame:
    """Silver after an incremental load: departures after silver's latest, one per flight, upserted by id."""
    kept, _ = split_flight_rows(type_flights(new_bronze))
    fresh = one_per_flight(after_high_water(kept, silver)).select(*SILVER_COLUMNS)
    return upsert(silver, fresh, "flight_id")


# ---- airports and dimensions -------------------------------------------------------------

def airport_sightings(silver: DataFrame) -> DataFrame:
    """Both ends of every flight as (airport description, departure) rows."""
    roles = {
        role: {
            "airport_code": f"{prefix}_airport_id", "airport_name": f"{prefix}_airport_name", "city_name": f"{prefix}_city",
            "country": f"{prefix}_country", "latitude": f"{prefix}_latitude", "longitude": f"{prefix}_longitude",
        }
        for role, prefix in ROLES.items()
    }
    return dims.stack_roles(silver, roles, keep=["departure_timestamp"])


def airport_first_last(silver: DataFrame) -> DataFrame:
    seen = airport_sightings(silver).where(F.col("airport_code").isNotNull())
    return dims.first_last_seen(seen, ["airport_code", *AIRPORT_ATTRS], "departure_timestamp")


def airport_history(silver: DataFrame) -> DataFrame:
    """SCD2 airport versions: each distinct description opens at its first sighting."""
    chained = dims.chain_versions(airport_first_last(silver), "airport_code", AIRPORT_ATTRS)
    history = chained.select("airport_code", *AIRPORT_ATTRS, "valid_from", "valid_to", "is_current")
    return dims.publish_scd2(history, ["airport_code", *AIRPORT_ATTRS], "airport_id")


def airport_daily_replay(silver: DataFrame) -> DataFrame:
    """The airport snapshot as if run once per departure day, in order.

    Applying ``snapshot_update`` day by day keeps the first sighting of each
    description per day and collapses a description equal to the open
    version. The same sequence, computed in one pass, is the collapse of
    consecutive equal descriptions over the per-day first sightings.
    """
    seen = airport_sightings(silver).where(F.col("airport_code").isNotNull())
    per_day = seen.groupBy("airport_code", *AIRPORT_ATTRS, F.to_date("departure_timestamp").alias("_day")).agg(
        F.min("departure_timestamp").alias("first_seen")
    ).drop("_day")
    runs = dims.collapse_repeats(per_day, "airport_code", AIRPORT_ATTRS, "first_seen")
    return dims.chain_versions(runs, "airport_code", AIRPORT_ATTRS).select(
        "airport_code", *AIRPORT_ATTRS, "valid_from", "valid_to", "is_current"
    )


def dim_city(silver: DataFrame) -> DataFrame:
    roles = {r: {"city": f"{p}_city", "country": f"{p}_country"} for r, p in ROLES.items()}
    return dims.scd1_dimension(dims.stack_roles(silver, roles), "city_id", ["city", "country"])


def dim_country(silver: DataFrame) -> DataFrame:
    roles = {r: {"country": f"{p}_country"} for r, p in ROLES.items()}
    return dims.scd1_dimension(dims.stack_roles(silver, roles), "country_id", ["country"])


def dim_weather(silver: DataFrame) -> DataFrame:
    roles = {r: {"weather_description": f"{p}_weather"} for r, p in ROLES.items()}
    return dims.scd1_dimension(dims.stack_roles(silver, roles), "weather_id", ["weather_description"])


def dim_currency(silver: DataFrame) -> DataFrame:
    return dims.scd1_dimension(silver.select("currency"), "currency_id", ["currency"])


def dim_flight_delay_type(silver: DataFrame) -> DataFrame:
    return dims.scd1_dimension(
        silver.select(F.col("flight_delay_type").alias("flight_delay_type_description")),
        "flight_delay_type_id", ["flight_delay_type_description"],
    )


def build_fact_flights(silver: DataFrame, airports: DataFrame, cities: DataFrame, countries: DataFrame,
                       delay_types: DataFrame, currencies: DataFrame) -> DataFrame:
    """One fact row per silver flight with the surrogate keys valid at departure."""
    f = silver
    for role, prefix in ROLES.items():
        versions = airports.select(
            F.col("airport_id").alias(f"{role}_airport_key"), F.col("airport_code").alias(f"_{role}_code"),
            F.col("valid_from").alias(f"_{role}_from"), F.col("valid_to").alias(f"_{role}_to"),
        )
        f = point_in_time_join(f, versions, f"{prefix}_airport_id", "departure_timestamp", f"_{role}_code",
                               f"_{role}_from", f"_{role}_to").drop(f"_{role}_code", f"_{role}_from", f"_{role}_to")
        f = dims.lookup_id(f, cities, {f"{prefix}_city": "city", f"{prefix}_country": "country"}, "city_id", f"{role}_city_id")
        f = dims.lookup_id(f, countries, {f"{prefix}_country": "country"}, "country_id", f"{role}_country_id")
    f = dims.lookup_id(f, delay_types, {"flight_delay_type": "flight_delay_type_description"}, "flight_delay_type_id", "flight_delay_type_id")
    f = dims.lookup_id(f, currencies, {"currency": "currency"}, "currency_id", "currency_id")
    f = f.drop("origin_airport_id", "destination_airport_id").withColumnsRenamed(
        {"origin_airport_key": "origin_airport_id", "destination_airport_key": "destination_airport_id"}
    )
    return f.select(*FACT_COLUMNS)


class FlightTables:
    """Every table of the flight star schema, computed from silver (lazily)."""

    def __init__(self, silver: DataFrame):
        self.silver = silver
        self.airports = airport_history(silver)
        self.cities = dim_city(silver)
        self.countries = dim_country(silver)
        self.weather = dim_weather(silver)
        self.currencies = dim_currency(silver)
        self.delay_types = dim_flight_delay_type(silver)
        self.fact = build_fact_flights(silver, self.airports, self.cities, self.countries, self.delay_types, self.currencies)

    def named(self) -> dict[str, DataFrame]:
        return {
            "silver_flights": self.silver, "dim_airport": self.airports, "dim_city": self.cities,
            "dim_country": self.countries, "dim_weather": self.weather, "dim_currency": self.currencies,
            "dim_flight_delay_type": self.delay_types, "fact_flights": self.fact,
        }

    def written(self, spark: SparkSession, folder: str) -> "FlightTables":
        """Write every table under ``folder`` and return the tables read back.

        Silver is written first and the dimensions are built from the stored
        silver; the fact is built from stored silver and stored dimensions,
        so no table recomputes another.
        """
        def store(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        out = object.__new__(FlightTables)
        out.silver = store("silver_flights", self.silver)
        out.airports = store("dim_airport", airport_history(out.silver))
        out.cities = store("dim_city", dim_city(out.silver))
        out.countries = store("dim_country", dim_country(out.silver))
        out.weather = store("dim_weather", dim_weather(out.silver))
        out.currencies = store("dim_currency", dim_currency(out.silver))
        out.delay_types = store("dim_flight_delay_type", dim_flight_delay_type(out.silver))
        out.fact = store("fact_flights", build_fact_flights(out.silver, out.airports, out.cities, out.countries, out.delay_types, out.currencies))
        return out


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_bronze(scan_table(spark, root, "raw_flights"))


def airport_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return airport_first_last(_silver(spark, root))


def airport_scd2_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the airport snapshot table (its state for later runs) and publish it."""
    path = run_dir(spark, "airport_snapshot")
    airport_history(_silver(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def airport_snapshot_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    return airport_daily_replay(_silver(spark, root))


def airport_point_in_time_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For every flight end, the airport version valid at departure."""
    silver = _silver(spark, root)
    versions = airport_history(silver).select(
        F.col("airport_code").alias("_code"), F.col("airport_name"), F.col("valid_from"), F.col("valid_to")
    )
    ends = dims.stack_roles(silver, {r: {"airport_code": f"{p}_airport_id"} for r, p in ROLES.items()},
                            keep=["flight_number", "departure_timestamp"])
    joined = point_in_time_join(ends, versions, "airport_code", "departure_timestamp", "_code")
    return joined.select("flight_number", "departure_timestamp", "role", "airport_code", "airport_name", "valid_from")


def dim_city_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_city(_silver(spark, root))


def dim_country_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_country(_silver(spark, root))


def dim_weather_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_weather(_silver(spark, root))


def dim_currency_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_currency(_silver(spark, root))


def dim_flight_delay_type_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_flight_delay_type(_silver(spark, root))


def flight_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 of delay minutes per origin airport and delay type (rank error about 1/accuracy)."""
    delayed = _silver(spark, root).where(F.col("is_flight_delayed") & F.col("flight_delay_min").isNotNull())
    q = F.percentile_approx("flight_delay_min", [0.5, 0.9, 0.99], accuracy)
    agg = delayed.groupBy("origin_airport_id", "flight_delay_type").agg(q.alias("_q"), F.count(F.lit(1)).alias("flights"))
    return agg.select("origin_airport_id", "flight_delay_type", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])], "flights")


# ---- data tests ---------------------------------------------------------------------------

NOT_NULL_TESTS = [
    ("silver_flights", "flight_number", "flight_id"), ("silver_flights", "departure_timestamp", "flight_id"),
    ("dim_airport", "airport_code", "airport_id"), ("dim_airport", "valid_from", "airport_id"), ("dim_airport", "valid_to", "airport_id"),
    ("dim_city", "city", "city_id"), ("dim_country", "country", "country_id"),
    ("dim_flight_delay_type", "flight_delay_type_description", "flight_delay_type_id"), ("dim_currency", "currency", "currency_id"),
    ("fact_flights", "flight_id", "flight_id"), ("fact_flights", "departure_timestamp", "flight_id"),
    ("fact_flights", "origin_airport_id", "flight_id"), ("fact_flights", "destination_airport_id", "flight_id"),
]
UNIQUE_TESTS = [
    ("dim_city", "city"), ("dim_country", "country"), ("dim_flight_delay_type", "flight_delay_type_description"),
    ("dim_currency", "currency"), ("fact_flights", "flight_id"),
]
RELATIONSHIP_TESTS = [
    ("origin_airport_id", "dim_airport", "airport_id"), ("destination_airport_id", "dim_airport", "airport_id"),
    ("origin_city_id", "dim_city", "city_id"), ("destination_city_id", "dim_city", "city_id"),
    ("origin_country_id", "dim_country", "country_id"), ("destination_country_id", "dim_country", "country_id"),
    ("flight_delay_type_id", "dim_flight_delay_type", "flight_delay_type_id"), ("currency_id", "dim_currency", "currency_id"),
]
EXPRESSION_TESTS = [
    ("dim_airport", "valid_from < valid_to", "airport_id"),
    ("fact_flights", "flight_delay_min >= 0", "flight_id"),
    ("fact_flights", "flight_time_hours >= 0", "flight_id"),
    ("fact_flights", "flight_time_minutes >= 0", "flight_id"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([
        tables[t].where(F.col(c).isNull()).select(F.lit(f"not_null:{t}.{c}").alias("test"), F.col(ref).cast("string").alias("row_ref"))
        for t, c, ref in NOT_NULL_TESTS
    ])


def unique_failures(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([
        tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1").select(F.lit(f"unique:{t}.{c}").alias("test"), "value", "occurrences")
        for t, c in UNIQUE_TESTS
    ])


def relationship_failures(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["fact_flights"]
    return _union_all([
        fact.where(F.col(c).isNotNull()).join(tables[t].select(F.col(k).alias(c)), c, "left_anti")
        .select(F.lit(f"relationship:{c}").alias("test"), "flight_id")
        for c, t, k in RELATIONSHIP_TESTS
    ])


def expression_failures(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([
        tables[t].where(~F.coalesce(F.expr(e), F.lit(True))).select(F.lit(f"expression:{t}.{e}").alias("test"), F.col(ref).cast("string").alias("row_ref"))
        for t, e, ref in EXPRESSION_TESTS
    ])


def completeness_failures(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Flight ids on one side only; NULL ids never match."""
    s = silver.select(F.col("flight_id").alias("_s"))
    f = fact.select(F.col("flight_id").alias("_f"))
    j = s.join(f, F.col("_s") == F.col("_f"), "full")
    return j.where(F.col("_s").isNull() | F.col("_f").isNull()).select(
        F.coalesce("_s", "_f").alias("flight_id"),
        F.when(F.col("_f").isNull(), F.lit("missing_in_fact")).otherwise(F.lit("extra_in_fact")).alias("issue"),
    ).where(F.col("flight_id").isNotNull())


def freshness_failure(fact: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """One row with the latest departure when it is older than ``now`` minus ``hours``; an empty fact passes."""
    latest = fact.agg(F.max("departure_timestamp").alias("latest"))
    limit = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(hours))
    return latest.where(F.col("latest").isNotNull() & (F.col("latest") < limit))


def airport_overlaps(airports: DataFrame) -> DataFrame:
    return interval_overlaps(airports, ["airport_code"], "valid_from", "valid_to", ident="airport_id", carry=["airport_code"]).select(
        "airport_code", F.col("a_start").alias("a_valid_from"), F.col("a_end").alias("a_valid_to"),
        F.col("b_start").alias("b_valid_from"), F.col("b_end").alias("b_valid_to"),
    )


def data_test_report(t: FlightTables, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One row per declared test (30) and hand-written test (3): failures and pass/fail."""
    tables = t.named()
    counts = []
    nn = not_null_failures(tables).groupBy("test").count()
    un = unique_failures(tables).groupBy("test").count()
    rel = relationship_failures(tables).groupBy("test").count()
    ex = expression_failures(tables).groupBy("test").count()
    names = ([f"not_null:{a}.{b}" for a, b, _ in NOT_NULL_TESTS] + [f"unique:{a}.{b}" for a, b in UNIQUE_TESTS]
             + [f"relationship:{c}" for c, _, _ in RELATIONSHIP_TESTS] + [f"expression:{a}.{e}" for a, e, _ in EXPRESSION_TESTS])
    spark = t.fact.sparkSession
    all_tests = spark.createDataFrame([(n,) for n in names], "test string")
    counts = nn.unionByName(un).unionByName(rel).unionByName(ex)
    declared = all_tests.join(counts, "test", "left").select("test", F.coalesce("count", F.lit(0)).cast("bigint").alias("failures"))
    extra = (
        completeness_failures(t.silver, t.fact).agg(F.count(F.lit(1)).alias("failures")).select(F.lit("completeness").alias("test"), "failures")
        .unionByName(freshness_failure(t.fact, now).agg(F.count(F.lit(1)).alias("failures")).select(F.lit("freshness").alias("test"), "failures"))
        .unionByName(airport_overlaps(t.airports).agg(F.count(F.lit(1)).alias("failures")).select(F.lit("no_overlap").alias("test"), "failures"))
    )
    report = declared.unionByName(extra)
    return report.select("test", "failures", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def _tables(spark: SparkSession, root: str) -> FlightTables:
    """The star schema over ``root``, written once so that every test reads stored tables."""
    return FlightTables(_silver(spark, root)).written(spark, run_dir(spark, "flights_star"))


def flights_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    return not_null_failures(_tables(spark, root).named())


def flights_unique_check(spark: SparkSession, root: str) -> DataFrame:
    return unique_failures(_tables(spark, root).named())


def flights_relationship_check(spark: SparkSession, root: str) -> DataFrame:
    return relationship_failures(_tables(spark, root).named())


def flights_expression_check(spark: SparkSession, root: str) -> DataFrame:
    return expression_failures(_tables(spark, root).named())


def flights_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return completeness_failures(t.silver, t.fact)


def flights_freshness_check(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, hours: int = 24) -> DataFrame:
    """The fact has the departures of silver, so its latest one needs neither keys nor dimensions."""
    return freshness_failure(_silver(spark, root), now, hours)


def airport_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    return airport_overlaps(airport_history(_silver(spark, root)))


def flights_data_tests(spark: SparkSession, root: str) -> DataFrame:
    return data_test_report(_tables(spark, root))


def flights_gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, airports, dimensions and fact, run the data tests, store their report, return the fact."""
    written = _tables(spark, root)
    data_test_report(written).write.parquet(run_dir(spark, "flights_data_test_report"))
    return written.fact.select(
        "flight_id", "flight_number", "departure_timestamp", "origin_airport_id", "destination_airport_id",
        "origin_city_id", "destination_city_id", "currency_id", "avg_ticket_price",
    )


# ---- sampling ----------------------------------------------------------------------------

def dense_index(df: DataFrame, out: str = "_idx") -> tuple[DataFrame, DataFrame]:
    """Number the rows 0..count-1 without moving them: (indexed rows, one-row total).

    The index is the row's position in its partition plus the sizes of the
    partitions before it (a small per-partition count table), the DataFrame
    form of zipWithIndex. It is stable for a given input and plan.
    """
    staged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select("_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    indexed = staged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_mid") - F.col("_first")).alias(out)
    )
    return indexed, sizes.agg(F.sum("_n").alias("_total"))


def resample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement, the same for the same seed and input.

    Draw ``i`` takes the row with dense index ``hash(seed, i) mod count``; the
    draws are an equi join on that index, so no row is collected anywhere.
    The per-partition offset table has one row per input partition.
    """
    indexed, total = dense_index(df)
    draws = df.sparkSession.range(n).crossJoin(F.broadcast(total)).select(
        F.col("id").alias("draw"), F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.col("_total")).alias("_idx")
    )
    return draws.join(indexed, "_idx").select("draw", *df.columns)


def flight_resample(spark: SparkSession, root: str, n: int = 120, seed: int = 2) -> DataFrame:
    """A reproducible increment of ``n`` bronze flights drawn with replacement."""
    return resample(scan_table(spark, root, "raw_flights"), n, seed)


def assign_timestamps(df: DataFrame, start: dt.datetime, end: dt.datetime, seed: int, column: str = "departure_timestamp") -> DataFrame:
    """Replace ``column`` with a reproducible whole-second time in ``[start, end)`` derived from the row."""
    t0 = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    span = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) - t0
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*[F.col(c) for c in df.columns if c != column])))
    ts = F.timestamp_seconds(F.lit(t0) + F.pmod(row_hash, F.lit(span)))
    return df.withColumn(column, F.date_format(ts, "yyyy-MM-dd HH:mm:ss"))


def flight_timestamp_assign(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 7, 1),
                            end: dt.datetime = dt.datetime(2024, 7, 2), seed: int = 2) -> DataFrame:
    """Assign departures inside a window and write the flights as CSV; return the files read back."""
    path = run_dir(spark, "flights_with_timestamps")
    assign_timestamps(scan_table(spark, root, "raw_flights"), start, end, seed).write.option("header", True).option("escape", '"').csv(path)
    return spark.read.schema(BRONZE_SCHEMA).option("header", True).option("escape", '"').csv(path)


# ---- incremental loads from landed CSV files ----------------------------------------------

def _landed_bronze(spark: SparkSession, root: str) -> DataFrame:
    from dimloom.plans.file_ingest import landed_flight_rows

    return landed_flight_rows(scan_table(spark, root, "landed_files")).drop("file_path")


def flights_after_high_water(spark: SparkSession, root: str, lookback_hours: int = 0) -> DataFrame:
    """Landed flight rows departing strictly after silver's latest departure (repeats kept)."""
    target = _silver(spark, root)
    source = type_flights(_landed_bronze(spark, root))
    return after_high_water(source, target, lookback_hours=lookback_hours).select("flight_number", "departure_timestamp")


def silver_flights_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver after loading the landed CSV files incrementally, twice (the second load changes nothing)."""
    folder = run_dir(spark, "silver_upsert")
    silver = _silver(spark, root)
    silver.write.parquet(f"{folder}/v0")
    current = spark.read.parquet(f"{folder}/v0")
    for i in (1, 2):
        incremental_silver(current, _landed_bronze(spark, root)).write.parquet(f"{folder}/v{i}")
        current = spark.read.parquet(f"{folder}/v{i}")
    return current.select(*SILVER_COLUMNS)


def incremental_fact(fact: DataFrame | None, silver: DataFrame) -> DataFrame:
    """The fact after a run: silver flights departing after its latest one get their keys and are upserted by id.

    Keys of stored rows stay valid: dimension ids are hashes of the values, and
    later flights only open airport versions after the departures stored.
    """
    fresh = silver if fact is None else after_high_water(silver, fact)
    rows = build_fact_flights(fresh, airport_history(silver), dim_city(silver), dim_country(silver), dim_flight_delay_type(silver), dim_currency(silver))
    return rows if fact is None else upsert(fact, rows, "flight_id")


def fact_flights_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The flight fact loaded in two runs: the flights known so far, then those of the landed files."""
    folder = run_dir(spark, "fact_flights_upsert")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = store("silver-1", _silver(spark, root))
    fact = store("fact-1", incremental_fact(None, known))
    silver = store("silver-2", incremental_silver(known, _landed_bronze(spark, root)))
    return store("fact-2", incremental_fact(fact, silver)).select(*FACT_COLUMNS)


# Reference SQL (DuckDB) for price parsing, used by the tests.
FLIGHT_MONEY_PARSE_SQL = r"""
WITH p AS (SELECT DISTINCT avgticketprice AS price_text FROM raw_flights),
c AS (SELECT price_text, CASE WHEN price_text IN ('NULL', 'null') THEN NULL ELSE price_text END AS t FROM p)
SELECT price_text, TRY_CAST(regexp_replace(t, '[^0-9.+\-]', '', 'g') AS DOUBLE) AS amount,
  coalesce(regexp_replace(t, '[0-9.,+\- ]', '', 'g'), '-') AS currency
FROM c"""


def route_delays(silver: DataFrame) -> DataFrame:
    """Per route (origin and destination airport codes): flights, delayed and cancelled shares, delay minutes."""
    delayed = F.coalesce(F.col("is_flight_delayed"), F.lit(False))
    cancelled = F.coalesce(F.col("is_cancelled"), F.lit(False))
    return silver.groupBy("origin_airport_id", "destination_airport_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(delayed).alias("delayed_flights"),
        (F.count_if(delayed) / F.count(F.lit(1))).alias("delayed_share"),
        (F.count_if(cancelled) / F.count(F.lit(1))).alias("cancelled_share"),
        F.avg(F.when(delayed, F.col("flight_delay_min"))).alias("avg_delay_min"),
        F.max(F.when(delayed, F.col("flight_delay_min"))).alias("max_delay_min"),
    )


def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cancellation profile of every route, from silver flights."""
    return route_delays(_silver(spark, root))
