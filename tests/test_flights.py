"""Flight star schema: typing, money parsing, SCD2 airports, point-in-time keys and data tests."""

import datetime as dt

from pyspark.sql import functions as F

from dimloom.operators import dimensions as dims
from dimloom.plans import flights as fl


def _bronze(spark, rows):
    """Bronze rows from dicts of the columns that matter; the rest are NULL (made-up flights)."""
    full = [tuple(r.get(c) for c in fl.BRONZE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, fl.BRONZE_SCHEMA)


def _flight(num, dep, origin="AAA", name="Alpha", city="C1", country="K1", dest="BBB", price="$1,234.50", **extra):
    base = {"flightnum": num, "departure_timestamp": dep, "originairportid": origin, "origin": name, "origincityname": city,
            "origincountry": country, "originlocation": '{"lat": "1.5", "lon": 2}', "destairportid": dest, "dest": "Beta",
            "destcityname": "C2", "destcountry": "K2", "destlocation": '{"lat": 3, "lon": 4}', "avgticketprice": price,
            "cancelled": "False", "flightdelay": "TRUE", "flightdelaymin": "1,200", "distancekilometers": "4,423.0991",
            "flighttimemin": "15.0", "flighttimehour": "0.25", "flightdelaytype": "NAS Delay"}
    base.update(extra)
    return base


def test_money_parse_cases(spark):
    df = spark.createDataFrame([("$1,234.50",), ("12",), (None,), ("€9",), ("£ 471.84",), ("null",)], "avgticketprice string")
    got = {r.price_text: (r.amount, r.currency) for r in fl.money_parse(df).collect()}
    assert got["$1,234.50"] == (1234.5, "$") and got["12"] == (12.0, "") and got[None] == (None, "-")
    assert got["€9"] == (9.0, "€") and got["£ 471.84"] == (471.84, "£") and got["null"] == (None, "-")


def test_silver_typing(spark):
    bronze = _bronze(spark, [_flight("F1", "2024-01-01T10:00:00"), _flight("F1", "2024-01-01T10:00:00"),
                             _flight(None, "2024-01-01 10:00:00"), _flight("F2", "NULL")])
    silver = fl.silver_from_bronze(bronze).collect()
    assert len(silver) == 1
    r = silver[0]
    assert r.departure_timestamp == dt.datetime(2024, 1, 1, 10, 0)
    assert (r.is_cancelled, r.is_flight_delayed, r.flight_delay_min, r.distance_km) == (False, True, 1200, 4423.0991)
    assert (r.origin_latitude, r.origin_longitude, r.avg_ticket_price, r.currency) == (1.5, 2.0, 1234.5, "$")
    assert r.flight_time_minutes == 15.0


def _airport_case(spark):
    rows = [_flight("F1", "2024-01-01 00:00:00", name="A"), _flight("F2", "2024-01-02 00:00:00", name="B"),
            _flight("F3", "2024-01-03 00:00:00", name="A"), _flight("F4", "2024-01-03 05:00:00", name="A")]
    return fl.silver_from_bronze(_bronze(spark, rows))


def test_scd2_versions_and_boundary(spark):
    silver = _airport_case(spark)
    hist = fl.airport_history(silver).where("airport_code = 'AAA'").orderBy("valid_from").collect()
    assert [(h.airport_name, h.valid_from.day, h.valid_to.year, h.is_current) for h in hist] == [("A", 1, 2024, False), ("B", 2, 9999, True)]
    fact = fl.FlightTables(silver).fact
    keys = {r.flight_number: r.origin_airport_id for r in fact.collect()}
    assert keys["F2"] == hist[1].airport_id and keys["F1"] == hist[0].airport_id


def test_daily_replay_opens_returning_description(spark):
    silver = _airport_case(spark)
    replay = fl.airport_daily_replay(silver).where("airport_code = 'AAA'").orderBy("valid_from").collect()
    assert [r.airport_name for r in replay] == ["A", "B", "A"]
    # the same as applying the snapshot update once per departure day
    attrs = fl.AIRPORT_ATTRS
    seen = fl.airport_sightings(silver).where(F.col("airport_code").isNotNull())
    snap = spark.createDataFrame([], "airport_code string, airport_name string, city_name string, country string, latitude double, "
                                     "longitude double, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    for day in sorted({r.d for r in seen.select(F.to_date("departure_timestamp").alias("d")).distinct().collect()}):
        day_rows = seen.where(F.to_date("departure_timestamp") == F.lit(day))
        step = dims.snapshot_update(snap, day_rows, "airport_code", attrs, "departure_timestamp")
        snap = spark.createDataFrame(step.collect(), step.schema)
    def norm(df):
        return sorted(tuple(r) for r in df.select("airport_code", *attrs, "valid_from", "valid_to", "is_current").collect())
    assert norm(snap) == norm(fl.airport_daily_replay(silver))


def test_city_in_two_countries_gets_two_ids(spark):
    silver = fl.silver_from_bronze(_bronze(spark, [_flight("F1", "2024-01-01 00:00:00", city="X", country="K1"),
                                                   _flight("F2", "2024-01-01 00:00:00", city="X", country="K9", origin="CCC"),
                                                   _flight("F3", "2024-01-01 00:00:00", city=None, country="K1", origin="DDD")]))
    cities = fl.dim_city(silver).collect()
    assert len({(c.city, c.country) for c in cities}) == len(cities) == 4
    t = fl.FlightTables(silver)
    assert fl.relationship_failures(t.named()).count() == 0
    assert {r.test for r in fl.unique_failures(t.named()).collect()} == {"unique:dim_city.city"}


def test_checks_fail_on_planted_faults(spark):
    t = fl.FlightTables(_airport_case(spark))
    assert fl.completeness_failures(t.silver, t.fact).count() == 0
    assert [r.issue for r in fl.completeness_failures(t.silver, t.fact.where("flight_number <> 'F1'")).collect()] == ["missing_in_fact"]
    overlapping = t.airports.unionByName(t.airports.withColumn("airport_id", F.lit("x")).withColumn(
        "valid_from", F.col("valid_from") + F.expr("INTERVAL 1 HOUR")))
    assert fl.airport_overlaps(overlapping).count() > 0
    assert fl.freshness_failure(t.fact, dt.datetime(2024, 1, 10)).count() == 1
    assert fl.freshness_failure(t.fact, dt.datetime(2024, 1, 3, 12)).count() == 0
    report = {r.test: r.failures for r in fl.data_test_report(t, dt.datetime(2024, 1, 3, 12)).collect()}
    assert len(report) == 33 and report["completeness"] == 0


def test_high_water_and_upsert(spark):
    silver = _airport_case(spark)
    new = _bronze(spark, [_flight("F9", "2024-01-03 05:00:00"), _flight("F8", "2024-01-04 00:00:00"), _flight("F8", "2024-01-04 00:00:00")])
    after = fl.incremental_silver(silver, new)
    assert after.count() == silver.count() + 1
    assert fl.incremental_silver(after, new).count() == after.count()


def test_resample_is_exact_and_reproducible(spark):
    df = spark.range(50).selectExpr("cast(id as string) as v")
    a = fl.resample(df, 120, seed=2)
    assert a.count() == 120
    assert sorted(r.v for r in a.collect()) == sorted(r.v for r in fl.resample(df, 120, seed=2).collect())


def test_route_delays(spark):
    rows = [_flight("F1", "2024-01-01 00:00:00", flightdelay="true", flightdelaymin="30"),
            _flight("F2", "2024-01-01 01:00:00", flightdelay="false", flightdelaymin="0", cancelled="true"),
            _flight("F3", "2024-01-01 02:00:00", flightdelay="true", flightdelaymin="90"),
            _flight("F4", "2024-01-01 03:00:00", origin="ZZZ")]
    got = {(r.origin_airport_id, r.destination_airport_id): r for r in fl.route_delays(fl.silver_from_bronze(_bronze(spark, rows))).collect()}
    r = got[("AAA", "BBB")]
    assert (r.flights, r.delayed_flights, r.avg_delay_min, r.max_delay_min) == (3, 2, 60.0, 90)
    assert abs(r.cancelled_share - 1 / 3) < 1e-9
    assert got[("ZZZ", "BBB")].flights == 1
