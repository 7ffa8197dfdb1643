"""Hourly air-quality facts and weekly trends, on responses made up for these tests."""

import datetime as dt
import json

from dimloom.plans import air_star


def landing(spark):
    def reading(sensor, when, value, location=1, parameter="pm25"):
        return {"sensor_id": sensor, "location_id": location, "parameter": parameter, "value": value, "datetime": {"utc": when}}

    first = [
        reading(1, "2024-03-04T10:05:00Z", 2.0), reading(2, "2024-03-04T10:59:59Z", 4.0), reading(1, "2024-03-04T11:00:00Z", -1.0),
        reading(1, "2024-03-11T00:00:00Z", 6.0), reading(1, "2024-03-25T00:00:00Z", 1.0), reading(3, "2024-03-05T01:00:00Z", 9.0, location=8),
        reading(4, "2024-03-05T01:00:00Z", 9.0, location=None), reading(1, "2024-03-05T03:00:00Z", 0.0, parameter="no2"), reading(1, "2024-03-12T03:00:00Z", 5.0, parameter="no2"),
    ]
    place = {"id": 1, "name": "A", "locality": "Town", "country": {"code": "ES"}, "sensors": [{"id": s, "parameter": {"name": "pm25", "units": "µg/m³"}} for s in (1, 2)]}
    bodies = [("measurements", first), ("measurements", first[:3]), ("locations", [place])]
    rows = [(entity, f"p/{k}", dt.datetime(2024, 4, 1, k), json.dumps({"results": results})) for k, (entity, results) in enumerate(bodies)]
    return spark.createDataFrame([*rows, ("measurements", "p/9", dt.datetime(2024, 4, 2), "null")], "entity string, path string, landed_at timestamp, body string")


def test_star_schema(spark, tmp_path):
    facts = air_star.build_star(landing(spark), str(tmp_path / "star"))
    got = {(r.location_id, r.parameter, r.hour.strftime("%m-%d %H")): tuple(r)[3:] for r in facts.collect()}
    assert got == {
        (1, "pm25", "03-04 10"): ("ES", "Town", 3.0, 4.0, 2), (1, "pm25", "03-11 00"): ("ES", "Town", 6.0, 6.0, 1), (1, "pm25", "03-25 00"): ("ES", "Town", 1.0, 1.0, 1),
        (8, "pm25", "03-05 01"): (None, None, 9.0, 9.0, 1), (1, "no2", "03-05 03"): ("ES", "Town", 0.0, 0.0, 1), (1, "no2", "03-12 03"): ("ES", "Town", 5.0, 5.0, 1),
    }
    tables = {name: spark.read.parquet(str(tmp_path / "star" / name)) for name in ("time", "pollutant", "location")}
    assert facts.join(tables["time"], "hour").count() == facts.join(tables["pollutant"], "parameter").count() == len(got)
    assert {tuple(r) for r in tables["pollutant"].collect()} == {("pm25", "µg/m³"), ("no2", None)} and tables["location"].count() == 1


def test_weekly_trends(spark):
    rows = landing(spark)
    trends = air_star.region_trends(air_star.clean_measurements(rows), air_star.location_dimension(air_star.location_sensors(rows)))
    assert {(r.country_code, r.parameter, r.week_start.day): tuple(r)[3:] for r in trends.collect()} == {
        ("ES", "pm25", 4): (3.0, 1, 2, None, None), ("ES", "pm25", 11): (6.0, 1, 1, 3.0, 2.0), ("ES", "pm25", 25): (1.0, 1, 1, None, None),
        (None, "pm25", 4): (9.0, 1, 2, None, None), ("ES", "no2", 4): (0.0, 1, 1, None, None), ("ES", "no2", 11): (5.0, 1, 1, 0.0, None),
    }
