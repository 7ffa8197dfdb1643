"""Reconciliation metrics, ledger logic and air-quality flattening on hand-built rows (all made up)."""

import datetime as dt
import json

from dimloom.plans import air_quality as aq
from dimloom.plans import rule_checks as rc
from dimloom.session import run_dir
from dimloom.sources import landing

KEY_SCHEMA = "event_pk string, id_process_rule bigint, start_date timestamp, end_date timestamp"


def test_one_wrong_end_counts_twice(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    src = spark.createDataFrame([("RULE#1", 1, t1, t2)], KEY_SCHEMA)
    tgt = spark.createDataFrame([("RULE#1", 1, t1, t3)], KEY_SCHEMA)
    r = rc.history_consistency(src, tgt).collect()[0]
    assert (r.total_validated, r.total_errors, r.accuracy, r.result) == (1, 2, -1.0, "KO")
    assert [e.side for e in r.errors] == ["source", "target"]
    report = rc.check_report(rc.history_consistency(src, tgt)).collect()[0]
    assert json.loads(report.reason)["METADATA"]["TOTAL_ERRORS"] == 2


def test_empty_sides_are_ok(spark):
    empty = spark.createDataFrame([], KEY_SCHEMA)
    r = rc.history_consistency(empty, empty).collect()[0]
    assert (r.total_validated, r.total_errors, r.accuracy, r.result) == (0, 0, None, "OK")


def test_pending_files_new_and_modified(spark):
    listing = spark.createDataFrame(
        [("landing/shipments/a.json", 10, 1), ("landing/shipments/b.json.gz", 20, 1), ("landing/shipments/c.json", 30, 1), ("x.csv", 1, 1)],
        "path string, modified_ms bigint, size_bytes bigint",
    )
    ledger = spark.createDataFrame(
        [("SHIPMENTS_JSON", "t", "landing/shipments/a.json", 10, dt.datetime(2024, 1, 1)),
         ("SHIPMENTS_JSON", "t", "landing/shipments/a.json", 10, dt.datetime(2024, 1, 2)),
         ("SHIPMENTS_JSON", "t", "landing/shipments/b.json.gz", 5, dt.datetime(2024, 1, 1)),
         ("FLIGHTS_CSV", "t", "landing/shipments/c.json", 30, dt.datetime(2024, 1, 1))],
        landing.LEDGER_SCHEMA,
    )
    got = sorted((r.path, r.reason) for r in landing.pending_files(listing, ledger, "SHIPMENTS_JSON").collect())
    assert got == [("landing/shipments/b.json.gz", "modified"), ("landing/shipments/c.json", "new")]


def _landing(spark, bodies):
    rows = [(f"raw/{e}/{e}_{i:03d}.json", e, dt.datetime(2024, 3, 8) + dt.timedelta(hours=i), b) for i, (e, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, entity string, landed_at timestamp, body string")


def _measure(sensor, hour, value):
    return {"sensor_id": sensor, "location_id": 9, "parameter": "pm25", "value": value,
            "datetime": {"utc": f"2024-03-01T{hour:02d}:00:00Z"}}


def test_measurements_dedupe_gaps_and_failures(spark):
    first = json.dumps({"meta": {}, "results": [_measure(1, h, v) for h, v in [(0, 5.0), (1, -999), (2, None), (5, 40.0)]]})
    second = json.dumps({"meta": {}, "results": [_measure(1, 5, 99.0), _measure(1, 9, 1.0)]})
    df = _landing(spark, [("measurements", first), ("measurements", second), ("measurements", " null ")])
    clean = {(r.ts.hour): (r.value, r.is_valid) for r in aq.clean_measurements(df).collect()}
    assert clean == {0: (5.0, True), 1: (-999.0, False), 2: (None, False), 5: (40.0, True), 9: (1.0, True)}
    gaps = sorted((g.gap_start.hour, g.gap_end.hour, g.missing_hours) for g in aq.measurement_gaps(aq.clean_measurements(df)).collect())
    assert gaps == [(3, 5, 2), (6, 9, 3)]
    failed = aq.failed_responses(df).collect()
    assert [(f.failed, f.landed) for f in failed] == [(1, 3)]
    daily = aq.daily_averages(aq.clean_measurements(df)).collect()[0]
    assert (daily.readings, daily.max_value, daily.hours_covered) == (3, 40.0, 3)
    flags = aq.alert_flags(aq.clean_measurements(df), {"pm25": 35.0}).collect()[0]
    assert (flags.hours_over, flags.alert, flags.peak) == (1, True, 40.0)


def test_rerun_after_failed_ledger_write_adds_no_duplicates(spark):
    import gzip

    from dimloom.plans import file_ingest
    from dimloom.session import run_dir

    # made-up landed files: one good array, one truncated file
    files = spark.createDataFrame(
        [("landing/shipments/a.json.gz", 10, 1, gzip.compress(b'[{"shipment_id": 1}, {"shipment_id": 2}]')),
         ("landing/shipments/b.json", 20, 1, b'[{"shipment_id": 3},')],
        "path string, modified_ms bigint, size_bytes bigint, content binary",
    )
    base = run_dir(spark, "ingest_rerun_test")
    empty_ledger = spark.createDataFrame([], landing.LEDGER_SCHEMA)
    start = dt.datetime(2024, 1, 1)
    # the first run's ledger write "failed": the second run sees an empty ledger again
    file_ingest.ingest_json_files(spark, files, empty_ledger, f"{base}/raw", f"{base}/ledger_lost", f"{base}/q", start)
    file_ingest.ingest_json_files(spark, files, empty_ledger, f"{base}/raw", f"{base}/ledger", f"{base}/q", start)
    raw = spark.read.parquet(f"{base}/raw")
    assert sorted((r.file_path, r.element_index) for r in raw.collect()) == [("landing/shipments/a.json.gz", 0), ("landing/shipments/a.json.gz", 1)]
    ledger = spark.read.parquet(f"{base}/ledger").collect()
    assert [r.file_path for r in ledger] == ["landing/shipments/a.json.gz"]
    assert {r.file_path for r in spark.read.parquet(f"{base}/q").collect()} == {"landing/shipments/b.json"}
    # with the ledger in place, a third run loads nothing new
    file_ingest.ingest_json_files(spark, files, spark.read.parquet(f"{base}/ledger"), f"{base}/raw", f"{base}/ledger", f"{base}/q", start)
    assert spark.read.parquet(f"{base}/raw").count() == 2


def test_landed_entities_get_typed_tables(spark):
    place = {"id": 9, "name": "North", "country": {"id": 1, "code": "ES"}, "coordinates": {"latitude": 1.5, "longitude": "?"}, "sensors": [{"id": 3}]}
    bodies = [("locations", json.dumps({"results": [place]})), ("measurements", json.dumps({"results": [_measure(3, 1, 2.5), {}]})), ("owners", "\n\tnull "), ("other", '{"results": [{"id": 5}]}')]
    folder = run_dir(spark, "air-test")
    rows = aq.ingest_landing(_landing(spark, bodies), folder)
    assert sorted((r.entity, r.position, r.id) for r in rows.collect() if r.id) == [("locations", 0, 9), ("measurements", 0, 3), ("other", 0, 5)]
    assert rows.count() == 4

    location = spark.read.parquet(f"{folder}/locations").first()
    assert (location.name, location.locality, location.country.code, location.coordinates.latitude, location.sensors[0].id) == ("North", None, "ES", 1.5, 3)
    measured = spark.read.parquet(f"{folder}/measurements").orderBy("position").selectExpr("sensor_id", "value", "string(datetime.utc)").collect()
    assert [tuple(r) for r in measured] == [(3, 2.5, "2024-03-01 01:00:00"), (None, None, None)]
    assert spark.read.parquet(f"{folder}/owners").isEmpty()
    assert {r.entity: r.failed for r in spark.read.parquet(f"{folder}/failed_counts").collect()} == {"locations": 0, "measurements": 0, "owners": 1, "other": 0}


def test_a_landing_of_failures_only_gives_no_rows(spark):
    assert aq.ingest_landing(_landing(spark, [("owners", "null")]), run_dir(spark, "air-test")).isEmpty()
