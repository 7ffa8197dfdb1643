"""Loading landed files: JSON array files into a raw table, flight CSV files into bronze.

Both loads follow the same steps: list the landing files, drop those the
ledger already holds with the same modification time, parse, append rows, and
record the loaded files in the ledger after their rows. Rows are written into
a partition per (file, modification time), overwritten on a rerun, so a rerun
after a failure between the two writes adds no duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.scalars import null_markers_to_null, parse_iso_timestamp
from dimloom.operators.ordering import desc_nulls_last, latest_by
from dimloom.plans.flights import BRONZE_COLUMNS, BRONZE_SCHEMA
from dimloom.session import run_dir
from dimloom.sources.json_arrays import split_json_arrays
from dimloom.sources.landing import (
    FLIGHTS_PROCESS,
    PROCESS_PREFIX,
    PROCESS_TARGET,
    SHIPMENTS_PROCESS,
    csv_lines,
    latest_entries,
    ledger_rows,
    list_files,
    pending_files,
)
from dimloom.sources.tables import scan_table

CHUNK_ROWS = 100_000
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 3, 6, 0, tzinfo=dt.timezone.utc)
SHIPMENT_FIELDS = [
    ("shipment_id", "bigint"), ("supplier_code", "bigint"), ("raw_material_code", "bigint"), ("quantity", "double"),
    ("unit_price", "double"), ("currency", "string"),
]


def file_key(path: Column, modified_ms: Column) -> Column:
    """Partition value of one version of one file."""
    return F.sha2(F.concat_ws("|", path, modified_ms.cast("string")), 256).substr(1, 16)


def append_by_file(rows: DataFrame, target: str, chunk_rows: int = CHUNK_ROWS) -> None:
    """Append rows partitioned by their file version; a rerun replaces the same partitions."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", chunk_rows).partitionBy("file_key").parquet(target))


def shipment_fields(payload: Column) -> list[Column]:
    v = F.try_parse_json(payload)
    cols = [F.try_variant_get(v, f"$.{name}", typ).alias(name) for name, typ in SHIPMENT_FIELDS]
    cols.append(parse_iso_timestamp(F.try_variant_get(v, "$.shipped_at", "string"), default=None).alias("shipped_at"))
    return cols


def explode_shipment_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Element rows of every valid JSON array file, typed, plus the rejected files."""
    elements, rejected = split_json_arrays(files)
    typed = elements.select("file_path", "element_index", *shipment_fields(F.col("payload")), "payload")
    return typed, rejected


def json_array_explode(spark: SparkSession, root: str) -> DataFrame:
    landed = scan_table(spark, root, "landed_files")
    files = landed.where(F.col("path").endswith(".json") | F.col("path").endswith(".json.gz"))
    typed, _ = explode_shipment_files(files)
    return typed.select(
        "file_path", "element_index", "shipment_id", "supplier_code", "raw_material_code", "quantity", "unit_price",
        "currency", "shipped_at", "payload",
    )


def json_file_listing(spark: SparkSession, root: str, suffixes=(".json", ".json.gz")) -> DataFrame:
    return list_files(scan_table(spark, root, "landed_files"), suffixes)


def pending_file_list(spark: SparkSession, root: str, process: str = SHIPMENTS_PROCESS) -> DataFrame:
    return pending_files(scan_table(spark, root, "landed_files"), scan_table(spark, root, "file_ledger"), process)


def record_loaded(spark: SparkSession, root: str, process: str = SHIPMENTS_PROCESS, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Append the pending files of ``process`` to a copy of the ledger and read back the latest entry per file."""
    ledger_path = run_dir(spark, "file_ledger")
    ledger = scan_table(spark, root, "file_ledger")
    ledger.write.parquet(ledger_path)
    pending = pending_files(scan_table(spark, root, "landed_files"), ledger, process)
    ledger_rows(pending, process, PROCESS_TARGET[process], F.lit(run_time)).write.mode("append").parquet(ledger_path)
    return latest_entries(spark.read.parquet(ledger_path), process)


def file_ledger_record(spark: SparkSession, root: str) -> DataFrame:
    return record_loaded(spark, root)


def ingest_json_files(spark: SparkSession, listing: DataFrame, ledger: DataFrame, raw_target: str, ledger_target: str,
                      quarantine_target: str, run_start: dt.datetime) -> None:
    """One ingestion run of landed JSON array files into the raw table.

    Pending files are split on executors; rejected files go to quarantine
    with their reason; rows are appended per file version in bounded files;
    the ledger rows are appended last, only for files that loaded.
    """
    pending = pending_files(listing, ledger, SHIPMENTS_PROCESS, prefix=PROCESS_PREFIX[SHIPMENTS_PROCESS])
    files = listing.join(pending.select("path", "modified_ms"), ["path", "modified_ms"], "left_semi")
    elements, rejected = split_json_arrays(files)
    versions = files.select(F.col("path").alias("file_path"), "modified_ms")
    rows = elements.join(versions, "file_path").select(
        "file_path", "element_index", "payload",
        F.current_timestamp().alias("ingestion_timestamp"),
        F.lit(run_start).cast("timestamp").alias("process_start_timestamp"),
        file_key(F.col("file_path"), F.col("modified_ms")).alias("file_key"),
    )
    append_by_file(rows, raw_target)
    rejected.withColumn("process_start_timestamp", F.lit(run_start).cast("timestamp")).write.mode("append").parquet(quarantine_target)
    loaded = pending.join(rejected.select(F.col("file_path").alias("path")), "path", "left_anti")
    ledger_rows(loaded, SHIPMENTS_PROCESS, PROCESS_TARGET[SHIPMENTS_PROCESS], F.current_timestamp()).write.mode("append").parquet(ledger_target)


def json_array_file_ingest(spark: SparkSession, root: str, run_start: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run the JSON ingestion twice against a ledger copy (the second run finds nothing) and return the raw rows."""
    base = run_dir(spark, "json_ingest")
    ledger_path = f"{base}/file_ledger"
    scan_table(spark, root, "file_ledger").write.parquet(ledger_path)
    listing = scan_table(spark, root, "landed_files")
    for _ in range(2):
        ingest_json_files(spark, listing, spark.read.parquet(ledger_path), f"{base}/raw", ledger_path, f"{base}/quarantine", run_start)
    return spark.read.parquet(f"{base}/raw").select("file_path", "element_index", "payload", "ingestion_timestamp", "process_start_timestamp")


def dedupe_shipments(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per shipment id over rows from many files, taken from the newest file version.

    ``rows`` are exploded element rows; ``files`` gives each file's
    modification time. Copies and distinct files are counted.
    """
    with_time = rows.where(F.col("shipment_id").isNotNull()).join(
        files.select(F.col("path").alias("file_path"), "modified_ms"), "file_path"
    ).withColumn("_neg_idx", -F.col("element_index"))
    cols = ["supplier_code", "raw_material_code", "quantity", "currency", "shipped_at"]
    best = latest_by(with_time, "shipment_id", [desc_nulls_last("modified_ms"), desc_nulls_last("file_path"), desc_nulls_last("_neg_idx")], cols)
    counts = with_time.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
    return best.join(counts, "shipment_id").select("shipment_id", *cols, "copies", "files")


def raw_shipment_dedup(spark: SparkSession, root: str) -> DataFrame:
    landed = scan_table(spark, root, "landed_files")
    files = landed.where(F.col("path").endswith(".json") | F.col("path").endswith(".json.gz"))
    typed, _ = explode_shipment_files(files)
    return dedupe_shipments(typed, files)


# ---- flight CSV files ---------------------------------------------------------------------

def parse_flight_csv(files: DataFrame) -> DataFrame:
    """Landed flight CSV contents as 27 bronze strings (by position) plus file_path."""
    rows = csv_lines(files, BRONZE_SCHEMA)
    return rows.select(*[null_markers_to_null(F.col(c), ("null",)).alias(c) for c in BRONZE_COLUMNS], "file_path", "line_no")


def landed_flight_rows(listing: DataFrame) -> DataFrame:
    """Every data line of the landed flight CSV files, parsed."""
    files = listing.where(F.col("path").startswith(PROCESS_PREFIX[FLIGHTS_PROCESS]) & F.col("path").endswith(".csv"))
    return parse_flight_csv(files).drop("line_no")


def load_flight_csv(spark: SparkSession, listing: DataFrame, ledger: DataFrame, bronze_target: str, ledger_target: str) -> None:
    """Append pending flight CSV files to bronze and record them in the ledger."""
    pending = pending_files(listing, ledger, FLIGHTS_PROCESS, prefix=PROCESS_PREFIX[FLIGHTS_PROCESS])
    files = listing.join(pending.select("path", "modified_ms"), ["path", "modified_ms"], "left_semi")
    rows = parse_flight_csv(files).join(files.select(F.col("path").alias("file_path"), "modified_ms"), "file_path")
    append_by_file(rows.withColumn("file_key", file_key(F.col("file_path"), F.col("modified_ms"))).drop("modified_ms"), bronze_target)
    ledger_rows(pending, FLIGHTS_PROCESS, PROCESS_TARGET[FLIGHTS_PROCESS], F.current_timestamp()).write.mode("append").parquet(ledger_target)


def flight_csv_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Load pending flight CSV files twice against a ledger copy (the rerun adds nothing); return loaded rows."""
    base = run_dir(spark, "flight_csv_load")
    ledger_path = f"{base}/file_ledger"
    scan_table(spark, root, "file_ledger").write.parquet(ledger_path)
    listing = scan_table(spark, root, "landed_files")
    for _ in range(2):
        load_flight_csv(spark, listing, spark.read.parquet(ledger_path), f"{base}/bronze", ledger_path)
    try:
        loaded = spark.read.parquet(f"{base}/bronze")
    except Exception:
        return spark.createDataFrame([], "avgticketprice string, flightnum string, departure_timestamp string, originairportid string, destairportid string, file_path string")
    return loaded.select("avgticketprice", "flightnum", "departure_timestamp", "originairportid", "destairportid", "file_path")



# Reference SQL (DuckDB) for the listing and the pending files, used by the tests.
JSON_FILE_LISTING_SQL = """
SELECT path, modified_ms, size_bytes FROM landed_files WHERE path LIKE '%.json' OR path LIKE '%.json.gz'"""

PENDING_FILE_LIST_SQL = """
SELECT f.path, f.modified_ms,
  CASE WHEN EXISTS (SELECT 1 FROM file_ledger l WHERE l.process_code = 'SHIPMENTS_JSON' AND l.file_path = f.path)
       THEN 'modified' ELSE 'new' END AS reason
FROM landed_files f
WHERE (f.path LIKE '%.json' OR f.path LIKE '%.json.gz')
  AND NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.process_code = 'SHIPMENTS_JSON'
                  AND l.file_path = f.path AND l.file_last_modified_date = f.modified_ms)"""
