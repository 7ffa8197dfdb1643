"""Landing folders consumed as file streams.

New files are picked up in modification order with a stream checkpoint; each
micro-batch is written into partitions keyed by the file version and
overwritten on a replay, so a batch that runs twice (``foreachBatch`` is
at-least-once) leaves one copy of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.scalars import null_markers_to_null
from dimloom.plans.file_ingest import append_by_file, file_key
from dimloom.plans.flights import BRONZE_COLUMNS, BRONZE_SCHEMA
from dimloom.sources.json_arrays import split_json_arrays
from dimloom.sources.landing import relative_path

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
RAW_COLUMNS = ["file_path", "element_index", "payload", "ingestion_timestamp", "process_start_timestamp"]


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_json_stream(spark: SparkSession, folder: str, checkpoint: str, raw_target: str, quarantine_target: str,
                       run_start: dt.datetime, prefix: str = "landing/shipments/", files_per_batch: int = 10) -> None:
    """Drain the JSON array files under ``folder`` into the raw table, ``files_per_batch`` files per micro-batch."""
    stream = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{json,gz}")
        .option("maxFilesPerTrigger", files_per_batch).load(folder)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(
            relative_path(F.col("path"), folder).alias("path"), F.unix_millis("modificationTime").alias("modified_ms"), "content"
        ).where(F.col("path").startswith(prefix) & (F.col("path").endswith(".json") | F.col("path").endswith(".json.gz")))
        elements, rejected = split_json_arrays(files)
        rows = elements.join(files.select(F.col("path").alias("file_path"), "modified_ms"), "file_path").select(
            "file_path", "element_index", "payload", F.current_timestamp().alias("ingestion_timestamp"),
            F.lit(run_start).cast("timestamp").alias("process_start_timestamp"),
            file_key(F.col("file_path"), F.col("modified_ms")).alias("file_key"),
        )
        append_by_file(rows, raw_target)
        rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(quarantine_target)

    _drain(stream, handle, checkpoint)


def load_csv_stream(spark: SparkSession, folder: str, checkpoint: str, bronze_target: str, prefix: str = "landing/flights") -> None:
    """Drain flight CSV files under ``folder/prefix`` into bronze (27 strings by position plus file_path)."""
    source = f"{folder.rstrip('/')}/{prefix}"
    stream = (
        spark.readStream.schema(BRONZE_SCHEMA).option("header", True).option("escape", '"').option("nullValue", "NULL")
        .option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.csv").csv(source)
        .select("*", F.col("_metadata.file_path").alias("_abs_path"), F.col("_metadata.file_modification_time").alias("_mtime"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *[null_markers_to_null(F.col(c), ("null",)).alias(c) for c in BRONZE_COLUMNS],
            relative_path(F.col("_abs_path"), folder).alias("file_path"),
            F.unix_millis("_mtime").alias("_ms"),
        )
        append_by_file(rows.withColumn("file_key", file_key(F.col("file_path"), F.col("_ms"))).drop("_ms"), bronze_target)

    _drain(stream, handle, checkpoint)
