"""Landed files: listing, the load ledger and parsing of landed CSV and JSON files.

A landing listing is a DataFrame with ``path`` (relative to the landing
root), ``modified_ms`` (epoch milliseconds), ``size_bytes`` and ``content``
(binary) - the shape of Spark's ``binaryFile`` source. Listing queries select
only the first three columns, so file contents are never read for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHIPMENTS_PROCESS = "SHIPMENTS_JSON"
FLIGHTS_PROCESS = "FLIGHTS_CSV"
PROCESS_SUFFIXES = {SHIPMENTS_PROCESS: (".json", ".json.gz"), FLIGHTS_PROCESS: (".csv",)}
PROCESS_PREFIX = {SHIPMENTS_PROCESS: "landing/shipments/", FLIGHTS_PROCESS: "landing/flights/"}
PROCESS_TARGET = {SHIPMENTS_PROCESS: "raw.shipments_json", FLIGHTS_PROCESS: "bronze.raw_flights"}
LEDGER_SCHEMA = "process_code string, target_table string, file_path string, file_last_modified_date bigint, load_date timestamp"


def relative_path(path: Column, folder: str) -> Column:
    """``path`` (as Spark lists it, with a scheme) relative to the landing ``folder``."""
    local = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.\-]*:/*", "/")
    prefix = "/" + folder.split(":", 1)[-1].strip("/") + "/"
    return F.when(local.startswith(prefix), F.substring(local, len(prefix) + 1, 1 << 30)).otherwise(local)


def read_landing(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """List a landing folder recursively as a landing listing (``binaryFile`` source)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select(
        relative_path(F.col("path"), folder).alias("path"), F.unix_millis("modificationTime").alias("modified_ms"),
        F.col("length").alias("size_bytes"), "content",
    )


def suffix_match(path: Column, suffixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | path.endswith(s)
    return cond


def list_files(listing: DataFrame, suffixes: Sequence[str] = (".json", ".json.gz"), prefix: str | None = None) -> DataFrame:
    """Files whose path ends with one of ``suffixes`` (case-sensitive): path, modified_ms, size_bytes."""
    files = listing.select("path", "modified_ms", "size_bytes").where(suffix_match(F.col("path"), suffixes))
    if prefix:
        files = files.where(F.col("path").startswith(prefix))
    return files


def pending_files(listing: DataFrame, ledger: DataFrame, process: str, suffixes: Sequence[str] | None = None,
                  prefix: str | None = None) -> DataFrame:
    """Files with no ledger row of ``process`` for the same path and modification time.

    reason is 'new' when the process has never loaded the path, else 'modified'.
    """
    files = list_files(listing, suffixes or PROCESS_SUFFIXES[process], prefix)
    entries = ledger.where(F.col("process_code") == process).select(
        F.col("file_path").alias("path"), F.col("file_last_modified_date").alias("modified_ms")
    ).distinct()
    known = entries.select("path").distinct().withColumn("_known", F.lit(True))
    todo = files.join(entries, ["path", "modified_ms"], "left_anti").join(known, "path", "left")
    return todo.select("path", "modified_ms", F.when(F.col("_known"), F.lit("modified")).otherwise(F.lit("new")).alias("reason"))


def ledger_rows(files: DataFrame, process: str, target: str, load_date: Column) -> DataFrame:
    """Ledger rows for loaded files (path, modified_ms)."""
    return files.select(
        F.lit(process).alias("process_code"), F.lit(target).alias("target_table"), F.col("path").alias("file_path"),
        F.col("modified_ms").alias("file_last_modified_date"), load_date.cast("timestamp").alias("load_date"),
    )


def latest_entries(ledger: DataFrame, process: str) -> DataFrame:
    """Per file of ``process``: latest known modification time, ledger rows and latest load."""
    return ledger.where(F.col("process_code") == process).groupBy("file_path").agg(
        F.max("file_last_modified_date").alias("last_modified"), F.count(F.lit(1)).alias("entries"),
        F.max("load_date").alias("last_load"),
    )


def csv_lines(files: DataFrame, schema: str, header: bool = True) -> DataFrame:
    """Parse CSV file contents into rows of ``schema`` by position, with ``file_path``.

    Comma separated, optional double quotes with doubled quotes inside; an
    unquoted empty field and the text NULL are NULL, a quoted empty field is
    an empty string. Records must not span lines.
    """
    lines = files.select(
        F.col("path").alias("file_path"),
        F.posexplode(F.split(F.decode(F.col("content"), "UTF-8"), "\n")).alias("line_no", "line"),
    ).withColumn("line", F.regexp_replace("line", "\r$", ""))
    if header:
        lines = lines.where(F.col("line_no") > 0)
    lines = lines.where(F.length("line") > 0)
    parsed = lines.select("file_path", "line_no", F.from_csv(F.col("line"), schema, {"escape": '"', "nullValue": "NULL", "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("r.*", "file_path", "line_no")
