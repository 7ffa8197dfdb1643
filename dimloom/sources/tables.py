"""Scans of the warehouse's input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads go through ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.session import ensure_utc, table_path


def scan_table(spark: SparkSession, root: str, name: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root``; ``mapping`` renames logical to physical names.

    The mapping lets one job run against differently named environments
    (development, production) without changing the job.
    """
    ensure_utc(spark)
    physical = (mapping or {}).get(name, name)
    return spark.read.parquet(table_path(root, physical))
