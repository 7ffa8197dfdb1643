"""Writing tables: replace-on-success, range clustering, append-only logs.

Plain Parquet has no transactions, so a table is a folder of immutable
versions plus a small log of published versions. A version becomes visible
only when its log row is written, after its data files are complete; a failed
build leaves the previous version as the published one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimloom.session import run_dir

PUBLISHED_SCHEMA = "version string, path string, batch_id bigint, stream string"


def write_clustered(df: DataFrame, path: str, by: str, partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``by``.

    Each file then covers one contiguous range of ``by``, so readers with a
    time-bounded filter skip most files using Parquet min/max statistics.
    """
    ranged = df.repartitionByRange(partitions, F.col(by)) if partitions else df.repartitionByRange(F.col(by))
    ranged.sortWithinPartitions(by).write.mode("errorifexists").parquet(path)


def write_version(spark: SparkSession, df: DataFrame, root: str, cluster_by: str | None = None,
                  extra: dict[str, DataFrame] | None = None, batch_id: int | None = None, stream: str | None = None) -> str:
    """Write a new version of the table at ``root`` and publish it.

    ``extra`` tables (e.g. the watermarks of the same load) are written into
    the version folder before the version is published, so they commit
    together with the data. ``stream`` names the stream that ``batch_id`` counts.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root.rstrip('/')}/versions/{version}"
    if cluster_by:
        write_clustered(df, f"{path}/data", cluster_by)
    else:
        df.write.mode("errorifexists").parquet(f"{path}/data")
    for name, table in (extra or {}).items():
        table.write.mode("errorifexists").parquet(f"{path}/{name}")
    spark.createDataFrame([(version, path, batch_id, stream)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/_published"
    )
    return path


def published_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of published versions of the table at ``root``, or None if it has none yet.

    Any other failure to read the log is raised: taking it for a missing table
    would replace the table by the next batch alone.
    """
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).json(f"{root.rstrip('/')}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str) -> Row | None:
    """The log row of the latest published version, or None."""
    log = published_versions(spark, root)
    return log.orderBy(F.col("version").desc()).first() if log is not None else None


def published_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published version of the table at ``root``, or None."""
    row = latest_version(spark, root)
    return row["path"] if row else None


def last_published_batch(spark: SparkSession, root: str, stream: str | None = None) -> int | None:
    """Largest batch id of ``stream`` among published versions, or None."""
    log = published_versions(spark, root)
    return None if log is None else log.where(F.col("stream").eqNullSafe(F.lit(stream))).agg(F.max("batch_id")).first()[0]


def read_published(spark: SparkSession, root: str, name: str = "data") -> DataFrame | None:
    path = published_path(spark, root)
    return spark.read.parquet(f"{path}/{name}") if path else None


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, for a small result that large tables are joined with.

    Spark then knows its real size: it sends a small one to the tasks that read
    the large table, whose rows stay where they are.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table (ledger, watermarks, run log)."""
    df.write.mode("append").parquet(path)
