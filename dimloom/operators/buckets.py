"""Tables stored in buckets by a hash of their key, so that a load rewrites only the buckets it touches.

A store holds several tables. Each commit writes new folders and then publishes
one row that lists the current folders of every bucket of every table. Readers
take the latest row, so they see all of a commit or nothing of it, and buckets
that a commit doesn't touch keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
#: Rows that lie in more files than this for each bucket are gathered by bucket when they are written again.
MOST_FILES = 128
#: A bucket that grew by this many appended folders is rewritten as one.
MOST_FOLDERS = 16
#: Event payloads take about half the space of Spark's default codec.
CODEC = "zstd"
WHOLE = -1  # stands for the only bucket of a small table
_LOG = "version string, batch_id bigint, stream string, buckets int, folders map<string, array<string>>"


@dataclass
class Change:
    """New content of a table: it replaces the ``touched`` buckets, all if None, or is appended to them."""

    rows: DataFrame
    touched: list[int] | None = None
    append: bool = False
    bucketed: bool = True


class BucketStore:
    """``key`` decides the bucket of a row. The number of buckets is fixed by the first commit."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.buckets, self.current = buckets, None
        try:
            latest = self.latest()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # any other failure must not pass for an empty store
                raise
            self.publish({}, "", None, None)
        else:
            self.buckets = latest["buckets"] if latest else buckets

    def latest(self) -> Row | None:
        """The log row of the latest commit, or None before the first one."""
        row = self.spark.read.schema(_LOG).json(f"{self.root}/_published").orderBy(F.col("version").desc()).first()
        self.current = row if row and row["version"] else None
        return self.current

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into: at most as many numbers as there are buckets."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, table: str, schema: StructType, touched: list[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets, as of the last call of ``latest``; without rows if it isn't there."""
        latest = self.current
        wanted = None if touched is None else {f"{table}/{b}" for b in touched}
        paths = [p for name, folders in (latest["folders"] if latest else {}).items() if name.split("/")[0] == table and (wanted is None or name in wanted) for p in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, path: str, change: Change) -> dict[int, str]:
        if not change.bucketed:
            change.rows.write.parquet(path, compression=CODEC)
            return {WHOLE: path}
        seen = Observation()
        placed = change.rows.withColumn("_bucket", self.bucket())
        # Each task writes its rows of every bucket where they are. Only when files have become many are the rows shuffled:
        # one task for a few buckets, or several for a bucket that holds much.
        if len(change.rows.inputFiles()) > MOST_FILES * self.buckets:
            placed = placed.hint("rebalance", F.col("_bucket"))
        placed.observe(seen, F.collect_set("_bucket").alias("buckets")).write.partitionBy("_bucket").parquet(path, compression=CODEC)
        return {b: f"{path}/_bucket={b}" for b in seen.get["buckets"]}

    def commit(self, changes: dict[str, Change], batch_id: int | None = None, stream: str | None = None) -> None:
        """Write all ``changes`` and publish them together; a failure on the way changes nothing for readers."""
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        latest = self.latest()
        folders = dict(latest["folders"]) if latest else {}
        for table, change in changes.items():
            written = self._write(f"{self.root}/{version}/{table}", change)
            if not change.append:
                replaced = [name for name in folders if name.split("/")[0] == table] if change.touched is None else [f"{table}/{b}" for b in change.touched]
                folders = {name: paths for name, paths in folders.items() if name not in replaced}
            for bucket, path in written.items():
                folders[f"{table}/{bucket}"] = [*folders.get(f"{table}/{bucket}", []), path]
            grown = [b for b in written if len(folders[f"{table}/{b}"]) > MOST_FOLDERS]
            if grown:
                paths = [p for b in grown for p in folders[f"{table}/{b}"]]
                merged = self._write(f"{self.root}/{version}/{table}-merged", Change(self.spark.read.schema(change.rows.schema).parquet(*paths), bucketed=change.bucketed))
                folders |= {f"{table}/{b}": [path] for b, path in merged.items()}
        self.publish(folders, version, batch_id, stream)

    def publish(self, folders: dict[str, list[str]], version: str, batch_id: int | None, stream: str | None) -> None:
        row = self.spark.createDataFrame([(version, batch_id, stream, self.buckets, folders)], _LOG)
        row.coalesce(1).write.mode("append").json(f"{self.root}/_published")

    def adopt(self, other: BucketStore, batch_id: int | None, stream: str | None) -> None:
        """Publish the current content of ``other`` as that of this store, without copying it."""
        source = other.latest()
        self.buckets = source["buckets"]
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        self.publish(source["folders"], version, batch_id, stream)
