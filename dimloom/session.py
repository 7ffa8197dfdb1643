"""Session settings and run folders shared by every job.

Jobs are pure DataFrame functions; the only session state they rely on is a
UTC session time zone (all warehouse timestamps are UTC) and a shared folder
for the tables a run writes. That folder is the cluster's
``spark.checkpoint.dir``; a local default is chosen only when none is set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins at run time: it turns a
# sort-merge join into a broadcast when a side proves small, splits skewed
# partitions (key -1 and the hot rule are both hot) and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app: str = "dimloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so text and stored instants agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the one that ``spark.checkpoint.dir`` names.

    On a cluster the deployment sets it, every executor sees it, and it is the
    same for every application. Only a local session may leave it unset; it then
    gets a private folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="dimloom-"))
    return configured or context.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of one job under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet")


def table_root(spark: SparkSession, name: str, folder: str) -> str:
    """The stable folder of a published table built from the data in ``folder`` (versions live inside)."""
    source = f"{os.path.basename(folder.rstrip('/'))}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{shared_dir(spark).rstrip('/')}/tables/{source}/{name}"
