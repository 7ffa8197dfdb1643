"""Versioned writes: a version is visible only once complete; a failed build leaves the previous one."""

import pytest
from pyspark.sql import functions as F

from dimloom.operators.tables import last_published_batch, published_path, read_published, write_version
from dimloom.session import run_dir


def test_failed_build_keeps_previous_version(spark):
    root = run_dir(spark, "versions_test")
    assert published_path(spark, root) is None
    good = spark.range(5).withColumn("start_date", F.current_timestamp())
    first = write_version(spark, good, root, cluster_by="start_date", batch_id=0)
    bad = spark.range(5).withColumn("start_date", F.when(F.col("id") == 3, F.raise_error("planted failure")).otherwise(F.current_timestamp()))
    with pytest.raises(Exception):
        write_version(spark, bad, root, cluster_by="start_date", batch_id=1)
    assert published_path(spark, root) == first
    assert read_published(spark, root).count() == 5
    assert last_published_batch(spark, root) == 0
    second = write_version(spark, spark.range(7).withColumn("start_date", F.current_timestamp()), root, batch_id=2)
    assert published_path(spark, root) == second and last_published_batch(spark, root) == 2


def test_clustered_files_hold_disjoint_ranges(spark):
    from dimloom.operators.tables import write_clustered

    path = run_dir(spark, "clustered_test")
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"), F.timestamp_seconds(F.col("id") * 7919 % 2000).alias("start_date"))
    write_clustered(df.repartition(6), path, "start_date", partitions=4)
    ranges = (spark.read.parquet(path).withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi")).orderBy("lo").collect())
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
