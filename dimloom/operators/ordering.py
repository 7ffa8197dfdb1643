"""Per-key "latest" and suffix computations that tolerate a hot key.

``latest_by`` is an aggregation (``max_by``) rather than a window, so Spark
combines partial results on the map side and a key holding a third of the rows
is reduced before the shuffle. ``suffix_min_later`` splits each key into time
buckets like ``sequence_within_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v"))


def desc_nulls_first(c: str) -> Column:
    return F.struct(F.col(c).isNull().alias("p"), F.col(c).alias("v"))


def latest_by(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` items come from ``desc_nulls_last``/``desc_nulls_first`` so that
    "latest" is the maximum. Computed with partial aggregation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])).alias("_top")
    )
    return picked.select(*keys, *[F.col("_top").getField(c).alias(c) for c in cols])


def suffix_min_later(df: DataFrame, key: str, ts: str, value: str, out: str, bucket_unit: str = "day") -> DataFrame:
    """Add ``out`` = min(``value``) over rows of the same key with a strictly later ``ts``.

    Rows with NULL ``ts`` neither receive nor contribute a value. Each key is
    split into time buckets: a range window inside the bucket and a per-bucket
    summary for later buckets.
    """
    bucket = "_sfx_bucket"
    staged = df.withColumn(bucket, F.date_trunc(bucket_unit, F.col(ts))).withColumn("_sfx_us", F.unix_micros(F.col(ts)))
    # Later rows come first, so the frame only grows and every row is added once.
    inner = Window.partitionBy(key, bucket).orderBy(F.col("_sfx_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_sfx_in", F.when(F.col(ts).isNotNull(), F.min(value).over(inner)))
    summary = staged.where(F.col(ts).isNotNull()).groupBy(key, bucket).agg(F.min(value).alias("_sfx_bmin"))
    later = Window.partitionBy(key).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    summary = summary.select(key, bucket, F.min("_sfx_bmin").over(later).alias("_sfx_after"))
    joined = staged.join(summary, [key, bucket], "left")
    return joined.withColumn(out, F.least(F.col("_sfx_in"), F.col("_sfx_after"))).drop(bucket, "_sfx_us", "_sfx_in", "_sfx_after")
