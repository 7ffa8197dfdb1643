"""Validity-interval operators: overlap detection and point-in-time lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.sequence import sequence_within_key, time_bucket
from dimloom.operators.tables import set_aside
from dimloom.session import shared_dir


def interval_overlaps(df: DataFrame, keys: Sequence[str], lo: str, hi: str, carry: Sequence[str] = (), ident: str | None = None) -> DataFrame:
    """Ordered pairs (a, b) of rows with equal ``keys`` and different ``ident`` (``lo`` by default) whose
    intervals overlap: ``a.lo < b.hi and b.lo < a.hi`` (touching intervals do not).

    Rows are ranked by ``lo`` within their key. The rows that start inside an
    interval are then the ranks after its own up to the number of rows that
    start before its end, so one equi join on (key, rank) forms the pairs, and
    the number of jobs does not depend on how deep intervals overlap. Ranks and
    counts are taken per time bucket, which spreads a hot key over tasks.
    Output columns: ``carry``, a_start, a_end, b_start, b_end.
    """
    shared_dir(df.sparkSession)
    group = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in keys])), 256))
    rows = df.select(*carry, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), F.col(ident or lo).alias("_id"), group.alias("_grp")).where("_lo IS NOT NULL AND _hi IS NOT NULL")
    ranked = sequence_within_key(rows, "_grp", "_lo", ["_lo", "_hi"], next_ts_out="_next_lo", rank_out="_rank").checkpoint()
    # Most keys have no overlap at all, and their rows go no further.
    ranked = ranked.join(set_aside(ranked.where("_next_lo < _hi").select("_grp").distinct(), "overlapping_keys"), "_grp", "left_semi")

    reaching = ranked.where("_next_lo < _hi").select("_grp", F.col("_hi").alias("_at"), F.lit(0).alias("_opens"), F.struct(*carry, "_lo", "_hi", "_id", "_rank").alias("_a"))
    starts = ranked.select("_grp", F.col("_lo").alias("_at"), F.lit(1).alias("_opens"), F.lit(None).cast(reaching.schema["_a"].dataType).alias("_a"))
    points = starts.unionByName(reaching).withColumn("_bucket", time_bucket(F.col("_at")))
    # At equal times ends come before starts: touching intervals do not overlap.
    points = points.withColumn("_inside", F.sum("_opens").over(Window.partitionBy("_grp", "_bucket").orderBy("_at", "_opens")))
    earlier = Window.partitionBy("_grp").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = starts.groupBy("_grp", time_bucket(F.col("_at")).alias("_bucket")).agg(F.sum("_opens").alias("_n"))
    before = before.unionByName(reaching.select("_grp", time_bucket(F.col("_at")).alias("_bucket"), F.lit(0).cast("bigint").alias("_n")))
    before = before.groupBy("_grp", "_bucket").agg(F.sum("_n").alias("_n")).select("_grp", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    ends = points.where("_opens = 0").join(before, ["_grp", "_bucket"]).select("_grp", "_a.*", (F.col("_before") + F.col("_inside")).alias("_last"))
    ends = ends.where("_last > _rank").withColumn("_b_rank", F.explode(F.sequence(F.col("_rank") + 1, F.col("_last"))))
    others = ranked.select("_grp", F.col("_rank").alias("_b_rank"), F.col("_lo").alias("b_start"), F.col("_hi").alias("b_end"), F.col("_id").alias("_b_id"))
    pairs = ends.join(others, ["_grp", "_b_rank"]).where(~F.col("_id").eqNullSafe(F.col("_b_id")) & (F.col("_lo") < F.col("b_end")))
    a, b = F.struct(F.col("_lo").alias("s"), F.col("_hi").alias("e")), F.struct(F.col("b_start").alias("s"), F.col("b_end").alias("e"))
    both = pairs.select(*carry, F.explode(F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))).alias("_p"))
    return both.select(*carry, F.col("_p.a.s").alias("a_start"), F.col("_p.a.e").alias("a_end"), F.col("_p.b.s").alias("b_start"), F.col("_p.b.e").alias("b_end"))


def point_in_time_join(df: DataFrame, versions: DataFrame, key: str, ts: str, version_key: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Attach the version of ``versions`` valid at ``ts``: equal key and ``valid_from <= ts < valid_to``.

    An equi join on the key with a range residual; each key has only its own
    versions as candidates.
    """
    cond = (F.col(key) == F.col(version_key)) & (F.col(valid_from) <= F.col(ts)) & (F.col(ts) < F.col(valid_to))
    return df.join(versions, cond, how)
