"""Dimension building: stacked roles, SCD1 rebuilds and SCD2 airport history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import open_end_ntz, surrogate_key, version_key


def stack_roles(df: DataFrame, roles: dict[str, dict[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and role: ``roles`` maps a role name to {output: input column}.

    Built with ``inline(array(struct, struct))`` so the input is scanned once.
    """
    outputs = list(next(iter(roles.values())).keys())
    structs = [
        F.struct(F.lit(role).alias("role"), *[F.col(c).alias(o) for o, c in mapping.items()], *[F.col(k).alias(k) for k in keep])
        for role, mapping in roles.items()
    ]
    return df.select(F.inline(F.array(*structs))).select("role", *outputs, *keep)


def scd1_dimension(values: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a member value) with a 64-bit id of the values."""
    return values.select(*cols).distinct().select(surrogate_key(*cols).alias(id_col), *cols)


def first_last_seen(sightings: DataFrame, attrs: Sequence[str], ts: str) -> DataFrame:
    """Earliest and latest sighting and the number of sightings of each attribute combination."""
    return sightings.groupBy(*attrs).agg(
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"), F.count(F.lit(1)).alias("flights")
    )


def chain_versions(described: DataFrame, key: str, attrs: Sequence[str], since: str = "first_seen") -> DataFrame:
    """Versions per key ordered by ``since``: each is valid until the next one starts.

    Ties on ``since`` are ordered by the attributes (NULLs last). The last
    version of a key is open (9999-12-31) and current.
    """
    w = Window.partitionBy(key).orderBy(F.col(since), *[F.col(a).asc_nulls_last() for a in attrs])
    chained = described.withColumn("valid_from", F.col(since)).withColumn(
        "valid_to", F.coalesce(F.lead(since).over(w), open_end_ntz())
    )
    return chained.withColumn("is_current", F.col("valid_to") == open_end_ntz())


def collapse_repeats(sightings: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Keep only sightings whose description differs from the key's previous sighting.

    ``sightings`` must already be one row per (key, description, time). The
    result is the start of every run of equal descriptions (gaps and islands).
    """
    desc = F.to_json(F.struct(*[F.col(a) for a in attrs]))
    w = Window.partitionBy(key).orderBy(F.col(ts), *[F.col(a).asc_nulls_last() for a in attrs])
    staged = sightings.withColumn("_desc", desc).withColumn("_prev", F.lag("_desc").over(w))
    return staged.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_desc"))).drop("_desc", "_prev")


def snapshot_update(snapshot: DataFrame, sightings: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Apply one run of new sightings to an SCD2 snapshot (timestamp strategy).

    A key not yet known opens a version at its first sighting; a description
    different from the key's open version closes that version at its first
    sighting and opens a new one; a description equal to the open version is
    ignored. Closed versions are kept unchanged. Snapshot columns:
    ``key, *attrs, valid_from, valid_to, is_current``.
    """
    first = sightings.groupBy(key, *attrs).agg(F.min(ts).alias("first_seen"))
    open_rows = snapshot.where("is_current").select(key, *attrs, F.col("valid_from").alias("first_seen"))
    runs = collapse_repeats(open_rows.unionByName(first), key, attrs, "first_seen")
    chained = chain_versions(runs, key, attrs).drop("first_seen")
    closed = snapshot.where(~F.col("is_current"))
    return closed.select(*chained.columns).unionByName(chained)


def publish_scd2(history: DataFrame, description: Sequence[str], id_col: str) -> DataFrame:
    """The SCD2 dimension view: a version id of ``description`` and valid_from in front of the history.

    Two descriptions of one key may start at the same time, so the key and the
    time alone would not tell versions apart.
    """
    return history.select(version_key(*description, "valid_from").alias(id_col), *history.columns)


def lookup_id(df: DataFrame, dim: DataFrame, on: dict[str, str], id_col: str, out: str) -> DataFrame:
    """Attach ``dim.id_col`` as ``out`` where ``df[k] <=> dim[v]`` for every pair; NULL matches NULL."""
    renamed = dim.select(F.col(id_col).alias(out), *[F.col(v).alias(f"_lk_{v}") for v in on.values()])
    cond: Column | None = None
    for k, v in on.items():
        e = F.col(k).eqNullSafe(F.col(f"_lk_{v}"))
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left").drop(*[f"_lk_{v}" for v in on.values()])
