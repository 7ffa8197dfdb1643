"""Connected components of a large graph by repeated grouping, without collecting links anywhere.

Every round moves links towards the smallest neighbour, first from larger nodes,
then from smaller ones, until each node is linked to the smallest node of its
component only. Each round's links are written to the shared folder, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``: later steps read the files instead of repeating the work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with(df: DataFrame, path: str, **measures: Column) -> tuple[DataFrame, dict]:
    """``stored``, and aggregates of the rows taken while they are written."""
    seen = Observation()
    rows = stored(df.observe(seen, *[m.alias(name) for name, m in measures.items()]), path)
    return rows, seen.get


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over ``links`` (high, low; high > low)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    larger = both.join(nearest, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
    moved = larger.join(lowest, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """For each node of ``links`` (a, b) but the smallest of a component: ``node`` and that smallest ``root``."""

    state = {"n": F.count(F.lit(1)), "digest": F.bit_xor(F.xxhash64("high", "low"))}
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored_with(links, f"{folder}/0", **state)
    turn = 0
    while before["n"]:
        turn += 1
        links, after = stored_with(_towards_smallest(links), f"{folder}/{turn}", **state)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
