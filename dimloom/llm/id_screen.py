"""Find the rows of a few listed ids in a large table without shuffling the table.

The ids are marked by hash in a bitmap of bounded size, which is broadcast. A
row whose bit is not set is surely not listed. A row whose bit is set may be,
and needs an exact join only where that matters. With more ids, more rows pass
by chance: 1 in 50 with 1.3 million ids, nearly all with half a billion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, held in at most a million rows of 64 bits.
SLOTS = 1 << 26


def screened(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be among ``ids`` (one column), and those where it surely isn't.

    Each row is in exactly one of the two. A null is never among the ids.
    """

    def place(key: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
        return F.floor(slot / 64).alias("word"), (slot % 64).cast("int").alias("bit")

    listed = ids.dropna().select(*place(F.col(ids.columns[0])))
    bitmap = listed.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    placed = rows.select(F.struct("*").alias("row"), F.col(column).isNotNull().alias("has_key"), *place(F.col(column)))
    marked = placed.join(F.broadcast(bitmap), "word", "left")
    is_set = F.col("has_key") & F.coalesce(F.getbit("bits", F.col("bit")) == 1, F.lit(False))
    return marked.where(is_set).select("row.*"), marked.where(~is_set).select("row.*")
