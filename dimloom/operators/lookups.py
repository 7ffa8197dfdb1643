"""Lookup dimensions of the rule fact: current members and attribute resolution.

Every lookup is reduced to at most one row per key before it is joined, so an
enrichment join never adds rows. The joins are left equi joins; Spark picks a
broadcast when a reduced lookup is under ``autoBroadcastJoinThreshold`` (a size
it checks from plan statistics, and again at run time with AQE) and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.scalars import UNKNOWN_ID, UNKNOWN_SEASON

ATTRIBUTES = ["id_brand", "id_section", "id_season", "id_product"]
ATTRIBUTE_DEFAULTS = {"id_brand": UNKNOWN_ID, "id_section": UNKNOWN_ID, "id_season": UNKNOWN_SEASON, "id_product": UNKNOWN_ID}


def top_per_key(df: DataFrame, key: list[str] | str, order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (a per-key top-1)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_top_rank", F.row_number().over(w)).where(F.col("_top_rank") == 1).drop("_top_rank")


def _member_order(ts: str = "modification_date") -> list:
    return [F.col(ts).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in ["id_brand", "id_season", "id_section", "id_product"]]


def current_members(dim: DataFrame, key: str, drop_unknown: bool = True, by: str = "version_flag") -> DataFrame:
    """One current version per key.

    ``by='version_flag'``: versions with ``is_last_version = 1``; among several
    the latest ``modification_date`` (NULL first), then larger attributes.
    ``by='from_timestamp'``: the version with the latest ``from_timestamp``
    regardless of the flag (the legacy raw-material rule).
    """
    rows = dim
    if drop_unknown:
        rows = rows.where(F.col(key) != UNKNOWN_ID)
    if by == "version_flag":
        rows = rows.where(F.col("is_last_version") == 1)
        order = _member_order()
    else:
        order = [F.col("from_timestamp").desc_nulls_last()] + _member_order()
    return top_per_key(rows, key, order)


def latest_order_versions(raw_order: DataFrame) -> DataFrame:
    """The newest version of each order; a NULL time is newest; ties to the larger id."""
    return top_per_key(
        raw_order.select("id_order", "id_raw_material_order", "modification_date"),
        "id_order",
        [F.col("modification_date").desc_nulls_first(), F.col("id_raw_material_order").desc_nulls_last()],
    )


def current_colors(dim_article_color: DataFrame) -> DataFrame:
    """One article-colour code per (article, colour) among current rows: the largest."""
    return (
        dim_article_color.where(F.col("is_last_version") == 1)
        .groupBy("id_article", "id_color")
        .agg(F.max("cod_article").alias("cod_article"))
    )


def resolve_attributes(
    rows: DataFrame,
    articles: DataFrame,
    raws: DataFrame,
    skip_unknown_article_values: bool = False,
) -> DataFrame:
    """Brand, section, season, product: article, else raw material, else unknown.

    ``articles``/``raws`` are current members (one row per key). An article
    value of NULL falls through to the raw material; with
    ``skip_unknown_article_values`` (legacy) -1 and -1111 fall through too.
    """
    a = articles.select(F.col("id_article").alias("_a_key"), *[F.col(c).alias(f"_a_{c}") for c in ATTRIBUTES])
    r = raws.select(F.col("id_raw").alias("_r_key"), *[F.col(c).alias(f"_r_{c}") for c in ATTRIBUTES])
    joined = rows.join(a, F.col("id_article") == F.col("_a_key"), "left").join(r, F.col("id_raw") == F.col("_r_key"), "left")
    out = []
    for c in ATTRIBUTES:
        art = F.col(f"_a_{c}")
        if skip_unknown_article_values:
            art = F.when(art.isin(UNKNOWN_ID, UNKNOWN_SEASON), F.lit(None)).otherwise(art)
        out.append(F.coalesce(art, F.col(f"_r_{c}"), F.lit(ATTRIBUTE_DEFAULTS[c])).cast("bigint").alias(c))
    keep = [c for c in rows.columns if c not in ATTRIBUTES]
    return joined.select(*keep, *out)


def attach_color_and_order(rows: DataFrame, colors: DataFrame, orders: DataFrame, missing_order_key: int | None = None) -> DataFrame:
    """Article-colour code and raw-material order of each row; -1 when none.

    ``missing_order_key`` (legacy: 0) is the order looked up when the row's
    order code is -1; by default such rows never match.
    """
    c = colors.select(F.col("id_article").alias("_c_art"), F.col("id_color").alias("_c_col"), F.col("cod_article").alias("_c_code"))
    o = orders.select(F.col("id_order").alias("_o_key"), F.col("id_raw_material_order").alias("_o_val"))
    order_key = F.col("id_order")
    if missing_order_key is not None:
        order_key = F.when(order_key == UNKNOWN_ID, F.lit(missing_order_key)).otherwise(order_key)
    else:
        order_key = F.when(order_key != UNKNOWN_ID, order_key)
    joined = (
        rows.withColumn("_order_key", order_key)
        .join(c, (F.col("id_article") == F.col("_c_art")) & (F.col("id_color") == F.col("_c_col")), "left")
        .join(o, F.col("_order_key") == F.col("_o_key"), "left")
    )
    keep = [x for x in rows.columns if x not in ("cod_article", "id_raw_material_order")]
    return joined.select(
        *keep,
        F.coalesce(F.col("_c_code"), F.lit(UNKNOWN_ID)).cast("bigint").alias("cod_article"),
        F.coalesce(F.col("_o_val"), F.lit(UNKNOWN_ID)).cast("bigint").alias("id_raw_material_order"),
    )
