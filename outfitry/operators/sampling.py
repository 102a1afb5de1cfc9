"""Seeded random order, samples and picks.

Every draw is a function of the seed and the rows' own values, so results
do not depend on partitioning. Per-owner picks are aggregations with
map-side partial results; per-owner samples use a window limited to n rows
per group, which Spark computes partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import seeded_key, weighted_race_key
from .ranking import hashed_positions

SUGGESTION_COLUMNS = ("occassion", "category", "brand_name", "product_display_name")


def shuffle_positions(df: DataFrame, seed: int, group: list[str], name: str = "pos") -> DataFrame:
    """Add a seeded random position 0..n-1 within each group; rows must be distinct."""
    cols = df.columns
    return hashed_positions(df, group, seeded_key(seed, *cols), cols, name)


def sample_rows(df: DataFrame, n: int, seed: int, group: list[str]) -> DataFrame:
    """Up to n distinct rows per group, a seeded uniform choice without replacement."""
    cols = df.columns
    w = Window.partitionBy(*group).orderBy(seeded_key(seed, *cols), *cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def random_pick(rows: DataFrame, seed: int, group: list[str], fields: list[str], apart: list[str] | tuple = ()) -> DataFrame:
    """One row per group, drawn uniformly over the rows (copies count), with
    `fields` taken together from the chosen row. Columns of `apart` split the groups
    further, but groups with the same rows still draw the same one.

    Identical rows are first counted, then an exponential race on a seeded
    hash picks each distinct row with probability proportional to its count.
    """
    distinct = rows.groupBy(*group, *apart, *fields).agg(F.count(F.lit(1)).alias("_w"))
    key = weighted_race_key(seeded_key(seed, *group, *fields), F.col("_w"))
    chosen = distinct.groupBy(*group, *apart).agg(
        F.min_by(F.struct(*fields), F.struct(key, *[F.col(f) for f in fields])).alias("_c"))
    return chosen.select(*group, *apart, *[F.col(f"_c.{f}").alias(f) for f in fields])


def random_item(garments: DataFrame, category: str, occasion: str | None, seed: int,
                any_occasion_if_null: bool = True) -> DataFrame:
    """One random item per owner among rows with exactly this category and
    occasion (a null occasion matches every row); raw values, not cleaned."""
    m = garments.where(F.col("category") == category)
    if occasion is not None or not any_occasion_if_null:
        m = m.where(F.col("occassion") == occasion)
    return random_pick(m, seed, ["user_id"], list(SUGGESTION_COLUMNS))


def style_pair(garments: DataFrame, occasion: str | None, seed: int) -> DataFrame:
    """Per owner, one random top and one random bottom for the occasion,
    ignoring gender: at most one row per category."""
    m = garments.where(F.col("category").isin("Top", "Bottom"))
    if occasion is not None:
        m = m.where(F.col("occassion") == occasion)
    picked = random_pick(m, seed, ["user_id", "category"], ["occassion", "brand_name", "product_display_name"])
    return picked.select("user_id", *SUGGESTION_COLUMNS)
