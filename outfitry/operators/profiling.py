"""Wardrobe profiles: data quality, duplicates, slot sizes and skew.

Every report aggregates in two levels, first on the value being profiled
(with map-side partial counts) and then on the report key, so a value or
owner that holds a large share of the rows never lands on one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import NULL_TOKENS, OUTER_SPACE, is_dress
from ..sources.tables import WARDROBE_COLUMNS
from .products import SLOT_CATEGORIES

QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, blanks, padded values, null tokens, distinct values."""
    cols = [c for c in WARDROBE_COLUMNS if c in raw.columns]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                for c in cols]))
    per_value = raw.select(cells.alias("c")).groupBy("c.column_name", "c.v").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("v")
    blank = v.isNotNull() & (F.regexp_replace(v, r"[ \t\n\r\f\x0B]", "") == "")
    padded = v.isNotNull() & ~blank & (F.regexp_replace(v, OUTER_SPACE, "") != v)
    token = v.isNotNull() & v.isin(*[t for t in NULL_TOKENS if t])
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("n_blank"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).alias("n_padded"),
        F.sum(F.when(token, F.col("n")).otherwise(0)).alias("n_null_token"),
        F.count(v).alias("n_distinct"))
    return out.select("column_name", *[F.col(c).cast("bigint") for c in
                                       ("n_rows", "n_null", "n_blank", "n_padded", "n_null_token", "n_distinct")])


def garment_duplicates(raw: DataFrame) -> DataFrame:
    """(owner, item id) pairs exported more than once, and whether versions conflict."""
    versions = raw.where(F.col("clothing_id").isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("user_id", "clothing_id").agg(F.sum("_n").alias("n_rows"),
                                                          F.count(F.lit(1)).alias("n_versions"))
    return per.where(F.col("n_rows") >= 2).select(
        "user_id", "clothing_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
        (F.col("n_versions") > 1).alias("conflicting"))


def slot_inventory(items: DataFrame) -> DataFrame:
    """Per owner and slot category: rows, distinct descriptions, distinct dress tops."""
    kept = items.where(F.col("category").isin(*SLOT_CATEGORIES.values()))
    per_desc = kept.groupBy("user_id", "category", "item_desc").agg(F.count(F.lit(1)).alias("_n"))
    dress = (F.col("category") == "Top") & is_dress("item_desc")
    return per_desc.groupBy("user_id", "category").agg(
        F.sum("_n").cast("bigint").alias("n_items"), F.count(F.lit(1)).alias("n_descriptions"),
        F.count(F.when(dress, 1)).alias("n_dresses"))


def description_collisions(items: DataFrame) -> DataFrame:
    """Descriptions standing for items of several genders or occasions."""
    g = items.groupBy("user_id", "category", "item_desc").agg(
        F.count_distinct("clothing_id").alias("n_items"), F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("occassion").alias("n_occasions"))
    return g.where((F.col("n_genders") > 1) | (F.col("n_occasions") > 1))


def wardrobe_size_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of owners' wardrobe sizes (distinct item ids);
    the maximum is exact. Rank error is about 1/accuracy of the owner count."""
    sizes = raw.groupBy("user_id").agg(F.count_distinct("clothing_id").alias("size"))
    qs = [q for q in QUANTILES if q < 1.0]
    stats = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("p"), F.max("size").alias("mx"))
    entries = [F.struct(F.lit(q).alias("q"), F.col("p")[i].cast("bigint").alias("n_items")) for i, q in enumerate(qs)]
    entries.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("bigint").alias("n_items")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_distinct_descriptions(items: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per slot category: estimated distinct descriptions (HyperLogLog++,
    relative standard deviation `rsd`) and exact row counts."""
    kept = items.where(F.col("category").isin(*SLOT_CATEGORIES.values()))
    return kept.groupBy("category").agg(
        F.approx_count_distinct("item_desc", rsd).cast("double").alias("n_descriptions"),
        F.count(F.lit(1)).alias("n_items"))
