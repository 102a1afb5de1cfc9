"""Wardrobe profile jobs: quality, duplicates, slot sizes, collisions, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import NULL_TOKENS
from ..operators import profiling as P
from ..sources.tables import WARDROBE_COLUMNS, read_table
from .sqltext import prepared_sql
from .wardrobe import prepared_items


def wardrobe_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, padded and null-token values per raw wardrobe column."""
    return P.quality_report(read_table(spark, data_dir, "garments"))


def garment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items exported more than once: exact repeats versus conflicting versions."""
    return P.garment_duplicates(read_table(spark, data_dir, "garments"))


def slot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and slot: items, distinct descriptions and dress tops."""
    return P.slot_inventory(prepared_items(spark, data_dir))


def description_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions shared by items of different gender or occasion."""
    return P.description_collisions(prepared_items(spark, data_dir))


def wardrobe_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of wardrobe sizes over owners."""
    return P.wardrobe_size_quantiles(read_table(spark, data_dir, "garments"))


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct descriptions per slot across all owners."""
    return P.approx_distinct_descriptions(prepared_items(spark, data_dir))


_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS if t)
_BLANK = "regexp_replace(v, '[ \\t\\n\\r\\f\\v]', '', 'g') = ''"

WARDROBE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {_BLANK}) AS n_blank, "
    f"count(*) FILTER (WHERE NOT {_BLANK} AND regexp_replace(v, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') <> v) AS n_padded, "
    f"count(*) FILTER (WHERE v IN ({_TOKENS})) AS n_null_token, count(DISTINCT v) AS n_distinct "
    f"FROM (SELECT {c} AS v FROM garments)" for c in WARDROBE_COLUMNS)

GARMENT_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM garments WHERE clothing_id IS NOT NULL GROUP BY ALL)
SELECT user_id, clothing_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM v GROUP BY user_id, clothing_id HAVING sum(n) >= 2
"""

SLOT_INVENTORY_SQL = f"""
SELECT user_id, category, count(*) AS n_items, count(DISTINCT item_desc) AS n_descriptions,
  count(DISTINCT item_desc) FILTER (WHERE category = 'Top' AND lower(item_desc) LIKE '%dress%') AS n_dresses
FROM ({prepared_sql()}) WHERE category IN ('Top', 'Bottom', 'Footwear', 'Accessories', 'Bag')
GROUP BY user_id, category
"""

DESCRIPTION_COLLISIONS_SQL = f"""
SELECT user_id, category, item_desc, count(DISTINCT clothing_id) AS n_items, count(DISTINCT gender) AS n_genders,
  count(DISTINCT occassion) AS n_occasions
FROM ({prepared_sql()}) GROUP BY user_id, category, item_desc
HAVING count(DISTINCT gender) > 1 OR count(DISTINCT occassion) > 1
"""
