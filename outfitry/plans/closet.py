"""Closet views, previews, random suggestions and the policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking, sampling
from ..sources.catalog import publish_table
from ..sources.tables import PREPARED_COLUMNS, WARDROBE_COLUMNS, read_policies_csv, read_table
from .sqltext import prepared_sql
from .wardrobe import NAMESPACE, prepared_items


def closet_index(spark: SparkSession, data_dir: str, view: str = "closet") -> DataFrame:
    """The uncleaned wardrobe with a gap-free 0-based index, ordered by owner,
    item id and then every other column (binary order, nulls first), also
    registered as temporary view `view`."""
    raw = read_table(spark, data_dir, "garments")
    indexed = ranking.row_index(raw, [F.col(c).asc_nulls_first() for c in WARDROBE_COLUMNS])
    indexed.createOrReplaceTempView(view)
    return spark.table(view)


def preview_wardrobe(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n prepared rows by owner, item id, then the other columns."""
    return prepared_items(spark, data_dir).orderBy(*PREPARED_COLUMNS).limit(n)


def random_item(spark: SparkSession, data_dir: str, category: str = "Top", occasion: str = "Casual",
                seed: int = 42) -> DataFrame:
    """One random uncleaned item per owner with this exact category and occasion."""
    return sampling.random_item(read_table(spark, data_dir, "garments"), category, occasion, seed)


def casual_pair(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per owner, one random casual top and one random casual bottom."""
    return sampling.style_pair(read_table(spark, data_dir, "garments"), "Casual", seed)


def style_by_occasion(spark: SparkSession, data_dir: str, p_occasion: str | None = "Formal",
                      seed: int = 42) -> DataFrame:
    """Per owner, one random top and bottom for the occasion (null: any)."""
    return sampling.style_pair(read_table(spark, data_dir, "garments"), p_occasion, seed)


def policy_table(rules: DataFrame) -> DataFrame:
    """Rule names and texts under the policy table's names, by position, with the rule number parsed from 'Rule n'."""
    first, second = rules.columns[:2]
    num = F.regexp_extract(F.col(first), r"Rule\s*(\d+)", 1)
    return rules.select(F.col(first).alias("fashion_rules"), F.col(second).alias("description"),
                        F.when(num != "", num.cast("int")).alias("rule_id"))


def publish_policies(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                     table: str = "policies") -> DataFrame:
    """The dress-code text as the policy table."""
    rules = spark.read.parquet(f"{data_dir.rstrip('/')}/dress_rules.parquet")
    return publish_table(policy_table(rules), namespace, table)


def load_policies_csv(spark: SparkSession, csv_path: str, namespace: str = NAMESPACE,
                      table: str = "policies_from_csv") -> DataFrame:
    """Load the dress-code text from CSV files and publish it as the policy table.

    `csv_path` is a file or a folder of files, each with a header line whose names don't matter.
    """
    return publish_table(policy_table(read_policies_csv(spark, csv_path)), namespace, table)


CLOSET_INDEX_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in WARDROBE_COLUMNS)
    + ") - 1 AS BIGINT) AS \"index\", * FROM garments")

PREVIEW_WARDROBE_SQL = f"SELECT * FROM ({prepared_sql()}) ORDER BY {', '.join(PREPARED_COLUMNS)} LIMIT 10"

PUBLISH_POLICIES_SQL = (
    "SELECT fashion_rules, description, "
    "CAST(nullif(regexp_extract(fashion_rules, 'Rule\\s*(\\d+)', 1), '') AS INTEGER) AS rule_id FROM dress_rules")
