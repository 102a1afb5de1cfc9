"""Wardrobe loading, cleaning and publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prepare import prepare_wardrobe as clean_wardrobe
from ..sources.catalog import publish_table
from ..sources.tables import read_table, read_wardrobe_csv
from .sqltext import prepared_sql

NAMESPACE = "wardrobe"

PREPARED_WARDROBE_SQL = prepared_sql()
PREPARED_WARDROBE_TRIMMED_SQL = prepared_sql(trim=True)
PREPARED_WARDROBE_BLANK_UNSPECIFIED_SQL = prepared_sql(blank_unspecified=True)


def prepared_items(spark: SparkSession, data_dir: str, trim: bool = False,
                   blank_unspecified: bool = False, categories: tuple[str, ...] | None = None,
                   gender: str | None = None, occasion: str | None = None) -> DataFrame:
    """The prepared wardrobe as a lazy plan over the raw table (no write).

    `categories`, `gender` (plus 'Unisex') and `occasion` keep only rows
    with exactly those values. Cleaning leaves such values unchanged (none is
    a null token and nothing is trimmed), so the match is applied to the raw
    columns, where the Parquet scan can use it, as well as after cleaning.
    """
    raw = read_table(spark, data_dir, "garments")
    exact = not trim and not blank_unspecified
    if exact and categories:
        raw = raw.where(F.col("category").isin(*categories))
    if exact and gender:
        raw = raw.where(F.col("gender").isin(gender, "Unisex"))
    if exact and occasion:
        raw = raw.where(F.col("occassion") == occasion)
    return clean_wardrobe(raw, trim=trim, blank_unspecified=blank_unspecified)


def prepare_wardrobe(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                     table: str = "items") -> DataFrame:
    """Clean the raw wardrobe and publish it as `namespace.table`."""
    return publish_table(prepared_items(spark, data_dir), namespace, table)


def prepare_wardrobe_trimmed(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                             table: str = "items_trimmed") -> DataFrame:
    """Prepared wardrobe with outer white space stripped from every value first."""
    return publish_table(prepared_items(spark, data_dir, trim=True), namespace, table)


def prepare_wardrobe_blank_unspecified(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                                       table: str = "items_blank_unspecified") -> DataFrame:
    """Prepared wardrobe with cells equal to 'Unspecified' blanked first."""
    return publish_table(prepared_items(spark, data_dir, blank_unspecified=True), namespace, table)


def load_wardrobe_csv(spark: SparkSession, csv_path: str, namespace: str = NAMESPACE,
                      table: str = "items_from_csv") -> DataFrame:
    """Load an exported wardrobe from CSV files, clean it and publish it as `namespace.table`.

    `csv_path` is a file or a folder of files, each with a header line.
    """
    return publish_table(clean_wardrobe(read_wardrobe_csv(spark, csv_path)), namespace, table)
