"""What the corpus operators share: reading documents and splitting words."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

# Lower-cases A to Z only, so the result does not depend on Unicode tables.
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
