"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns those that go on. The last one adds where each document
is stored. Rows need no `doc_id`. Of exact copies one stays, whatever their ids;
mixing takes different texts with the same id equally often.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.decontamination import with_leaks
from outfitry.llm.language import UNKNOWN, fold, learn_languages, with_language
from outfitry.llm.mixing import mix_sources
from outfitry.llm.near_duplicates import near_duplicate_groups
from outfitry.llm.sharding import assign_shards
from outfitry.llm.text import read_documents
from outfitry.session import materialized, release, shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any recognisable language: no text, or no letters.

    Without labelled documents to learn languages from, letters alone decide.
    """
    model = learn_languages(docs.where(fold("doc_id", 3) != 1).where(F.col("lang") != UNKNOWN))
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_language(docs, model, into="_language").where(F.col("_language.lang") != UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: one with the smallest id, if any has an id."""
    # Rows that are equal in all columns share a key, and one of them stays.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("row"))
    groups = near_duplicate_groups(docs.select(key.alias("_key"), "text"), id_col="_key")
    firsts = groups.where("_key = component_id").select("_key")
    # Both steps need rows with equal keys together. As a merge join, the second one moves no text again.
    rows = docs.withColumn("_key", key).dropDuplicates(["_key"])
    return rows.join(firsts.hint("merge"), "_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return with_leaks(docs, benchmark, into="_leaks").where(F.size("_leaks") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    # Rows without an id are told apart by their text.
    rows = docs.withColumn("_id", F.coalesce("doc_id", F.xxhash64("text")))
    copies = mix_sources(rows, id_col="_id").groupBy("_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return rows.join(copies.hint("merge"), "_id").withColumn("_copies", F.explode(F.expr("sequence(1, _copies)"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each document and its slot there."""
    return assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the `documents` of `data_dir`; each result is written to the shared folder.

    What a stage itself wrote on the way is deleted as soon as its result is complete.
    """
    docs = read_documents(spark, data_dir)
    folder = f"{shared_dir(spark)}/outfitry/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        earlier = materialized(spark)
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        release(spark, keep=earlier)
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
