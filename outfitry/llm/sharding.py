"""Dealing documents into shards of nearly equal size.

Documents with equal texts form a group that stays together. Groups are
scheduled largest first, each to the shard with the least load so far, which a
heap finds. The largest groups are scheduled one by one; all others are first
bundled by hash, so the schedule has a bounded length however many groups
there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents

BUNDLES = 65_536  # bundles of small groups, and at most so many single groups
SLOT_BUCKETS = 1_024  # parts of a shard in which rows are numbered separately


def least_loaded_first(sizes: list[int], n_shards: int) -> list[int]:
    """The shard of each size; the largest sizes go first, ties by position."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(loads)
        shards[i] = shard
        heapq.heappush(loads, (load + sizes[i], shard))
    return shards


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """`docs` with columns `shard` (0 to n_shards - 1) and `slot` (from 0, without gaps, in each shard).

    Rows with equal texts get the same shard; null texts count as one group.
    Shards differ in size by about one bundle (1/65,536 of all), unless a
    single group of copies is larger than an even share. Repeated rows are
    placed each. An empty table gives no rows. Input columns called `shard`
    and `slot` are replaced; others are kept. The schedule holds at most
    2 x 65,536 entries; nothing larger passes through the driver.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    group, size = F.xxhash64(F.col(text_col)), text_size(F.col(text_col))
    bundle = F.pmod(F.col("_group"), F.lit(BUNDLES)).cast("long")

    groups = rows.select(group.alias("_group"), size.alias("_size")).groupBy("_group").agg(F.sum("_size").alias("_size"))
    total = rows.select(size.alias("_size")).agg(F.sum("_size")).first()[0] or 0
    alone = F.col("_size") * BUNDLES > total
    units = (groups.groupBy(alone.alias("_alone"), F.when(alone, F.col("_group")).otherwise(bundle).alias("_unit"))
             .agg(F.sum("_size").alias("_size"))
             .orderBy("_alone", "_unit").collect())
    shards = least_loaded_first([u["_size"] for u in units], n_shards)
    schedule = spark.createDataFrame([(u["_alone"], u["_unit"], s) for u, s in zip(units, shards)],
                                     "_alone boolean, _unit long, _shard int")
    single = schedule.where("_alone").select(F.col("_unit").alias("_group"), F.col("_shard").alias("_own"))
    bundled = schedule.where("not _alone").select(F.col("_unit").alias("_bundle"), "_shard")

    placed = (rows.withColumn("_group", group).withColumn("_bundle", bundle)
              .join(F.broadcast(single), "_group", "left").join(F.broadcast(bundled), "_bundle", "left")
              .withColumn("shard", F.coalesce("_own", "_shard"))
              .withColumn("_part", F.pmod(F.xxhash64(id_col, "_group"), F.lit(SLOT_BUCKETS)).cast("int")))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(id_col, "_group"))
    return (placed.withColumn("_within", within)
            .join(F.broadcast(starts), ["shard", "_part"])
            .select(*(c for c in rows.columns), "shard", (F.col("_start") + F.col("_within") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    shards = assign_shards(read_documents(spark, data_dir).select("doc_id", "text"))
    return shards.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
