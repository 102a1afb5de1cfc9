"""Gap-free positions without a single-task window.

A window partitioned only by owner sorts a whole owner in one task, and a
global row_number() sorts everything in one task. These operators split
the work: rows are ranked inside small buckets, bucket sizes are summed
into offsets on a small table, and offsets are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

BUCKET_BITS = 10


def hashed_positions(df: DataFrame, group: list[str], key: Column, tiebreak: list[str],
                     name: str = "pos") -> DataFrame:
    """Number the rows of each group 0..n-1 in ascending order of `key`, a
    uniformly spread 64-bit hash, ties broken by `tiebreak`.

    The top bits of the key form order-preserving buckets, so one group is
    ranked by up to 2^BUCKET_BITS tasks rather than one.
    """
    d = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), 64 - BUCKET_BITS))
    w = Window.partitionBy(*group, "_bucket").orderBy("_key", *tiebreak)
    ranked = d.withColumn("_rn", F.row_number().over(w) - 1)
    counts = ranked.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = ranked.join(offsets, [*group, "_bucket"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_rn")).cast("bigint").alias(name))


def row_index(df: DataFrame, order: list[Column], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Prepend a gap-free, 0-based index in the given total order.

    The rows are range-partitioned and sorted on `order`; each row's place
    within its partition comes from monotonically_increasing_id, and the
    partition offsets are summed on a table of one row per partition, small
    enough to broadcast whatever the data size. The numbered rows are
    checkpointed to the shared folder once.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Partition ids and row ids are assigned once and written, so the offsets
    # and the rows they are added to come from the same numbering.
    s = materialize(s)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = s.join(F.broadcast(offsets), "_pid")
    idx = (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint").alias(name)
    return joined.select(idx, *df.columns)
