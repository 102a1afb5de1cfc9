"""Emitting conversation messages as step updates arrive.

Spark's state store remembers which steps of a conversation were seen, so each
step's messages are written once, in the micro-batch in which the step first
arrives. A repeated step writes nothing, and a late one rewrites no earlier message: the
place of a message in its conversation follows from the sizes of the steps
before it, which the view adds up when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import STEP_UPDATES_SCHEMA
from .files import parquet_stream, read_sink, write_batch

SINK_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("step", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])


def run_reply_stream(spark: SparkSession, source: str, messages_sink: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Process all step updates available in `source`, then stop."""
    steps = parquet_stream(spark, source, STEP_UPDATES_SCHEMA, max_files).dropDuplicates(["conv_id", "step"])
    messages = steps.select("conv_id", "step", F.posexplode("messages").alias("pos", "m")).select("conv_id", "step", "pos", "m.*")
    q = (messages.writeStream.outputMode("append")
         .foreachBatch(lambda df, bid: write_batch(df, messages_sink, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def messages_view(spark: SparkSession, messages_sink: str) -> DataFrame:
    """The messages in the sink, each with its place `seq` in the conversation."""
    df = read_sink(spark, messages_sink, SINK_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], SINK_SCHEMA)
    sizes = df.groupBy("conv_id", "step").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("conv_id", "step", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return df.join(offsets, ["conv_id", "step"]).select(
        "conv_id", (F.col("offset") + F.col("pos")).alias("seq"), "step", "pos", "role", "content")
