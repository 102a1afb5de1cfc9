"""Answering styling requests as they arrive.

A streaming aggregation keeps, per request id, the earliest copy seen so far
(earliest ts, then smallest text) in Spark's state store, and emits in
update mode only the ids that received rows in a micro-batch. Each batch
answers those ids from the static prepared wardrobe and appends the answers
to its own `batch_id` folder. The state makes each batch's work proportional
to the batch, not to everything seen before; the view keeps, per request,
the answer built from its earliest copy, so resends change nothing, late
originals still win, and the final view equals the batch answering job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import requests as Q
from ..session import materialize
from ..sources.tables import STYLE_REQUESTS_SCHEMA
from .files import parquet_stream, read_sink, write_batch

SINK_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("user_id", T.StringType()),
     T.StructField("gender", T.StringType()), T.StructField("answered", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in Q.ANSWER_COLUMNS[4:]]
    + [T.StructField("_ts", T.TimestampType()), T.StructField("_request", T.StringType()),
       T.StructField("_channel", T.StringType())])


def _answer_batch(best: DataFrame, batch_id: int, items: DataFrame, cand: DataFrame, seed: int,
                  sink: str) -> None:
    first = best.select("request_id", "r.ts", "r.request", "r.user_id", "r.channel")
    answered = Q.answer(Q.route(first, keep=("channel",)), items, seed, cand, keep=("request", "channel"))
    out = answered.withColumnsRenamed({"ts": "_ts", "request": "_request", "channel": "_channel"})
    write_batch(out.select(*[f.name for f in SINK_SCHEMA.fields]), sink, batch_id)


def run_answer_stream(spark: SparkSession, source: str, items: DataFrame, seed: int, sink: str,
                      checkpoint: str, max_files: int | None = None) -> None:
    """Answer all requests available in `source`, then stop.

    Progress and the per-request state are kept in `checkpoint`; running
    again resumes after the last committed batch.
    """
    stream = parquet_stream(spark, source, STYLE_REQUESTS_SCHEMA, max_files)
    # The wardrobe is static: its candidate lists are built once per run.
    cand = materialize(Q.candidates(items))
    best = stream.groupBy("request_id").agg(F.min(F.struct("ts", "request", "user_id", "channel")).alias("r"))
    q = (best.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: _answer_batch(df, bid, items, cand, seed, sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def answers_view(spark: SparkSession, sink: str) -> DataFrame:
    """The answers in the sink, one per request: the one built from the
    request's earliest copy."""
    df = read_sink(spark, sink, SINK_SCHEMA)
    if df is None:
        return spark.createDataFrame([], T.StructType(SINK_SCHEMA.fields[:len(Q.ANSWER_COLUMNS)]))
    if df.select("batch_id").distinct().limit(2).count() < 2:  # a batch answers each request once
        return df.select(*Q.ANSWER_COLUMNS)
    w = Window.partitionBy("request_id").orderBy(*[F.col(c).asc_nulls_first() for c in
                                                   ("_ts", "_request", "user_id", "_channel")])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*Q.ANSWER_COLUMNS)
