"""File stream sources and versioned sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in folder `path`; if `path` is one
    file, stream its folder restricted to that file name."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return r.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return r.option("pathGlobFilter", name).parquet(folder)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """All batches written to `sink` (with a `batch_id` column), or None if empty."""
    if not path_exists(spark, sink):
        return None
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    df = spark.read.schema(full).option("basePath", sink).parquet(sink)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df
