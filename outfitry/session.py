"""Where jobs keep files they write.

Jobs that publish tables, keep streaming progress or cut lineage write under
the shared folder that the cluster names in `spark.checkpoint.dir`. The
setting is read from the session; this package never picks a local folder
on its own.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return d.rstrip("/")


def job_dir(spark: SparkSession, kind: str, *identity: object) -> str:
    """A stable folder for one job's outputs, named by what the job reads.

    The same inputs map to the same folder, so a restarted job finds its own
    progress; different inputs never share one.
    """
    tag = hashlib.sha1("|".join(str(x) for x in identity).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/outfitry/{kind}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet under the shared folder and read it back.

    Used for intermediate results that a plan reads several times, so they
    are computed once and survive the loss of executors without replaying
    their lineage. Each call writes a new folder of its own, which `release` deletes.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/outfitry/materialized/{uuid.uuid4().hex}"
    delete_on_release(spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_materialized: dict[str, list[str]] = defaultdict(list)


def delete_on_release(spark: SparkSession, path: str) -> None:
    """Have `release` delete a folder. It must be one that this application made."""
    _materialized[spark.sparkContext.applicationId].append(path)


def materialized(spark: SparkSession) -> list[str]:
    """The folders that `release` would delete now."""
    return list(_materialized[spark.sparkContext.applicationId])


def release(spark: SparkSession, keep: list[str] | tuple[str, ...] = ()) -> int:
    """Delete what this application wrote and no longer needs; returns how many folders.

    That is what `materialize` wrote and published tables that were replaced.
    Call it once the results of the jobs that ran are written: DataFrames that
    still read these folders stop working. Folders of `keep` stay.
    """
    application = spark.sparkContext.applicationId
    paths = [p for p in _materialized[application] if p not in keep]
    _materialized[application] = [p for p in _materialized[application] if p in keep]
    jvm = spark.sparkContext._jvm
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return len(paths)
