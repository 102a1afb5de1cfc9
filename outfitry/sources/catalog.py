"""Publishing tables in a namespace of the session catalog.

Table data lives under the shared folder, so a published table survives the
loss of any executor and is visible to every job of the cluster. Each version
is a stored table of its own. The published name is a view of the newest version that
is complete, so all sessions move to it at once. A write that fails leaves the
previous version in place, and a job may read the table that it replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import delete_on_release, shared_dir


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet."""
    loc = location or f"{shared_dir(spark)}/warehouse/{namespace}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{loc}'")


def publish_table(df: DataFrame, namespace: str, name: str, partition_by: list[str] | None = None,
                  group_by: str | None = None, groups: int | None = None) -> DataFrame:
    """Write `df` as table `namespace.name`, replacing any previous version,
    and return the published table.

    With `group_by`, rows with equal values of that column are stored together in
    one of `groups` buckets (default: the session's shuffle partitions), so
    aggregations and joins on it read them without a shuffle.

    The version that is replaced stays on disk for those who still read it.
    `outfitry.session.release` deletes it if this application wrote it.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    version = f"{name}_{uuid.uuid4().hex}"
    path = f"{shared_dir(spark)}/warehouse/{namespace}.db/{name}/{version}"
    if group_by:
        groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(groups, group_by)
    writer = df.write.format("parquet").option("path", path)
    if group_by:
        writer = writer.bucketBy(groups, group_by).sortBy(group_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    written, table = f"`{namespace}`.`{version}`", f"`{namespace}`.`{name}`"
    writer.saveAsTable(written)
    return _show(spark, table, f"SELECT * FROM {written}", [(written, path)])


def publish_parts(parts: dict[str, DataFrame], namespace: str, name: str, label: str, columns: list[str]) -> dict[str, DataFrame]:
    """Publish several tables as one, `namespace.name`, and return the stored parts.

    Each part is stored with its own columns only, which makes long narrow parts much faster to write and read.
    The published table has `columns`: `label` holds the part's name, and what a part lacks is null.
    """
    spark = next(iter(parts.values())).sparkSession
    ensure_namespace(spark, namespace)
    version = f"{name}_{uuid.uuid4().hex}"
    types = {c: kind for df in parts.values() for c, kind in df.dtypes}
    stored, selects = [], []
    for part, df in parts.items():
        written = f"`{namespace}`.`{version}_{part}`"
        path = f"{shared_dir(spark)}/warehouse/{namespace}.db/{name}/{version}_{part}"
        df.write.format("parquet").option("path", path).saveAsTable(written)
        stored.append((written, path))
        values = (f"'{part}'" if c == label else f"`{c}`" if c in df.columns else f"CAST(NULL AS {types[c]})" for c in columns)
        selects.append(f"SELECT {', '.join(f'{v} AS `{c}`' for v, c in zip(values, columns))} FROM {written}")
    _show(spark, f"`{namespace}`.`{name}`", " UNION ALL ".join(selects), stored)
    return {part: spark.table(written) for part, (written, _) in zip(parts, stored)}


def _show(spark: SparkSession, table: str, query: str, stored: list[tuple[str, str]]) -> DataFrame:
    """Move the published name to a new version, which `query` reads from the tables `stored`."""
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {query}")
    own = (spark.sparkContext.applicationId, table)
    for old, old_path in _current.get(own, []):
        spark.sql(f"DROP TABLE IF EXISTS {old}")  # its files stay until they are released
        delete_on_release(spark, old_path)
    _current[own] = stored
    return spark.table(table)


# The stored tables of the newest version of each table that this process published, and their folders.
_current: dict[tuple[str, str], list[tuple[str, str]]] = {}


def read_published(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table published with `publish_table`, as it is stored now."""
    return spark.table(f"`{namespace}`.`{name}`")

