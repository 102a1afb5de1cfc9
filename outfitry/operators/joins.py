"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many bytes are broadcast to every task.
MAX_BROADCAST_BYTES = 16 << 20
ROW_BYTES = 64  # what a row takes beside its values


def fits_broadcast(df: DataFrame, value_bytes: Column, max_bytes: int | None = None) -> bool:
    """Whether all rows of `df` together are small enough to send to every task.

    `value_bytes` is the size of a row's long values. Runs one aggregation.
    """
    size = df.agg(F.sum(F.coalesce(value_bytes, F.lit(0)) + ROW_BYTES)).first()[0] or 0
    return size <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)
