"""Seeded, partition-independent random keys.

Randomness in this package never depends on partitioning or task order: a
row's key is a 64-bit hash of the seed and the row's own values, so the same
seed and data give the same choices on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """Signed 64-bit hash of the seed and the given columns (nulls included)."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_uniform(h: Column) -> Column:
    """Map a 64-bit hash to a double strictly inside (0, 1)."""
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def weighted_race_key(h: Column, weight: Column) -> Column:
    """Exponential race key -ln(u)/w: the smallest key over a group is a draw
    with probability proportional to the weight (here, copies of a row)."""
    return -F.log(unit_uniform(h)) / weight.cast("double")
