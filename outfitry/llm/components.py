"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfitry.session import materialize

HEAVY = 1_000  # a key with more than 1 / HEAVY of all rows is joined apart


def join_heavy_apart(rows: DataFrame, keyed: DataFrame, key: str, total: int, count_col: str = "n") -> DataFrame:
    """`rows` joined with `keyed`, which has one row for each key and in `count_col` how many rows hold it.

    `total` is the number of all rows. At most `HEAVY` keys can hold more than 1 / HEAVY of
    them, so those keys are sent to every task, and no other task gets a large part of the rows.
    """
    heavy = F.col(count_col) * HEAVY > total
    few = F.broadcast(keyed.where(heavy).drop(count_col))
    rest = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(keyed.where(~heavy).drop(count_col), key))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, where component is its smallest reachable node.

    Takes the first two columns of `edges`; loops and null ends are ignored. Each round
    links every node's larger neighbours to the smallest node around it, then
    every node's smaller neighbours, until only stars remain. The number of
    rounds grows with the logarithm of the graph's size. Each round is
    written to the shared folder, so lost executors repeat one round at most.
    """
    x, y = edges.columns[:2]
    now = (edges.where(F.col(x) != F.col(y))
           .select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct())
    now = materialize(now)
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            now.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
        large = join_heavy_apart(both.where("v > u"), least, "u", 2 * state[0])
        large = materialize(large.select(F.col("v").alias("high"), F.col("m").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"), F.count("*").alias("n"))
        ends = F.explode(F.array("high", "low")).alias("high")
        now = materialize(join_heavy_apart(large, least, "high", state[0]).select(ends, F.col("m").alias("low"))
                          .where("high > low").distinct())
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
