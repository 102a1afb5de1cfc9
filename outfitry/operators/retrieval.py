"""Nearest dress-code rules for each request vector."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import fits_broadcast

BLOCK = 1_024  # policies that are scored together


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, v: acc + v)


def _norm(a: str) -> Column:
    return F.sqrt(_dot(F.col(a), F.col(a)))


def _best(scored: Column, k: int) -> Column:
    """The k first of (negative score, policy id): highest scores, ties by smaller id."""
    return F.slice(F.array_sort(scored), 1, k)


def retrieve(requests: DataFrame, policies: DataFrame, k: int = 5) -> DataFrame:
    """Top-k policies by cosine similarity per valid request vector.

    Repeated request ids are identical rows and are reduced to one. A vector
    is valid if non-null, as long as the policy vectors, and of non-zero
    norm. Ranks run 1..k by score descending, ties by smaller policy id.

    A request meets a whole block of policies at once and keeps its k best of
    them, so no row is made for a pair. Blocks are broadcast while all policies are
    small in bytes. Beyond that, requests are spread over as many parts as there are
    shuffle partitions, and each part meets a copy of the blocks.
    """
    req = requests.groupBy("request_id").agg(F.first("embedding", ignorenulls=True).alias("q"))
    req = req.where(F.col("q").isNotNull()).withColumn("q_norm", _norm("q")).where("q_norm > 0")
    pol = policies.select("policy_id", F.col("embedding").alias("p"), _norm("embedding").alias("norm"))
    n_blocks = max(1, math.ceil(pol.count() / BLOCK))
    blocks = (pol.groupBy(F.pmod(F.xxhash64("policy_id"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("policy_id", "p", "norm")).alias("policies")))
    if fits_broadcast(pol, 4 * F.size("p")):
        pairs = req.join(F.broadcast(blocks))
    else:
        n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = (req.withColumn("part", F.pmod(F.xxhash64("request_id"), F.lit(n)).cast("int"))
                 .join(blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))), "part"))
    comparable = F.filter("policies", lambda p: F.size(p["p"]) == F.size("q"))
    scored = F.transform(comparable, lambda p: F.struct(
        (-_dot(F.col("q"), p["p"]) / (F.col("q_norm") * p["norm"])).alias("negative"), p["policy_id"].alias("policy_id")))
    best = pairs.select("request_id", _best(scored, k).alias("best"))
    if n_blocks > 1:
        best = best.groupBy("request_id").agg(_best(F.flatten(F.collect_list("best")), k).alias("best"))
    # The outer form keeps Spark from scoring once more just to leave out requests without a policy.
    return best.select("request_id", F.posexplode_outer("best").alias("at", "b")).where("at is not null").select(
        "request_id", (F.col("at") + 1).alias("rank"), "b.policy_id", (F.lit(0.0) - F.col("b.negative")).alias("score"))
