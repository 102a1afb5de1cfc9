"""Mixing sources of documents to target weights.

Each source gets a target number of words. The documents of a source are all
taken a whole number of times, and some once more so that the total meets the
target. Which ones is decided by the cube method: every document starts with
the same fractional probability of the extra copy; probabilities then move
along directions that keep both the expected number of documents and the
expected number of words, until each is 0 or 1. At most two documents stay
undecided where no such direction is left; they land on the nearest total.

Large documents would end undecided and miss the total by their size. They are
decided first, and the smaller ones make up for what they miss.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outfitry.llm.text import WORD, read_documents
from outfitry.session import materialize

MAX_REPEATS = 3  # a source is taken at most so many times
BLOCK = 4_096  # documents whose probabilities move together
LARGE = 1_000  # a document with a larger part of its source than 1 / LARGE is decided first
UNDECIDED = 2  # at most, of each block: one for each total that is kept
SEED = 7
EPS = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, n, target) for each source of `sizes` (source, size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn.
    They share the words of all sources by weight, but none gets more than
    `MAX_REPEATS` times its own; the others share what it cannot take.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
               .withColumn("most", MAX_REPEATS * F.col("source_size")))
    # Sources reach their limit in order of most / weight. The share of one
    # weight rises while sources are full and falls after, so its maximum holds.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    share = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (weighed.withColumn("share", share).withColumn("share", F.max("share").over(everywhere))
            .select("source", "source_size", "n",
                    F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def move_probabilities(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Probabilities after the flight: all 0 or 1 but for two at most.

    Sums of `p` and of `p * size` stay as they were. Three undecided documents
    leave one direction that keeps both sums; a step along it decides one.
    """
    p = p.astype(float).tolist()
    size, draws = size.tolist(), rng.random(len(p)).tolist()
    open_, waiting = [], iter(range(len(p)))
    for step in range(len(p)):
        while len(open_) < 3:
            i = next(waiting, None)
            if i is None:
                return np.array(p)
            if EPS < p[i] < 1 - EPS:
                open_.append(i)
        a, b, c = open_
        u = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(u):
            u = (1, -1, 0)
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(open_, u) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(open_, u) if d)
        move = up if draws[step] * (up + down) < down else -down
        for i, d in zip(open_, u):
            p[i] = min(1.0, max(0.0, p[i] + move * d))
        open_ = [i for i in open_ if EPS < p[i] < 1 - EPS]
    return np.array(p)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decides the last documents so that the number of words stays nearest to what was expected."""
    p = p.copy()
    left = np.flatnonzero((p > EPS) & (p < 1 - EPS))
    if len(left):
        goal = float(p[left] @ size[left])
        p[left] = min(product((0.0, 1.0), repeat=len(left)), key=lambda x: (abs(x @ size[left] - goal), x))
    return np.round(p)


def decide_large(size: np.ndarray, words: float, others: float, rng: np.random.Generator) -> np.ndarray:
    """Copies of large documents, which share `words` with smaller ones that hold `others` words.

    Goes from the largest down, by powers of two; each group aims at what the
    groups before it have left.
    """
    copies = np.zeros(len(size), dtype=int)
    power = np.frexp(size)[1]
    rest = float(size.sum() + others)
    for k in sorted(set(power.tolist()), reverse=True):
        own = np.flatnonzero(power == k)
        times = min(float(MAX_REPEATS), max(0.0, words / rest))
        whole = math.floor(times + EPS)
        p = np.full(len(own), max(0.0, times - whole))
        copies[own] = whole + land(move_probabilities(p, size[own], rng), size[own])
        words -= float(copies[own] @ size[own])
        rest -= float(size[own].sum())
    return copies


def _decide_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "size"], kind="stable", ignore_index=True)
    size, first = rows["size"].to_numpy(dtype=float), rows.iloc[0]
    rng = np.random.default_rng([SEED, int(first["source_key"]) & 0xFFFFFFFF])
    rows["whole"] = decide_large(size, first["target"], first["source_size"] - size.sum(), rng)
    return rows


def _decide_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "size"], kind="stable", ignore_index=True)
    last = int(rows["blocks"].iloc[0]) == 1
    seed = [SEED, int(rows["source_key"].iloc[0]) & 0xFFFFFFFF, int(rows["block"].iloc[0]), int(last)]
    size = rows["size"].to_numpy(dtype=float)
    p = move_probabilities(rows["p"].to_numpy(), size, np.random.default_rng(seed))
    rows["p"] = land(p, size) if last else p
    return rows


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """How often each document is taken: id, size, source, source_size, target, copies.

    One row per row of `docs`; size is its number of words. A null source is a
    source of its own, null and empty texts have no words, and an empty table
    gives no rows. Other columns are ignored. The same rows give the same
    choice on any cluster.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")))
    targets = materialize(source_targets(sizes))
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("source_key", F.xxhash64("source")).withColumn("whole", F.lit(0)).withColumn("p", F.lit(0.0)))
    is_large = F.col("size") * LARGE > F.col("source_size")
    large = rows.where(is_large)
    large = materialize(large.groupBy("source_key").applyInPandas(_decide_source, large.schema))

    done = large.groupBy("source_key").agg(F.sum("size").alias("size_done"),
                                           F.sum(F.col("size") * F.col("whole")).alias("taken_done"))
    left, words = (F.col(c) - F.coalesce(d, F.lit(0)) for c, d in (("source_size", "size_done"), ("target", "taken_done")))
    times = F.when(left > 0, F.least(F.greatest(words / left, F.lit(0.0)), F.lit(float(MAX_REPEATS)))).otherwise(0.0)
    rows = (rows.where(~is_large).join(done, "source_key", "left").withColumn("times", times)
            .withColumn("whole", F.floor(F.col("times") + EPS).cast("int"))
            .withColumn("p", F.greatest(F.col("times") - F.col("whole"), F.lit(0.0)))
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.lit(0).cast("long"))
            .select(*large.columns, "blocks", "block"))
    blocks = math.ceil((targets.agg(F.max("n")).first()[0] or 0) / BLOCK)
    decided = []
    # What a block leaves undecided moves on to a block of the next level.
    for level in range(64):
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(level)), F.col("blocks")))
        rows = materialize(dealt.groupBy("source_key", "block").applyInPandas(_decide_block, dealt.schema))
        if blocks <= 1:
            decided.append(rows)
            break
        undecided = (F.col("p") > EPS) & (F.col("p") < 1 - EPS)
        decided.append(rows.where(~undecided))
        rows = rows.where(undecided).withColumn("blocks", F.ceil(F.col("blocks") * UNDECIDED / BLOCK))
        blocks = math.ceil(blocks * UNDECIDED / BLOCK)
    mixed = large
    for more in decided:
        mixed = mixed.union(more.select(large.columns))
    return mixed.select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target",
                        (F.col("whole") + F.round("p").cast("int")).alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
