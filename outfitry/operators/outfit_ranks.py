"""Outfits by number: any outfit of an owner can be built without listing the others.

An owner's outfits form a grid. Its sides are the heads (a top with its bottom; a
dress without one) and the items of each further slot, so the numbers along the sides
name an outfit. A seeded permutation of the grid puts the outfits into a random
order: sampling builds the outfits at the first places of that order, and
shuffling works out each outfit's place. Neither sorts, counts nor joins outfits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import seeded_key
from ..functions.text import is_dress
from .products import PRESET_BY_NAME, hand_on, keep_items, shuffle_partitions, slot_sets

ROUNDS = 32


def permuted(place: Column, sides: Column, *key: Column) -> Column:
    """Where a permutation of a grid puts `place`; every key gives another permutation.

    `place` has a number from 0 for each side, below the side's length in `sides`. In
    each round a place may swap with its mirror image about a random point; both
    of them toss the same coin, so no two places ever meet.
    """
    def swap(at: Column, round_: Column) -> Column:
        mirrored = F.transform(at, lambda x, side: F.pmod(
            F.pmod(F.xxhash64(*key, round_, side), F.get(sides, side)) - x, F.get(sides, side)))
        coin = F.xxhash64(*key, round_, F.greatest(at, mirrored)) < 0
        return F.when(coin, mirrored).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap)


def outfit_grids(items: DataFrame, preset: str, by: list[str]) -> DataFrame:
    """One row per owner with outfits: the tops (dresses last), `n_plain` tops that
    take a bottom, the items of the other slots in order, and `n_heads`.

    An empty slot holds one null.
    """
    p = PRESET_BY_NAME[preset]
    sets = slot_sets(keep_items(items, p.gender, p.occasion), p.slots, by)
    filled = reduce(Column.__or__, (F.size(s) > 0 for s in p.slots))
    nothing = F.array(F.lit(None).cast("string"))
    slots = {s: F.when(F.size(s) > 0, F.array_sort(s)).otherwise(nothing) for s in p.slots}
    grids = sets.where(filled).select(*by, *(c.alias(s) for s, c in slots.items()))
    takes_bottom = (lambda top: ~is_dress(top)) if p.dress_rule else (lambda top: F.lit(True))
    plain, dresses = F.filter("top", takes_bottom), F.filter("top", lambda top: ~takes_bottom(top))
    return (grids.withColumn("n_plain", F.size(plain).cast("bigint")).withColumn("top", F.concat(plain, dresses))
            .withColumn("n_heads", F.col("n_plain") * (F.size("bottom") - 1) + F.size("top")))


def shuffled_outfits(items: DataFrame, preset: str, seed: int, by: list[str] = ["user_id"]) -> DataFrame:
    """All outfits of a preset, each with `pos`, its place in a seeded random order of the owner's outfits."""
    slots = PRESET_BY_NAME[preset].slots
    grids = outfit_grids(items, preset, by)
    n = reduce(Column.__mul__, (F.size(s) for s in slots[2:]), F.col("n_heads"))
    rows = grids.select("*", n.alias("n"), F.posexplode("top").alias("_top", "_name")).drop("top").withColumnRenamed("_name", "top")
    is_plain = F.col("_top") < F.col("n_plain")
    first = F.when(is_plain, F.col("_top") * F.size("bottom")).otherwise(F.col("n_plain") * (F.size("bottom") - 1) + F.col("_top"))
    rows = (rows.withColumn("rank", first.cast("bigint")).withColumn("bottom", F.when(is_plain, F.col("bottom")).otherwise(F.array(F.lit(""))))
            .repartition(shuffle_partitions(items), *by, "top"))
    for s in slots[1:]:
        # Within a head the ranks of the slots before this one move apart by its number of items.
        side = F.lit(1) if s == "bottom" else F.size(s)
        if s in slots[2:-1]:
            rows = hand_on(rows)
        others = [c for c in rows.columns if c not in (s, "rank")]
        rows = (rows.select(*others, (F.col("rank") * side).alias("rank"), F.posexplode(s).alias("_i", s))
                .withColumn("rank", F.col("rank") + F.col("_i")).drop("_i"))
    place = permuted(F.array("rank"), F.array("n"), seeded_key(seed, *by))
    return rows.select(*by, *slots, F.get(place, F.lit(0)).alias("pos"))


def sampled_outfits(items: DataFrame, preset: str, n: int, seed: int, by: list[str] = ["user_id"]) -> DataFrame:
    """Up to `n` different outfits of a preset per owner, a seeded uniform choice."""
    slots = PRESET_BY_NAME[preset].slots
    sides = F.array("n_heads", *(F.size(s).cast("bigint") for s in slots[2:]))
    # As a double, the number of outfits cannot overflow, and it is exact where it is below n.
    total = F.aggregate(sides, F.lit(1.0), lambda product, side: product * side)
    grids = (outfit_grids(items, preset, by).withColumn("sides", sides)
             .select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(float(n)), total).cast("int") - 1)).alias("left")))
    for side in range(len(slots) - 2, 0, -1):
        length = F.get("sides", F.lit(side))
        grids = grids.withColumn(f"_{side}", F.pmod("left", length)).withColumn("left", F.floor(F.col("left") / length))
    place = F.array(F.col("left").cast("bigint"), *(F.col(f"_{side}").cast("bigint") for side in range(1, len(slots) - 1)))
    drawn = grids.withColumn("place", permuted(place, F.col("sides"), seeded_key(seed, *by)))
    head, n_bottoms = F.get("place", F.lit(0)), F.size("bottom")
    is_plain = head < F.col("n_plain") * n_bottoms
    at = lambda slot, i: F.get(slot, i.cast("int"))
    top = F.when(is_plain, at("top", F.floor(head / n_bottoms))).otherwise(at("top", head - F.col("n_plain") * (n_bottoms - 1)))
    bottom = F.when(is_plain, at("bottom", F.pmod(head, n_bottoms))).otherwise(F.lit(""))
    rest = (at(s, F.get("place", F.lit(i))).alias(s) for i, s in enumerate(slots[2:], 1))
    return drawn.select(*by, top.alias("top"), bottom.alias("bottom"), *rest)
