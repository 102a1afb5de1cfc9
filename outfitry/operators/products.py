"""Outfit enumeration: the product of an owner's slots.

An outfit takes one item description per slot (top, bottom, footwear,
accessory and, for five-slot outfits, bag). An empty slot contributes a
single null, and an owner whose slots are all empty has no outfits.

Plan. One aggregation per owner collects the distinct descriptions of each
slot (partial aggregation removes repeats before the shuffle). The tops are
exploded first and the rows are hash-partitioned on (owner, top), so one
owner's product is spread over many tasks instead of one; the other slots
are then exploded inside those tasks. There is no join, and no final
distinct is needed: descriptions are distinct per slot, and a dress top gets
the single bottom '' (the dress rule), so every emitted row is unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import combination_id, is_dress

# Outfit slot names and the wardrobe category each one takes, exactly.
SLOT_CATEGORIES = {"top": "Top", "bottom": "Bottom", "footwear": "Footwear",
                   "accessory": "Accessories", "bag": "Bag"}
FOUR_SLOTS = ("top", "bottom", "footwear", "accessory")
FIVE_SLOTS = FOUR_SLOTS + ("bag",)


@dataclass(frozen=True)
class Preset:
    """One outfit function: which items it keeps and how it combines them."""
    name: str
    gender: str | None
    occasion: str | None
    slots: tuple[str, ...]
    dress_rule: bool


# The seven outfit presets: gender keeps that gender and 'Unisex', occasion
# is matched exactly, women's presets add a bag and the dress rule.
PRESETS = (
    Preset("all_outfits_by_owner", None, None, FOUR_SLOTS, False),
    Preset("men_formal_outfits", "Men", "Formal", FOUR_SLOTS, False),
    Preset("men_casual_outfits", "Men", "Casual", FOUR_SLOTS, False),
    Preset("men_all_outfits", "Men", None, FOUR_SLOTS, False),
    Preset("women_formal_outfits", "Women", "Formal", FIVE_SLOTS, True),
    Preset("women_casual_outfits", "Women", "Casual", FIVE_SLOTS, True),
    Preset("women_all_outfits", "Women", None, FIVE_SLOTS, True),
)
PRESET_BY_NAME = {p.name: p for p in PRESETS}


def keep_items(items: DataFrame, gender: str | None = None, occasion: str | None = None) -> DataFrame:
    """Items of the given gender (plus 'Unisex') and exact occasion."""
    if gender is not None:
        items = items.where(F.col("gender").isin(gender, "Unisex"))
    if occasion is not None:
        items = items.where(F.col("occassion") == occasion)
    return items


def preset_condition(p: Preset) -> Column:
    cond = F.lit(True)
    if p.gender is not None:
        cond = cond & F.col("gender").isin(p.gender, "Unisex")
    if p.occasion is not None:
        cond = cond & (F.col("occassion") == p.occasion)
    return cond


def slot_sets(items: DataFrame, slots: tuple[str, ...], by: list[str], distinct: bool = True) -> DataFrame:
    """One row per owner (or one row if `by` is empty) with an array of the
    item descriptions of each slot; distinct unless `distinct` is False."""
    cats = [SLOT_CATEGORIES[s] for s in slots]
    agg = F.collect_set if distinct else F.collect_list
    kept = items.where(F.col("category").isin(*cats))
    return kept.groupBy(*by).agg(*[
        agg(F.when(F.col("category") == SLOT_CATEGORIES[s], F.col("item_desc"))).alias(s) for s in slots
    ])


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hand_on(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same rows in the same partitions, taken one by one by what follows.

    Spark keeps everything that a chain of explodes makes of one row in memory until that row is done,
    millions of outfits for a large wardrobe. This step parts such a chain.
    """
    return rows.coalesce(partitions or shuffle_partitions(rows))


def explode_each(rows: DataFrame, slots: tuple[str, ...], explode: Callable[[str], Column], partitions: int | None = None) -> DataFrame:
    """One row per combination of the entries of `slots`; only the last two slots' combinations are in memory at once."""
    for i, s in enumerate(slots):
        if 0 < i < len(slots) - 1:
            rows = hand_on(rows, partitions)
        rows = rows.select(*(c for c in rows.columns if c != s), explode(s).alias(s))
    return rows


def expand_slots(sets: DataFrame, slots: tuple[str, ...], by: list[str], dress_rule: bool,
                 fan_out: bool = True, partitions: int | None = None) -> DataFrame:
    """Turn per-owner slot arrays into one row per combination.

    An empty array yields one null. With `dress_rule`, a top containing
    'dress' (any case) takes the single bottom ''. With `fan_out`, rows are
    hash-partitioned on (owner, top) before the other slots are exploded,
    into `partitions` partitions (default: the session's shuffle
    partitions). The number is always fixed: left to itself, adaptive
    execution would merge partitions by their small size before the product
    makes them large.
    """
    first, rest = slots[0], slots[1:]
    # A pooled aggregate returns one row even with no items; no slot filled means no outfit.
    any_filled = None
    for s in slots:
        c = F.size(s) > 0
        any_filled = c if any_filled is None else (any_filled | c)
    df = sets.where(any_filled).select(*by, F.explode_outer(first).alias(first), *rest)
    if dress_rule and "bottom" in rest:
        # The dress rule: a dress top takes the single bottom ''.
        df = df.withColumn("bottom", F.when(is_dress(first), F.array(F.lit(""))).otherwise(F.col("bottom")))
    if fan_out:
        keys = [F.col(c) for c in by] + [F.col(first)]
        df = df.repartition(partitions or shuffle_partitions(df), *keys)
    return explode_each(df, rest, F.explode_outer, partitions).select(*by, *slots)


def outfits(items: DataFrame, gender: str | None = None, occasion: str | None = None,
            slots: tuple[str, ...] = FOUR_SLOTS, dress_rule: bool = False,
            by: list[str] | None = ("user_id",), partitions: int | None = None) -> DataFrame:
    """Distinct outfits per owner (or pooled over all owners with by=None)
    from prepared items, filtered by gender and occasion."""
    by = list(by or [])
    sets = slot_sets(keep_items(items, gender, occasion), slots, by)
    return expand_slots(sets, slots, by, dress_rule, partitions=partitions)


def preset_outfits(items: DataFrame, preset: str, by: list[str] | None = ("user_id",),
                   partitions: int | None = None) -> DataFrame:
    """The outfits of one of the seven presets."""
    p = PRESET_BY_NAME[preset]
    return outfits(items, p.gender, p.occasion, p.slots, p.dress_rule, by, partitions)


def raw_slot_product(items: DataFrame, by: list[str] | None = ("user_id",)) -> DataFrame:
    """The bare four-slot outer product of descriptions, repeats kept
    (one entry per item row); distinct over it gives the all-outfits preset."""
    by = list(by or [])
    sets = slot_sets(items, FOUR_SLOTS, by, distinct=False)
    return expand_slots(sets, FOUR_SLOTS, by, dress_rule=False)


def keyed_outfits(items: DataFrame, by: list[str] | None = ("user_id",), sep: str = "") -> DataFrame:
    """Per owner, every combination of one item row per slot (top, bottom,
    footwear, accessories), keyed by the padded ids concatenated in slot
    order. Rows, not descriptions, combine: repeats stay, no distinct, no
    dress rule, and an owner missing a slot has no rows. `sep` separates
    the ids in the key (none by default)."""
    by = list(by or [])
    cats = [SLOT_CATEGORIES[s] for s in FOUR_SLOTS]
    kept = items.where(F.col("category").isin(*cats))
    sets = kept.groupBy(*by).agg(*[
        F.collect_list(F.when(F.col("category") == SLOT_CATEGORIES[s],
                              F.struct(F.col("item_desc").alias("d"), F.col("clothing_id").alias("i")))).alias(s)
        for s in FOUR_SLOTS])
    df = sets.select(*by, F.explode("top").alias("top"), *FOUR_SLOTS[1:])
    df = df.repartition(shuffle_partitions(df), *[F.col(c) for c in by], F.col("top"))
    df = explode_each(df, FOUR_SLOTS[1:], F.explode)
    return df.select(*by, F.col("top.d").alias("top"), F.col("bottom.d").alias("bottom"),
                     F.col("footwear.d").alias("footwear"), F.col("accessory.d").alias("accessories"),
                     combination_id(F.col("top.i"), F.col("bottom.i"), F.col("footwear.i"),
                                    F.col("accessory.i"), sep=sep).alias("combination_id"))
