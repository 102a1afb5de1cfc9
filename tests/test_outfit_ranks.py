"""Outfits built by number: all of them, each once, in an order that looks random."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from outfitry.operators import outfit_ranks, products
from outfitry.operators.prepare import prepare_wardrobe
from outfitry.plans import outfits

from .helpers import rows_of
from .test_outfit_cases import raw
from .test_plans import plan_of


@pytest.mark.parametrize("sides", [[1], [2], [7], [1, 1, 1], [3, 4], [2, 2, 2, 2], [5, 1, 3, 2]])
def test_permutation_moves_every_place_to_another(spark, sides):
    places = spark.createDataFrame([(list(p), sides) for p in product(*map(range, sides))], "p array<bigint>, s array<bigint>")
    for seed in range(4):
        moved = places.select(outfit_ranks.permuted(F.col("p"), F.col("s"), F.lit(seed)).alias("q")).collect()
        assert sorted(tuple(r.q) for r in moved) == sorted(product(*map(range, sides)))


def test_first_place_is_uniform(spark):
    for sides in ([12], [3, 2, 2]):
        first = F.array(*[F.lit(0).cast("bigint") for _ in sides])
        drawn = spark.range(6_000).select(outfit_ranks.permuted(first, F.lit(sides).cast("array<bigint>"), F.col("id")).alias("q"))
        counts = Counter(tuple(r.q) for r in drawn.collect())
        assert len(counts) == 12 and 400 < min(counts.values()) and max(counts.values()) < 600


def closet(spark, owners=1):
    """Made-up owners with two tops and a dress, three bottoms, no footwear, one accessory and two bags."""
    kinds = {"Top": ["Shirt", "Blouse", "Dress"], "Bottom": ["Skirt", "Pants", "Jeans"], "Accessories": ["Belt"], "Bag": ["Tote", "Clutch"]}
    return prepare_wardrobe(raw(spark, [
        {"user_id": f"U{u}", "category": c, "subcategory": k, "gender": "Women", "occassion": "Formal"}
        for u in range(owners) for c, kind in kinds.items() for k in kind]))


@pytest.mark.parametrize("preset", [p.name for p in products.PRESETS])
def test_whole_samples_equal_the_preset(spark, small_dir, preset):
    items = closet(spark, 2)
    want = rows_of(products.preset_outfits(items, preset))
    assert rows_of(outfit_ranks.sampled_outfits(items, preset, 10_000, 5)) == want
    shuffled = outfit_ranks.shuffled_outfits(items, preset, 5)
    assert rows_of(shuffled.drop("pos")) == want
    places = Counter(r.pos for r in shuffled.collect())
    assert places == {i: 2 for i in range(sum(want.values()) // 2)}


def test_samples_are_uniform(spark):
    drawn = Counter(tuple(r)[1:] for r in outfit_ranks.sampled_outfits(closet(spark, 2_100), "women_formal_outfits", 3, 1).collect())
    assert len(drawn) == 14 and sum(drawn.values()) == 6_300 and 370 < min(drawn.values()) and max(drawn.values()) < 530


def test_sampling_a_closet_too_large_to_count(spark):
    # 10,000 items in each slot make 10^20 outfits, more than a long holds.
    many = spark.range(50_000).select(
        F.lit("U1").alias("user_id"), F.lit("Women").alias("gender"), F.lit("Formal").alias("occassion"),
        F.element_at(F.lit(list(products.SLOT_CATEGORIES.values())), (F.col("id") % 5 + 1).cast("int")).alias("category"),
        F.col("id").cast("string").alias("item_desc"))
    rows = outfit_ranks.sampled_outfits(many, "women_formal_outfits", 10, 1).collect()
    assert len(set(rows)) == 10 and all(None not in r for r in rows)


def test_no_product_in_the_plans(spark, small_dir):
    sample = plan_of(outfits.sample_outfits(spark, small_dir))
    assert sample.count("Generate") == 1 and "Window" not in sample and "Join" not in sample
    shuffled = plan_of(outfits.shuffled_outfits(spark, small_dir))
    assert "Window" not in shuffled and "Join" not in shuffled and "Sort " not in shuffled
