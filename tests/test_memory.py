"""Few outfits are in memory at once, whatever the size of a wardrobe."""

from __future__ import annotations

import re

import pytest

from outfitry.operators import outfit_ranks, products
from outfitry.operators.prepare import prepare_wardrobe
from outfitry.plans import sqlfunctions

from .test_outfit_cases import item, raw
from .test_plans import plan_of


def longest_chain(df) -> int:
    """The most explodes in a row without a step that takes their rows one by one."""
    steps = re.findall(r"\b(Generate|Coalesce|Exchange)\b", plan_of(df))
    return max(len(chain) for chain in re.findall("G+", "".join(s[0] for s in steps)))


@pytest.fixture(scope="module")
def items(spark):
    return prepare_wardrobe(raw(spark, [item("U1", str(i), c, f"{c} {i}") for i, c in enumerate(products.SLOT_CATEGORIES.values())]))


def test_outfits_are_handed_on_in_small_parts(items):
    assert longest_chain(products.preset_outfits(items, "women_all_outfits")) <= 2
    assert longest_chain(products.raw_slot_product(items)) <= 2


def test_keyed_outfits_are_handed_on_in_small_parts(items):
    assert longest_chain(products.keyed_outfits(items)) <= 2


def test_shuffled_outfits_are_handed_on_in_small_parts(items):
    assert longest_chain(outfit_ranks.shuffled_outfits(items, "women_formal_outfits", 42)) <= 2


def test_sql_functions_hand_outfits_on_in_small_parts(spark, small_dir):
    sqlfunctions.publish_outfit_functions(spark, small_dir)
    with sqlfunctions.using(spark, "wardrobe"):
        assert longest_chain(spark.sql("SELECT * FROM women_all_outfits()")) <= 2
