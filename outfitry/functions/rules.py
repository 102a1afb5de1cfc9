"""The eight dress-code rules as column predicates.

Comparisons ignore case and outer white space. Each predicate returns true
only when its condition holds; empty or null values never break a rule.
`context` is 'date', 'office' or null, `slot` the normalised category or
outfit slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import contains_any, has_word, norm



def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def not_formal(occ: Column) -> Column:
    o = norm(occ)
    return (o != "") & (o != "formal")


def rule1_date_formal(context: Column, occ: Column) -> Column:
    """Rule 1: a date takes formal items only."""
    return _false_if_null((norm(context) == "date") & not_formal(occ))


def rule2_office_formal(context: Column, occ: Column) -> Column:
    """Rule 2: the office takes formal items only."""
    return _false_if_null((norm(context) == "office") & not_formal(occ))


def rule4_office_stilettos_pumps(context: Column, slot: Column, sub: Column) -> Column:
    """Rule 4: no stilettos or pumps at the office."""
    return _false_if_null((norm(context) == "office") & (slot == "footwear")
                          & contains_any(norm(sub), ["stiletto", "pump"]))


def rule5_office_sneakers(context: Column, slot: Column, sub: Column) -> Column:
    """Rule 5: no sneakers (rubber shoes) at the office."""
    return _false_if_null((norm(context) == "office") & (slot == "footwear")
                          & contains_any(norm(sub), ["sneaker", "rubber shoe"]))


def is_denim_pants(sub: Column, material: Column) -> Column:
    s, m = norm(sub), norm(material)
    return contains_any(s, ["jeans"]) | (contains_any(s, ["pants"]) & (contains_any(s, ["denim"]) | contains_any(m, ["denim"])))


def rule6_denim_pants(applies: Column, slot: Column, sub: Column, material: Column) -> Column:
    """Rule 6: no denim pants (jeans included) at the office or a formal occasion.

    `applies` says whether the setting is office or formal."""
    return _false_if_null(applies & (slot == "bottom") & is_denim_pants(sub, material))


def is_hat_or_cap(sub: Column) -> Column:
    return has_word(norm(sub), ["hat", "hats", "cap", "caps"], letters=r"\p{L}")


def rule7_office_hats(context: Column, slot: Column, sub: Column) -> Column:
    """Rule 7: no hats or caps at the office (a cape is allowed)."""
    return _false_if_null((norm(context) == "office") & (slot == "accessory") & is_hat_or_cap(sub))


# Category names of the wardrobe, mapped to outfit slot names.
CATEGORY_SLOT = {"top": "top", "bottom": "bottom", "footwear": "footwear",
                 "accessories": "accessory", "bag": "bag"}


def category_slot(category: Column) -> Column:
    """Outfit slot of a category, compared ignoring case and outer space."""
    c = norm(category)
    expr = F.lit(None).cast("string")
    for k, v in CATEGORY_SLOT.items():
        expr = F.when(c == k, F.lit(v)).otherwise(expr)
    return expr
