"""Outfit counts without enumeration.

The number of distinct outfits follows from the distinct descriptions per
slot: an empty slot counts as one null, and with the dress rule the top
factor is (non-dress tops x bottoms) + dress tops. Counts are exact
DECIMAL(38,0), as pooled products exceed 64 bits.

Plan. A first aggregation on (owner, category, description) removes repeated
items and records, per selection, whether the description is in it; it is
keyed on the description, so a heavy owner spreads over many tasks. A second
aggregation sums those flags per owner with map-side partial sums. Every
owner with any item gets a row, 0 included, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_dress
from .products import PRESETS, SLOT_CATEGORIES, preset_condition

COUNT_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Selection:
    """Items kept (a boolean column over prepared rows), slots and dress rule."""
    name: str
    condition: Column
    slots: tuple[str, ...]
    dress_rule: bool


def preset_selections() -> list[Selection]:
    return [Selection(p.name, preset_condition(p), p.slots, p.dress_rule) for p in PRESETS]


def _n(c: str) -> Column:
    return F.col(c).cast(COUNT_TYPE)


def _at_least_one(c: str) -> Column:
    return F.greatest(_n(c), F.lit(1).cast(COUNT_TYPE))


def outfit_counts(items: DataFrame, selections: list[Selection], by: list[str] | None = ("user_id",),
                  label: str = "preset") -> DataFrame:
    """One row per owner (or one overall row with by=None) and selection with
    `n_outfits`, the row count its enumeration would return."""
    by = list(by or [])
    flags = [F.max(sel.condition.cast("int")).alias(f"in{i}") for i, sel in enumerate(selections)]
    per_desc = items.groupBy(*by, "category", "item_desc").agg(*flags)
    sums = []
    for i, sel in enumerate(selections):
        for s in sel.slots:
            cond = (F.col("category") == SLOT_CATEGORIES[s]) & (F.col(f"in{i}") == 1)
            sums.append(F.count(F.when(cond, 1)).alias(f"s{i}_{s}"))
        if sel.dress_rule:
            cond = (F.col("category") == "Top") & (F.col(f"in{i}") == 1) & is_dress("item_desc")
            sums.append(F.count(F.when(cond, 1)).alias(f"s{i}_dress"))
    per_owner = per_desc.groupBy(*by).agg(*sums)
    entries = []
    for i, sel in enumerate(selections):
        slots = list(sel.slots)
        rest = [s for s in slots if s not in ("top", "bottom")] if sel.dress_rule else slots
        prod = F.lit(1).cast(COUNT_TYPE)
        if sel.dress_rule:
            top, bottom, dress = f"s{i}_top", f"s{i}_bottom", f"s{i}_dress"
            top_factor = F.when(F.col(top) == 0, _at_least_one(bottom)).otherwise(
                (_n(top) - _n(dress)) * _at_least_one(bottom) + _n(dress))
            prod = top_factor
        for s in rest:
            prod = prod * _at_least_one(f"s{i}_{s}")
        empty = None
        for s in slots:
            e = F.col(f"s{i}_{s}") == 0
            empty = e if empty is None else (empty & e)
        n = F.when(empty, F.lit(0).cast(COUNT_TYPE)).otherwise(prod).cast(COUNT_TYPE)
        entries.append(F.struct(F.lit(sel.name).alias(label), n.alias("n_outfits")))
    return per_owner.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")
