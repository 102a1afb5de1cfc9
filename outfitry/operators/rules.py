"""Dress-code checks: item flags, compliant outfits and outfit audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.text import norm
from .products import FIVE_SLOTS, FOUR_SLOTS, expand_slots, keep_items, slot_sets

CONTEXTS = ("date", "office")
FLAG_COLUMNS = ("r1", "r2", "r4", "r5", "r6", "r7")


def with_item_flags(items: DataFrame, context) -> DataFrame:
    """Add r1, r2, r4 to r7 for prepared rows in `context` (a column or a
    literal). Both settings imply a formal occasion, so Rule 6 always applies."""
    ctx = F.lit(context) if isinstance(context, str) else context
    slot = R.category_slot(F.col("category"))
    sub, mat, occ = F.col("subcategory"), F.col("material"), F.col("occassion")
    return items.select(
        "*",
        R.rule1_date_formal(ctx, occ).alias("r1"),
        R.rule2_office_formal(ctx, occ).alias("r2"),
        R.rule4_office_stilettos_pumps(ctx, slot, sub).alias("r4"),
        R.rule5_office_sneakers(ctx, slot, sub).alias("r5"),
        R.rule6_denim_pants(F.lit(True), slot, sub, mat).alias("r6"),
        R.rule7_office_hats(ctx, slot, sub).alias("r7"),
    )


def item_rule_flags(items: DataFrame) -> DataFrame:
    """One row per prepared row and setting ('date', 'office') with the
    item-level rules it breaks there."""
    ctx = items.select("*", F.explode(F.array(*[F.lit(c) for c in CONTEXTS])).alias("context"))
    flagged = with_item_flags(ctx, F.col("context"))
    return flagged.select("user_id", "clothing_id", "item_desc", "context", *FLAG_COLUMNS)


def keeps_item_rules(context: str):
    """True for a prepared row that breaks no item rule in `context`."""
    ctx = F.lit(context)
    slot = R.category_slot(F.col("category"))
    sub, mat, occ = F.col("subcategory"), F.col("material"), F.col("occassion")
    broken = (R.rule1_date_formal(ctx, occ) | R.rule2_office_formal(ctx, occ)
              | R.rule4_office_stilettos_pumps(ctx, slot, sub) | R.rule5_office_sneakers(ctx, slot, sub)
              | R.rule6_denim_pants(F.lit(True), slot, sub, mat) | R.rule7_office_hats(ctx, slot, sub))
    return ~broken


def compliant_items(items: DataFrame, context: str) -> DataFrame:
    """Prepared rows breaking no item rule in `context`."""
    return items.where(keeps_item_rules(context))


def compliant_outfits(items: DataFrame, gender: str, occasion: str, context: str,
                      by: list[str] | None = ("user_id",)) -> DataFrame:
    """Outfits that keep all eight rules: items breaking an item rule are
    removed before combining (an emptied slot gives null), one gender plus
    unisex (Rule 8), and the dress rule always on (Rule 3). Women get a bag."""
    by = list(by or [])
    slots = FIVE_SLOTS if gender == "Women" else FOUR_SLOTS
    kept = compliant_items(keep_items(items, gender, occasion), context)
    return expand_slots(slot_sets(kept, slots, by), slots, by, dress_rule=True)


def outfit_violations(picks: DataFrame, items: DataFrame, key: str = "outfit_id") -> DataFrame:
    """Rules broken by proposed outfits, one row per (key, rule_id).

    `picks` has `key`, user_id, context, occasion, slot and clothing_id, one
    row per slot pick; `items` has user_id, clothing_id, gender, occassion,
    subcategory and material. A pick matches every item row with the same
    owner and id, byte for byte; unmatched picks break nothing. Item rules
    use the pick's slot, context and occasion; Rule 3 and Rule 8 look at the
    whole outfit. Repeated picks add nothing.
    """
    it = items.select("user_id", "clothing_id", "gender", F.col("occassion").alias("item_occasion"),
                      "subcategory", "material")
    m = picks.select(key, "user_id", "context", "occasion", "slot", "clothing_id").join(
        it, ["user_id", "clothing_id"], "inner")
    slot, ctx, sub = norm(F.col("slot")), F.col("context"), F.col("subcategory")
    applies6 = (norm(ctx) == "office") | (norm(F.col("occasion")) == "formal")
    flags = m.select(
        key,
        R.rule1_date_formal(ctx, F.col("item_occasion")).alias("r1"),
        R.rule2_office_formal(ctx, F.col("item_occasion")).alias("r2"),
        F.coalesce((slot == "top") & norm(sub).contains("dress"), F.lit(False)).alias("dress_top"),
        F.coalesce(slot == "bottom", F.lit(False)).alias("has_bottom"),
        R.rule4_office_stilettos_pumps(ctx, slot, sub).alias("r4"),
        R.rule5_office_sneakers(ctx, slot, sub).alias("r5"),
        R.rule6_denim_pants(applies6, slot, sub, F.col("material")).alias("r6"),
        R.rule7_office_hats(ctx, slot, sub).alias("r7"),
        F.coalesce(norm(F.col("gender")) == "men", F.lit(False)).alias("men"),
        F.coalesce(norm(F.col("gender")) == "women", F.lit(False)).alias("women"),
    )
    cols = ["r1", "r2", "dress_top", "has_bottom", "r4", "r5", "r6", "r7", "men", "women"]
    per = flags.groupBy(key).agg(*[F.bool_or(c).alias(c) for c in cols])
    broken = {1: F.col("r1"), 2: F.col("r2"), 3: F.col("dress_top") & F.col("has_bottom"),
              4: F.col("r4"), 5: F.col("r5"), 6: F.col("r6"), 7: F.col("r7"),
              8: F.col("men") & F.col("women")}
    ids = F.array_compact(F.array(*[F.when(c, F.lit(i).cast("int")) for i, c in broken.items()]))
    return per.select(key, F.explode(ids).alias("rule_id"))
