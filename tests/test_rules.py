"""Each dress-code rule both fires and passes."""

from __future__ import annotations

from pyspark.sql import functions as F

from outfitry.operators import rules
from outfitry.operators.prepare import prepare_wardrobe
from outfitry.operators.products import FIVE_SLOTS

from .test_outfit_cases import item, raw


def flags(spark, rows):
    got = rules.item_rule_flags(prepare_wardrobe(raw(spark, rows))).collect()
    return {(r.clothing_id, r.context): {f for f in rules.FLAG_COLUMNS if r[f]} for r in got}


def test_item_rules(spark):
    rows = [item("U1", "1", "Footwear", "Stilettos"), item("U1", "2", "Footwear", "Heels"),
            item("U1", "3", "Footwear", "Rubber Shoes"), item("U1", "4", "Bottom", "Jeans"),
            {**item("U1", "5", "Bottom", "Work Pants"), "material": "Denim"},
            {**item("U1", "6", "Top", "Shirt"), "material": "Denim"},
            item("U1", "7", "Accessories", "Cap"), item("U1", "8", "Accessories", "Cape"),
            item("U1", "9", "Accessories", "Baseball Caps"), item("U1", "10", "Top", "Polo", occ="Casual"),
            item("U1", "11", "Top", "Polo", occ=None), item("U1", "12", "footwear ", "pumps", occ="formal ")]
    f = flags(spark, rows)
    assert f[("001", "office")] == {"r4"} and f[("001", "date")] == set()
    assert f[("002", "office")] == set()
    assert f[("003", "office")] == {"r5"}
    assert f[("004", "date")] == {"r6"} and f[("004", "office")] == {"r6"}
    assert f[("005", "office")] == {"r6"}
    assert f[("006", "office")] == set()
    assert f[("007", "office")] == {"r7"} and f[("008", "office")] == set() and f[("009", "office")] == {"r7"}
    assert f[("010", "date")] == {"r1"} and f[("010", "office")] == {"r2"}
    assert f[("011", "date")] == set()
    assert f[("012", "office")] == {"r4"}


def test_outfit_rules_dress_and_gender(spark):
    garments = raw(spark, [item("U1", "1", "Top", "Maxi Dress"), item("U1", "2", "Bottom", "Skirt"),
                           item("U1", "3", "Top", "Shirt", gender="Men")])
    picks = spark.createDataFrame(
        [(1, None, "U1", None, "Casual", "top", "1"), (1, None, "U1", None, "Casual", "bottom", "2"),
         (2, None, "U1", None, "Casual", "top", "3"), (2, None, "U1", None, "Casual", "bottom", "2"),
         (3, None, "U1", None, "Casual", "top", "1"), (3, None, "U1", None, "Casual", "bottom", "99")],
        "outfit_id bigint, request_id bigint, user_id string, context string, occasion string, slot string, clothing_id string")
    got = sorted(tuple(r) for r in rules.outfit_violations(picks, garments).collect())
    assert got == [(1, 3), (2, 8)]


def test_compliant_outfits_use_no_flagged_item(spark, small_dir):
    from outfitry.plans.wardrobe import prepared_items
    items = prepared_items(spark, small_dir)
    flagged = rules.item_rule_flags(items).where("context = 'office' AND (r1 OR r2 OR r4 OR r5 OR r6 OR r7)")
    kept = rules.compliant_items(items, "office").select("user_id", "item_desc").distinct()
    bad_only = flagged.select("user_id", "item_desc").distinct().join(kept, ["user_id", "item_desc"], "left_anti")
    out = rules.compliant_outfits(items, "Women", "Formal", "office")
    for s in FIVE_SLOTS:
        hit = out.join(bad_only.withColumnRenamed("item_desc", s), ["user_id", s], "left_semi")
        assert hit.count() == 0, s
    assert out.where(F.lower("top").contains("dress") & (F.col("bottom") != "")).count() == 0
