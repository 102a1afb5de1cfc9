"""Hand-written cases for cleaning and outfit enumeration."""

from __future__ import annotations

from pyspark.sql import Row

from outfitry.operators import counts, products
from outfitry.operators.prepare import prepare_wardrobe
from outfitry.sources.tables import WARDROBE_COLUMNS, WARDROBE_SCHEMA


def raw(spark, rows):
    """Raw wardrobe rows from dicts; missing columns are null."""
    full = [tuple(r.get(c) for c in WARDROBE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, WARDROBE_SCHEMA)


def item(user, cid, category, sub, gender="Women", occ="Formal", brand="Acme", color="Black", pattern="Plain"):
    return {"user_id": user, "clothing_id": cid, "category": category, "subcategory": sub, "gender": gender,
            "occassion": occ, "brand_name": brand, "subcolor": color, "pattern": pattern}


def test_ids_are_padded_never_cut(spark):
    df = prepare_wardrobe(raw(spark, [{"user_id": "U1", "clothing_id": c} for c in (None, "7", "1234", "")]))
    assert sorted(r.clothing_id for r in df.collect()) == ["000", "000", "007", "1234"]


def test_description_keeps_stray_spaces(spark):
    df = prepare_wardrobe(raw(spark, [{"user_id": "U1", "pattern": None, "subcolor": "Teal", "brand_name": "Acme",
                                       "subcategory": "Scarf"},
                                      {"user_id": "U1", "pattern": "Plain ", "subcolor": "Teal", "brand_name": "Acme",
                                       "subcategory": "Scarf"}]))
    assert sorted(r.item_desc for r in df.collect()) == [" Teal Acme Scarf", "Plain  Teal Acme Scarf"]


def test_null_tokens_become_empty_but_padding_survives(spark):
    rows = [{"user_id": "U1", "material": v} for v in ("NA", "n/a", " ", "na ", "NULL", "Denim", "#N/A")]
    got = sorted(r.material for r in prepare_wardrobe(raw(spark, rows)).collect())
    assert got == ["", "", "", "", " ", "Denim", "na "]
    assert all(v is not None for r in prepare_wardrobe(raw(spark, rows)).collect() for v in r)


def test_trimmed_and_blank_unspecified_variants(spark):
    rows = [{"user_id": "U1", "category": "Top ", "weather": "Unspecified", "material": " ", "gender": "unspecified"}]
    t = prepare_wardrobe(raw(spark, rows), trim=True).collect()[0]
    assert (t.category, t.material, t.weather) == ("Top", "", "Unspecified")
    b = prepare_wardrobe(raw(spark, rows), blank_unspecified=True).collect()[0]
    assert (b.category, b.weather, b.gender) == ("Top ", "", "unspecified")


def outfit_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_empty_slot_gives_null_not_nothing(spark):
    items = prepare_wardrobe(raw(spark, [item("U1", "1", "Top", "Polo"), item("U1", "2", "Top", "Shirt"),
                                         item("U1", "3", "Bottom", "Slacks"), item("U1", "4", "Bottom", "Skirt"),
                                         item("U1", "5", "Footwear", "Loafers")]))
    rows = outfit_rows(products.outfits(items))
    assert len(rows) == 4 and all(r[4] is None for r in rows)
    assert products.keyed_outfits(items).count() == 0


def test_no_items_or_only_bags_give_no_rows(spark):
    only_bags = prepare_wardrobe(raw(spark, [item("U1", "1", "Bag", "Tote")]))
    assert products.outfits(only_bags).count() == 0
    assert products.outfits(only_bags, slots=products.FIVE_SLOTS).count() == 1


def test_dress_rule(spark):
    base = [item("U1", "1", "Top", "Dress"), item("U1", "2", "Top", "Blouse")]
    bottoms = [item("U1", str(10 + i), "Bottom", s) for i, s in enumerate(("Slacks", "Skirt", "Jeans"))]
    items = prepare_wardrobe(raw(spark, base + bottoms))
    assert products.outfits(items, dress_rule=True).count() == 4
    assert products.outfits(items, dress_rule=False).count() == 6
    no_bottoms = outfit_rows(products.outfits(prepare_wardrobe(raw(spark, base)), dress_rule=True))
    assert {(r[1], r[2]) for r in no_bottoms} == {("Plain Black Acme Dress", ""), ("Plain Black Acme Blouse", None)}


def test_dress_shirt_counts_as_dress_and_null_top_keeps_bottom(spark):
    items = prepare_wardrobe(raw(spark, [item("U1", "1", "Top", "Dress Shirt"), item("U1", "2", "Bottom", "Slacks")]))
    assert outfit_rows(products.outfits(items, dress_rule=True))[0][2] == ""
    only_bottom = prepare_wardrobe(raw(spark, [item("U1", "2", "Bottom", "Slacks")]))
    assert outfit_rows(products.outfits(only_bottom, dress_rule=True)) == [("U1", None, "Plain Black Acme Slacks", None, None)]


def test_identity_is_the_description(spark):
    items = prepare_wardrobe(raw(spark, [item("U1", "1", "Top", "Polo", gender="Men"),
                                         item("U1", "2", "Top", "Polo", gender="Women"),
                                         item("U1", "3", "Bottom", "Slacks"), item("U1", "4", "Footwear", "Loafers"),
                                         item("U1", "5", "Accessories", "Watch")]))
    assert products.outfits(items).count() == 1
    keyed = products.keyed_outfits(items).collect()
    assert sorted(r.combination_id for r in keyed) == ["001003004005", "002003004005"]


def test_padded_category_is_left_out_unless_trimmed(spark):
    rows = [item("U1", "1", "Top ", "Polo"), item("U1", "2", "Bottom", "Slacks")]
    assert outfit_rows(products.outfits(prepare_wardrobe(raw(spark, rows))))[0][1] is None
    assert outfit_rows(products.outfits(prepare_wardrobe(raw(spark, rows), trim=True)))[0][1] == "Plain Black Acme Polo"


def test_pooled_versus_per_owner(spark):
    items = prepare_wardrobe(raw(spark, [item("U1", "1", "Top", "Polo"), item("U2", "2", "Bottom", "Slacks")]))
    assert products.outfits(items, by=None).count() == 1
    assert products.outfits(items).count() == 2


def test_raw_product_keeps_repeats(spark):
    rows = [item("U1", "1", "Top", "Polo"), item("U1", "1", "Top", "Polo"), item("U1", "2", "Bottom", "Slacks")]
    items = prepare_wardrobe(raw(spark, rows))
    assert products.raw_slot_product(items).count() == 2
    assert products.outfits(items).count() == 1


def test_counts_equal_enumeration_on_hand_rows(spark):
    rows = [item("U1", "1", "Top", "Dress"), item("U1", "2", "Top", "Blouse"), item("U1", "3", "Bottom", "Skirt"),
            item("U1", "4", "Footwear", "Pumps"), item("U1", "5", "Bag", "Tote", gender="Unisex"),
            item("U2", "6", "Bag", "Tote"), item("U3", "7", "Top ", "Polo")]
    items = prepare_wardrobe(raw(spark, rows))
    got = {(r.user_id, r.preset): int(r.n_outfits) for r in counts.outfit_counts(items, counts.preset_selections()).collect()}
    for p in products.PRESETS:
        enumerated = {r.user_id: r["count"] for r in products.preset_outfits(items, p.name).groupBy("user_id").count().collect()}
        for owner in ("U1", "U2", "U3"):
            assert got[(owner, p.name)] == enumerated.get(owner, 0), (owner, p.name)
