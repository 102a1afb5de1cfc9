"""Properties on random small wardrobes."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outfitry.functions.text import combination_id, dress_blanks_bottom
from outfitry.operators import counts, products
from outfitry.operators.prepare import prepare_wardrobe

from .test_outfit_cases import raw

CATEGORIES = ["Top", "Bottom", "Footwear", "Accessories", "Bag", "Top ", "bottom"]
SUBS = ["Dress", "Polo", "Dress Shirt", "Jeans", "Pumps", "Cap", "Tote"]

garment = st.fixed_dictionaries({
    "user_id": st.sampled_from(["U1", "U2", "U3"]),
    "clothing_id": st.one_of(st.none(), st.integers(1, 2000).map(str)),
    "category": st.sampled_from(CATEGORIES),
    "subcategory": st.sampled_from(SUBS),
    "gender": st.sampled_from(["Men", "Women", "Unisex", None]),
    "occassion": st.sampled_from(["Formal", "Casual", "Formal ", None]),
    "brand_name": st.sampled_from(["A", "B"]),
    "subcolor": st.sampled_from(["Red", None]),
})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(garment, min_size=0, max_size=14))
def test_counts_match_enumeration_and_pooling(spark, rows):
    items = prepare_wardrobe(raw(spark, rows)).cache()
    got = {(r.user_id, r.preset): int(r.n_outfits)
           for r in counts.outfit_counts(items, counts.preset_selections()).collect()}
    pooled = {r.preset: int(r.n_outfits) for r in counts.outfit_counts(items, counts.preset_selections(), by=None).collect()}
    owners = {r["user_id"] for r in rows}
    for p in products.PRESETS:
        per_owner = {r.user_id: r["count"] for r in products.preset_outfits(items, p.name).groupBy("user_id").count().collect()}
        for o in owners:
            assert got[(o, p.name)] == per_owner.get(o, 0)
        assert pooled[p.name] == products.preset_outfits(items, p.name, by=None).count()
    items.unpersist()


def test_column_helpers(spark):
    df = spark.createDataFrame([("Maxi DRESS", "Skirt"), (None, "Skirt"), ("Polo", "Skirt")], "top string, bottom string")
    assert [r.b for r in df.select(dress_blanks_bottom("top", "bottom").alias("b")).collect()] == ["", "Skirt", "Skirt"]
    ids = spark.createDataFrame([("100", "1100"), ("1001", "100")], "a string, b string")
    plain = {r.k for r in ids.select(combination_id("a", "b").alias("k")).collect()}
    separated = {r.k for r in ids.select(combination_id("a", "b", sep="-").alias("k")).collect()}
    assert len(plain) == 1 and len(separated) == 2
    assert F is not None


WORDS = ["women", "woman", "men", "man", "office", "professional", "date", "update", "formal", "casual",
         "dress", "dresses", "address", "look", "for", "a", "my", "Womenswear", "café"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=6), min_size=1, max_size=30))
def test_routing_ignores_case_and_spacing(spark, phrases):
    import datetime as dt

    from outfitry.operators import requests as Q
    from outfitry.sources.tables import STYLE_REQUESTS_SCHEMA
    ts = dt.datetime(2025, 1, 1)
    rows = []
    for i, words in enumerate(phrases):
        rows.append((2 * i, ts, "U1", " ".join(words), "chat"))
        rows.append((2 * i + 1, ts, "U1", "  " + "\t ".join(w.upper() for w in words) + " \n", "chat"))
    routed = {r.request_id: (r.gender, r.occasion, r.context, r.dress_only, r.tool)
              for r in Q.route_requests(spark.createDataFrame(rows, STYLE_REQUESTS_SCHEMA)).collect()}
    for i in range(len(phrases)):
        assert routed[2 * i] == routed[2 * i + 1]
