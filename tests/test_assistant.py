"""Choices, gaps and traces on hand-made logs. All rows are made up for the test."""

from __future__ import annotations

from outfitry.plans import assistant, styling, wardrobe
from outfitry.sources.tables import MODEL_DECISIONS_SCHEMA, WARDROBE_COLUMNS, WARDROBE_SCHEMA

from .helpers import rows_of

ROUTED = "request_id long, user_id string, gender string, occasion string, context string, dress_only boolean, tool string"


def test_tool_choices(spark):
    decisions = spark.createDataFrame(
        [(1, 0, " Men_All_Outfits ", "{}"), (1, 0, " Men_All_Outfits ", "{}"), (2, 3, "get_style", None), (2, 5, "men_all_outfits", "{"),
         (3, 0, None, None), (9, 0, "x", "{}")], MODEL_DECISIONS_SCHEMA)
    routed = spark.createDataFrame([(i, "a", None, None, None, False, "men_all_outfits") for i in (1, 2, 3)], ROUTED)
    got = {r.request_id: tuple(r)[1:] for r in assistant.tool_choices(decisions, routed).collect()}
    assert got == {1: ("men_all_outfits", "men_all_outfits", "{}", False), 2: ("men_all_outfits", "get_style", None, True),
                   3: ("men_all_outfits", None, None, False), 9: (None, "x", "{}", False)}


def test_gaps(spark):
    item = lambda owner, n, gender, occasion, category, sub: tuple(
        {"user_id": owner, "clothing_id": n, "gender": gender, "occassion": occasion, "category": category,
         "subcategory": sub, "material": "Wool"}.get(c) for c in WARDROBE_COLUMNS)
    from outfitry.operators.prepare import prepare_wardrobe
    items = prepare_wardrobe(spark.createDataFrame(
        [item("a", "1", "Men", "Formal", "Top", "Shirt"), item("a", "2", "Men", "Formal", "Footwear", "Sneaker"),
         item("a", "3", "Unisex", "Formal", "Bottom", "Trousers"), item("a", "3", "Unisex", "Formal", "Bottom", "Trousers")], WARDROBE_SCHEMA))
    routed = spark.createDataFrame(
        [(1, "a", "Men", "Formal", "office", False, ""), (2, "a", "Men", "Formal", "office", False, ""),
         (3, "a", None, None, None, False, ""), (4, "b", None, None, None, True, ""), (5, None, None, None, None, False, "")], ROUTED)
    got = {(r.user_id, r.context, r.slot): (r.n_requests, r.n_items) for r in assistant.find_gaps(routed, items).collect()}
    assert got == {("a", "office", "footwear"): (2, 1), ("a", "office", "accessory"): (2, 0), ("a", None, "accessory"): (1, 0),
                   ("b", None, "top"): (1, 0), ("b", None, "footwear"): (1, 0), ("b", None, "accessory"): (1, 0), ("b", None, "bag"): (1, 0)}


def test_trace_has_every_request_once(spark, small_dir):
    rows = assistant.request_trace(spark, small_dir).collect()
    ids = {r.request_id for r in rows}
    assert len(ids) == len(rows)
    assert {r.request_id for r in styling.route_requests(spark, small_dir).select("request_id").collect()} <= ids
    assert any(r.reply for r in rows) and any(r.called_tools for r in rows) and any(r.outfit_ids for r in rows)


def test_wardrobe_from_csv_equals_the_table(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/garments.parquet")
    (raw.write.option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch_dir}/export"))
    assert rows_of(wardrobe.load_wardrobe_csv(spark, f"{scratch_dir}/export")) == rows_of(wardrobe.prepared_items(spark, small_dir))
