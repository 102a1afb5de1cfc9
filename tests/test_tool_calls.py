"""Logged function calls: which can run, and what they return."""

from __future__ import annotations

from outfitry.plans import closet, outfits, toolcalls
from outfitry.sources.tables import MODEL_DECISIONS_SCHEMA

from .helpers import assert_same_rows, duck_connection, rows_of


def test_calls_and_results(spark, small_dir):
    calls = toolcalls.run_tool_calls(spark, small_dir)
    assert_same_rows(calls, duck_connection(small_dir), toolcalls.RUN_TOOL_CALLS_SQL)
    results, ran = spark.table("wardrobe.tool_results"), calls.where("status = 'ok'")
    for name, slots in (("women_formal_outfits", 5), ("men_casual_outfits", 4)):
        owners = ran.where(f"tool = '{name}'").select("user_id").distinct()
        stored = results.where(f"tool = '{name}'").select("user_id", *["top", "bottom", "footwear", "accessory", "bag"][:slots])
        assert rows_of(stored) == rows_of(getattr(outfits, name)(spark, small_dir).join(owners, "user_id", "left_semi"))
    styles = results.where("tool = 'style_by_occasion'")
    for occasion in ("Formal", None):
        want = rows_of(closet.style_by_occasion(spark, small_dir, occasion))
        got = rows_of(styles.where(f"p_occasion <=> {'NULL' if occasion is None else repr(occasion)}").select(
            "user_id", "occassion", "category", "brand_name", "product_display_name"))
        assert got and not got - want


def test_outfits_are_stored_with_their_own_columns_only(spark, small_dir):
    toolcalls.run_tool_calls(spark, small_dir)
    results = spark.table("wardrobe.tool_results")
    assert results.columns == ["user_id", "tool", "p_occasion", "top", "bottom", "footwear", "accessory", "bag",
                               "occassion", "category", "brand_name", "product_display_name"]
    files = results.where("tool = 'men_casual_outfits'").inputFiles()
    assert spark.read.parquet(*files).columns == ["user_id", "top", "bottom", "footwear", "accessory"]


def test_arguments_of_the_style_function(spark):
    # Made-up arguments, most of them wrong.
    arguments = ['{"p_occasion": "Formal"}', '{"p_occasion": null}', '{"p_occasion": " é\\n"}', '{"p_occasion": "a", "more": 1}',
                 "{}", '{"p_occasion": 5}', '{"p_occasion": "For', '["p_occasion"]', None, "", "{'p_occasion': 'x'}",
                 '{"p_occasion": "a", "p_occasion": "b"}', '{"p_occasion": "a"} x']
    decisions = spark.createDataFrame([(1, i, " Style_By_Occasion", a) for i, a in enumerate(arguments)]
                                      + [(2, 0, "men_all_outfits", "{"), (3, 0, None, None), (3, 1, "search", "{}"),
                                         (4, 0, "style_by_occasion", arguments[0])], MODEL_DECISIONS_SCHEMA)
    users = spark.createDataFrame([(1, "U1"), (2, "U1"), (4, None)], "request_id long, user_id string")
    got = {(r.request_id, r.step): (r.status, r.p_occasion) for r in toolcalls.check_calls(decisions, users).collect()}
    assert [got[1, i] for i in range(len(arguments))] == [
        ("ok", "Formal"), ("ok", None), ("ok", " é\n"), ("ok", "a")] + [("bad_arguments", None)] * 9
    assert [got[k][0] for k in ((2, 0), (3, 0), (3, 1), (4, 0))] == ["ok", "no_call", "unknown_tool", "no_user"]
