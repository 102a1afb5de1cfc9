"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from outfitry.plans import closet, dresscode, grading, logs, outfits, profiles, sqlfunctions, styling, wardrobe

from .helpers import assert_same_rows, duck_connection

PAIRS = {
    "prepare_wardrobe": (wardrobe.prepare_wardrobe, wardrobe.PREPARED_WARDROBE_SQL),
    "prepare_wardrobe_trimmed": (wardrobe.prepare_wardrobe_trimmed, wardrobe.PREPARED_WARDROBE_TRIMMED_SQL),
    "prepare_wardrobe_blank_unspecified": (wardrobe.prepare_wardrobe_blank_unspecified,
                                           wardrobe.PREPARED_WARDROBE_BLANK_UNSPECIFIED_SQL),
    "all_outfits_by_owner": (outfits.all_outfits_by_owner, outfits.ALL_OUTFITS_BY_OWNER_SQL),
    "men_formal_outfits": (outfits.men_formal_outfits, outfits.MEN_FORMAL_OUTFITS_SQL),
    "men_casual_outfits": (outfits.men_casual_outfits, outfits.MEN_CASUAL_OUTFITS_SQL),
    "men_all_outfits": (outfits.men_all_outfits, outfits.MEN_ALL_OUTFITS_SQL),
    "women_formal_outfits": (outfits.women_formal_outfits, outfits.WOMEN_FORMAL_OUTFITS_SQL),
    "women_casual_outfits": (outfits.women_casual_outfits, outfits.WOMEN_CASUAL_OUTFITS_SQL),
    "women_all_outfits": (outfits.women_all_outfits, outfits.WOMEN_ALL_OUTFITS_SQL),
    "keyed_outfits": (outfits.keyed_outfits, outfits.KEYED_OUTFITS_SQL),
    "raw_slot_product": (outfits.raw_slot_product, outfits.RAW_SLOT_PRODUCT_SQL),
    "sql_outfit_functions": (sqlfunctions.sql_outfit_functions, sqlfunctions.SQL_OUTFIT_FUNCTIONS_SQL),
    "keyed_outfits_filtered": (outfits.keyed_outfits_filtered, outfits.KEYED_OUTFITS_FILTERED_SQL),
    "outfit_counts_by_owner": (outfits.outfit_counts_by_owner, outfits.OUTFIT_COUNTS_BY_OWNER_SQL),
    "pooled_outfit_counts": (outfits.pooled_outfit_counts, outfits.POOLED_OUTFIT_COUNTS_SQL),
    "owner_outfit_load": (outfits.owner_outfit_load, outfits.OWNER_OUTFIT_LOAD_SQL),
    "item_rule_flags": (dresscode.item_rule_flags, dresscode.ITEM_RULE_FLAGS_SQL),
    "rule_flag_summary": (dresscode.rule_flag_summary, dresscode.RULE_FLAG_SUMMARY_SQL),
    "compliant_outfits_women_office": (dresscode.compliant_outfits_women_office,
                                       dresscode.COMPLIANT_OUTFITS_WOMEN_OFFICE_SQL),
    "compliant_outfits_men_date": (dresscode.compliant_outfits_men_date, dresscode.COMPLIANT_OUTFITS_MEN_DATE_SQL),
    "compliant_outfit_counts": (dresscode.compliant_outfit_counts, dresscode.COMPLIANT_OUTFIT_COUNTS_SQL),
    "audit_outfits": (dresscode.audit_outfits, dresscode.AUDIT_OUTFITS_SQL),
    "rule_violation_summary": (dresscode.rule_violation_summary, dresscode.RULE_VIOLATION_SUMMARY_SQL),
    "evaluate_logged_outfits": (dresscode.evaluate_logged_outfits, dresscode.EVALUATE_LOGGED_OUTFITS_SQL),
    "closet_index": (closet.closet_index, closet.CLOSET_INDEX_SQL),
    "preview_wardrobe": (closet.preview_wardrobe, closet.PREVIEW_WARDROBE_SQL),
    "publish_policies": (closet.publish_policies, closet.PUBLISH_POLICIES_SQL),
    "route_requests": (styling.route_requests, styling.ROUTE_REQUESTS_SQL),
    "route_summary": (styling.route_summary, styling.ROUTE_SUMMARY_SQL),
    "audit_answers": (styling.audit_answers, styling.AUDIT_ANSWERS_SQL),
    "duplicate_requests": (styling.duplicate_requests, styling.DUPLICATE_REQUESTS_SQL),
    "retrieve_policies": (grading.retrieve_policies, grading.RETRIEVE_POLICIES_SQL),
    "policy_context_for_requests": (grading.policy_context_for_requests, grading.POLICY_CONTEXT_FOR_REQUESTS_SQL),
    "expected_facts": (grading.expected_facts, grading.EXPECTED_FACTS_SQL),
    "build_prompts": (logs.build_prompts, logs.BUILD_PROMPTS_SQL),
    "conversation_status": (logs.conversation_status, logs.CONVERSATION_STATUS_SQL),
    "flatten_messages": (logs.flatten_messages, logs.FLATTEN_MESSAGES_SQL),
    "extract_replies": (logs.extract_replies, logs.EXTRACT_REPLIES_SQL),
    "tool_call_counts": (logs.tool_call_counts, logs.TOOL_CALL_COUNTS_SQL),
    "conversation_summary": (logs.conversation_summary, logs.CONVERSATION_SUMMARY_SQL),
    "wardrobe_quality_report": (profiles.wardrobe_quality_report, profiles.WARDROBE_QUALITY_REPORT_SQL),
    "garment_duplicates": (profiles.garment_duplicates, profiles.GARMENT_DUPLICATES_SQL),
    "slot_inventory": (profiles.slot_inventory, profiles.SLOT_INVENTORY_SQL),
    "description_collisions": (profiles.description_collisions, profiles.DESCRIPTION_COLLISIONS_SQL),
}

# Large products are checked on the smallest tables only.
SMALL_ONLY = {"all_outfits_by_owner", "women_all_outfits", "keyed_outfits", "raw_slot_product", "sql_outfit_functions"}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, small_dir), duck_connection(small_dir), sql)


@pytest.mark.parametrize("name", sorted(set(PAIRS) - SMALL_ONLY))
def test_matches_reference_on_dirty_tables(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, odd), duck_connection(odd), sql)
