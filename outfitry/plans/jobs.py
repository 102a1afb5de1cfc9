"""Every job by name, for the command-line runner."""

from __future__ import annotations

from . import assistant, closet, dresscode, grading, logs, outfits, profiles, sqlfunctions, streams, styling, toolcalls, wardrobe

JOBS = {
    f.__name__: f for f in (
        wardrobe.prepare_wardrobe, wardrobe.prepare_wardrobe_trimmed, wardrobe.prepare_wardrobe_blank_unspecified,
        closet.closet_index, closet.preview_wardrobe, closet.publish_policies, closet.random_item,
        closet.casual_pair, closet.style_by_occasion,
        outfits.all_outfits_by_owner, outfits.men_formal_outfits, outfits.men_casual_outfits,
        outfits.men_all_outfits, outfits.women_formal_outfits, outfits.women_casual_outfits,
        outfits.women_all_outfits, outfits.raw_slot_product, outfits.keyed_outfits, outfits.keyed_outfits_filtered,
        outfits.outfit_counts_by_owner, outfits.pooled_outfit_counts, outfits.owner_outfit_load,
        outfits.shuffled_outfits, outfits.sample_outfits,
        dresscode.item_rule_flags, dresscode.rule_flag_summary, dresscode.compliant_outfits_women_office,
        dresscode.compliant_outfits_men_date, dresscode.compliant_outfit_counts, dresscode.audit_outfits,
        dresscode.rule_violation_summary, dresscode.evaluate_logged_outfits,
        styling.route_requests, styling.route_summary, styling.answer_requests, styling.audit_answers,
        styling.unanswered_requests, styling.answer_coverage_daily, styling.owner_request_load,
        styling.duplicate_requests,
        grading.retrieve_policies, grading.policy_context_for_requests, grading.expected_facts,
        grading.evaluate_answers, grading.evaluation_summary,
        logs.build_prompts, logs.conversation_status, logs.flatten_messages, logs.extract_replies,
        logs.tool_call_counts, logs.conversation_summary,
        assistant.compare_tool_choices, assistant.wardrobe_gaps, assistant.request_trace,
        assistant.check_reply_garments, assistant.learn_tool_choices,
        profiles.wardrobe_quality_report, profiles.garment_duplicates, profiles.slot_inventory,
        profiles.description_collisions, profiles.wardrobe_size_quantiles, profiles.approx_distinct_descriptions,
        streams.answer_requests_stream, streams.reply_chunks_stream, sqlfunctions.sql_outfit_functions,
        sqlfunctions.requested_outfits, toolcalls.run_tool_calls,
    )
}
