"""Plan shape: JVM-side expressions, pruned scans, no nested-loop products."""

from __future__ import annotations

import pytest

from outfitry.plans import dresscode, grading, logs, outfits, profiles, styling, wardrobe

JOBS = [outfits.women_formal_outfits, outfits.outfit_counts_by_owner, outfits.keyed_outfits,
        outfits.shuffled_outfits, dresscode.audit_outfits, styling.route_requests, styling.answers_with_route,
        grading.retrieve_policies, logs.flatten_messages, logs.extract_replies, profiles.wardrobe_quality_report]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_outfit_product_has_no_join_and_one_scan(spark, small_dir):
    plan = plan_of(outfits.women_formal_outfits(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("FileScan parquet") == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert "In(category, [Accessories,Bag,Bottom,Footwear,Top])" in pushed and "In(gender, [Unisex,Wo" in pushed


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = plan_of(wardrobe.prepared_items(spark, small_dir).where("category = 'Top'").select("item_desc"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<brand_name:string,category:string,subcategory:string,subcolor:string,pattern:string>" in scan
    assert "PushedFilters" in scan


def test_outfit_product_is_spread_by_owner_and_top(spark, small_dir):
    from outfitry.operators import products
    from outfitry.plans.wardrobe import prepared_items
    plan = plan_of(outfits.women_formal_outfits(spark, small_dir))
    assert "hashpartitioning(user_id" in plan and "REPARTITION_BY_NUM" in plan
    fixed = products.preset_outfits(prepared_items(spark, small_dir), "women_formal_outfits", partitions=5)
    assert "hashpartitioning(user_id#" in plan_of(fixed) and ", 5), REPARTITION_BY_NUM" in plan_of(fixed)


def test_no_job_pairs_rows_without_a_key(spark, small_dir):
    from outfitry.plans.jobs import JOBS
    # Scoring requests against the small, size-checked set of rule vectors
    # is the one keyless join.
    keyless_ok = {"retrieve_policies", "policy_context_for_requests"}
    for name, job in sorted(JOBS.items()):
        if name.endswith("_stream"):
            continue
        plan = plan_of(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name
        if name not in keyless_ok:
            assert "NestedLoopJoin" not in plan, name
