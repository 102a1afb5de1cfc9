"""Reports over seeded answers, checked against SQL over the same answers,
and approximate profiles against exact values."""

from __future__ import annotations

import math
import os

from outfitry.operators import requests as Q
from outfitry.plans import grading, profiles, styling

from .helpers import assert_same_rows, duck_connection


def with_answers(spark, data_dir, scratch_dir):
    """A DuckDB connection over the tables plus this seed's answers and routes."""
    path = os.path.join(scratch_dir, "answers")
    styling.answers_with_route(spark, data_dir, seed=42).write.parquet(path)
    con = duck_connection(data_dir)
    con.execute(f"CREATE VIEW answers AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def test_unanswered_coverage_and_load(spark, small_dir, scratch_dir):
    con = with_answers(spark, small_dir, scratch_dir)
    reason = ("CASE WHEN a.user_id IS NULL THEN 'no_user' "
              "WHEN a.user_id NOT IN (SELECT user_id FROM garments) THEN 'no_wardrobe' ELSE 'no_candidates' END")
    assert_same_rows(styling.unanswered_requests(spark, small_dir, seed=42), con,
                     f"SELECT request_id, user_id, {reason} AS reason FROM answers a WHERE NOT answered")
    assert_same_rows(styling.answer_coverage_daily(spark, small_dir, seed=42), con,
                     "SELECT CAST(ts AS DATE) AS day, count(*) AS n_requests, count(*) FILTER (WHERE answered) AS n_answered, "
                     f"count(*) FILTER (WHERE NOT answered AND {reason} <> 'no_candidates') AS n_no_wardrobe "
                     "FROM answers a GROUP BY 1")
    assert_same_rows(styling.owner_request_load(spark, small_dir, seed=42), con,
                     "SELECT a.user_id, count(*) AS n_requests, count(DISTINCT CAST(ts AS DATE)) AS n_days, "
                     "coalesce(max(g.n), 0) AS n_items, count(*) FILTER (WHERE answered) AS n_answered "
                     "FROM answers a LEFT JOIN (SELECT user_id, count(*) AS n FROM garments GROUP BY 1) g USING (user_id) "
                     "WHERE a.user_id IS NOT NULL GROUP BY a.user_id")


def test_grading_from_answers(spark, small_dir, scratch_dir):
    con = with_answers(spark, small_dir, scratch_dir)
    audit = os.path.join(scratch_dir, "audit")
    styling.audit_answers(spark, small_dir, seed=42).write.parquet(audit)
    facts = os.path.join(scratch_dir, "facts")
    grading.expected_facts(spark, small_dir).write.parquet(facts)
    con.execute(f"CREATE VIEW audit AS SELECT * FROM read_parquet('{audit}/*.parquet', union_by_name=true)")
    con.execute(f"CREATE VIEW facts AS SELECT * FROM read_parquet('{facts}/*.parquet')")
    sql = """
    WITH f AS (
      SELECT e.request_id, f.rule_id, coalesce(a.answered, FALSE) AS answered,
        EXISTS (SELECT 1 FROM audit v WHERE v.request_id = f.request_id AND v.rule_id = f.rule_id) AS broken
      FROM eval_cases e JOIN facts f USING (request_id) LEFT JOIN answers a USING (request_id))
    SELECT e.request_id, coalesce(a.answered, FALSE) AS answered,
      (SELECT count(*) FROM f WHERE f.request_id = e.request_id) AS n_facts,
      (SELECT count(*) FROM f WHERE f.request_id = e.request_id AND rule_id IS NULL) AS n_unchecked,
      (SELECT count(*) FROM f WHERE f.request_id = e.request_id AND answered AND rule_id IS NOT NULL AND NOT broken) AS n_met,
      coalesce(a.answered, FALSE) AND
        (SELECT count(*) FROM f WHERE f.request_id = e.request_id AND answered AND rule_id IS NOT NULL AND NOT broken)
        = (SELECT count(*) FROM f WHERE f.request_id = e.request_id AND rule_id IS NOT NULL) AS passed
    FROM eval_cases e LEFT JOIN answers a USING (request_id)
    """
    assert_same_rows(grading.evaluate_answers(spark, small_dir, seed=42), con, sql)


def test_answers_table_has_its_columns(spark, small_dir):
    df = styling.answer_requests(spark, small_dir)
    assert tuple(df.columns) == Q.ANSWER_COLUMNS
    assert df.count() == df.select("request_id").distinct().count()


def test_approximate_profiles_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = duck_connection(d)
    sizes = sorted(r[0] for r in con.execute(
        "SELECT count(DISTINCT clothing_id) FROM garments GROUP BY user_id").fetchall())
    n = len(sizes)
    for r in profiles.wardrobe_size_quantiles(spark, d).collect():
        if r.q == 1.0:
            assert r.n_items == sizes[-1]
            continue
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(sizes) if v == r.n_items]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    from outfitry.plans.wardrobe import PREPARED_WARDROBE_SQL
    exact = dict(con.execute(f"SELECT category, count(DISTINCT item_desc) FROM ({PREPARED_WARDROBE_SQL}) "
                             "WHERE category IN ('Top','Bottom','Footwear','Accessories','Bag') GROUP BY 1").fetchall())
    got = {r.category: r.n_descriptions for r in profiles.approx_distinct_descriptions(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.02 * exact[c] for c in exact)
