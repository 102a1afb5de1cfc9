"""Nearest-rule retrieval on made-up vectors."""

from __future__ import annotations

from outfitry.operators import retrieval
from outfitry.sources.tables import POLICY_VECTORS_SCHEMA, REQUEST_VECTORS_SCHEMA


def test_invalid_vectors_ties_and_copies(spark):
    # Made-up three-dimensional vectors for the test.
    policies = spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.0, 0.0]),
                                      (4, [0.0, 0.0, 1.0])], POLICY_VECTORS_SCHEMA)
    requests = spark.createDataFrame([(10, [2.0, 0.0, 0.0]), (10, [2.0, 0.0, 0.0]), (11, None), (12, [1.0, 0.0]),
                                      (13, [0.0, 0.0, 0.0]), (14, [0.0, 1.0, 1.0])], REQUEST_VECTORS_SCHEMA)
    got = sorted((r.request_id, r.rank, r.policy_id, round(r.score, 6))
                 for r in retrieval.retrieve(requests, policies, k=2).collect())
    assert got == [(10, 1, 1, 1.0), (10, 2, 3, 1.0), (14, 1, 2, 0.707107), (14, 2, 4, 0.707107)]


def test_blocks_of_policies_give_the_same_ranks(spark, monkeypatch):
    # Made-up vectors for the test, many of them equal.
    policies = spark.createDataFrame([(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(90)], POLICY_VECTORS_SCHEMA)
    requests = spark.createDataFrame([(i, [1.0, float(i % 5), 2.0]) for i in range(100)], REQUEST_VECTORS_SCHEMA)
    whole = retrieval.retrieve(requests, policies)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Generate") == 1
    assert not [line for line in plan.splitlines() if "Sort [" in line and "Sort [request_id" not in line]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5
    vectors = {r.policy_id: r.embedding for r in policies.collect()}
    want = [(r.request_id, rank, i) for r in requests.collect() for rank, i in enumerate(
        sorted(vectors, key=lambda i: (-round(cosine(r.embedding, vectors[i]), 12), i))[:5], 1)]
    assert sorted((r.request_id, r["rank"], r.policy_id) for r in whole.collect()) == sorted(want)
    monkeypatch.setattr(retrieval, "BLOCK", 10)
    assert sorted(map(tuple, retrieval.retrieve(requests, policies).collect())) == sorted(map(tuple, whole.collect()))


def test_many_policies_are_spread_by_request(spark, monkeypatch):
    # Made-up vectors for the test.
    from outfitry.operators import joins
    policies = spark.createDataFrame([(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(40)], POLICY_VECTORS_SCHEMA)
    requests = spark.createDataFrame([(i, [1.0, float(i % 5), 2.0]) for i in range(300)], REQUEST_VECTORS_SCHEMA)
    small = sorted(map(tuple, retrieval.retrieve(requests, policies).collect()))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        spread = retrieval.retrieve(requests, policies)
        assert sorted(map(tuple, spread.collect())) == small
        plan = spread._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(part#" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_grading_of_answers_that_break_rules(spark):
    # Made-up requests, answers and violations for the test.
    from outfitry.operators.evaluation import evaluate, expected_facts, summarise
    from outfitry.sources.tables import EVAL_CASES_SCHEMA
    facts = ["No sneakers", "No jeans", "Smile"]
    cases = spark.createDataFrame([(1, "r", facts), (2, "r", facts), (3, "r", facts), (4, "r", None), (5, "r", facts)],
                                  EVAL_CASES_SCHEMA)
    answers = spark.createDataFrame([(1, True), (2, True), (3, False), (4, True)], "request_id long, answered boolean")
    broken = spark.createDataFrame([(2, 5), (2, 5), (2, 8), (1, 8)], "request_id long, rule_id int")
    graded = evaluate(cases, expected_facts(cases), answers, broken)
    got = {r.request_id: (r.answered, r.n_facts, r.n_unchecked, r.n_met, r.passed) for r in graded.collect()}
    assert got == {1: (True, 3, 1, 2, True), 2: (True, 3, 1, 1, False), 3: (False, 3, 1, 0, False),
                   4: (True, 0, 0, 0, True), 5: (False, 3, 1, 0, False)}
    routed = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b")], "request_id long, tool string")
    summary = {r.tool: tuple(r)[1:] for r in summarise(graded, routed).collect()}
    assert summary == {"a": (2, 2, 1, 3, 4), "b": (2, 1, 1, 0, 2), None: (1, 0, 0, 0, 2)}


def test_fact_rules_first_match_wins(spark):
    from outfitry.operators.evaluation import expected_facts
    from outfitry.sources.tables import EVAL_CASES_SCHEMA
    # Made-up expected facts for the test.
    facts = ["  NO SNEAKERS or pumps ", "Leave the cap at home", "A cape is fine", "No denim jeans",
             "A dress needs no skirt", "Do not mix men and women", "Menswear only", "Formal for a date",
             "Professional settings are formal", "Be yourself", "No sneakers"]
    cases = spark.createDataFrame([(1, "r", facts), (2, "r", []), (3, None, None)], EVAL_CASES_SCHEMA)
    got = [(r.pos, r.rule_id) for r in expected_facts(cases).orderBy("request_id", "pos").collect()]
    assert got == [(0, 5), (1, 7), (2, None), (3, 6), (4, 3), (5, 8), (6, None), (7, 1), (8, 2), (9, None), (10, 5)]
