"""Rule retrieval for requests, and grading of answers against expected facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, requests as Q, retrieval
from ..operators.joins import fits_broadcast
from ..operators.rules import outfit_violations
from ..session import materialize
from ..sources.tables import read_table
from .sqltext import contains_sql, norm_sql
from .styling import SEED, route_requests
from .wardrobe import prepared_items


def retrieve_policies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k dress-code rules nearest to each request vector."""
    return retrieval.retrieve(read_table(spark, data_dir, "request_vectors"),
                              read_table(spark, data_dir, "policy_vectors"), k)


def policy_context_for_requests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per routed request with vectors, the retrieved rule texts in rank order."""
    ranked = retrieve_policies(spark, data_dir, k)
    rules = read_table(spark, data_dir, "dress_rules").select(
        F.regexp_extract("fashion_rules", r"Rule\s*(\d+)", 1).cast("bigint").alias("policy_id"), "description")
    rules = F.broadcast(rules) if fits_broadcast(rules, F.octet_length("description")) else rules
    texts = ranked.join(rules, "policy_id", "left").groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "description"))).alias("_r"))
    routed = route_requests(spark, data_dir).select("request_id", "request", "tool")
    out = texts.join(routed, "request_id")
    return out.select("request_id", "request", "tool", F.transform("_r", lambda x: x["description"]).alias("rules"))


def expected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each graded request's expected facts as rows, linked to rules."""
    return evaluation.expected_facts(read_table(spark, data_dir, "eval_cases"))


def _graded(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    cases = read_table(spark, data_dir, "eval_cases")
    # An answer depends only on its own request, the seed and the wardrobe,
    # so only the evaluated requests are answered.
    routed = route_requests(spark, data_dir).join(cases.select("request_id"), "request_id", "left_semi")
    owners = routed.select("user_id").distinct()
    wardrobes = prepared_items(spark, data_dir).join(owners, "user_id", "left_semi")
    answers = materialize(Q.answer(routed, wardrobes, seed))
    violations = outfit_violations(Q.answer_picks(answers), prepared_items(spark, data_dir), key="request_id")
    return evaluation.evaluate(cases, evaluation.expected_facts(cases), answers, violations)


def evaluate_answers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per evaluation case, whether the given answer honours its facts."""
    return _graded(spark, data_dir, seed)


def evaluation_summary(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Evaluation results summed per routed preset."""
    return evaluation.summarise(_graded(spark, data_dir, seed), route_requests(spark, data_dir))


def _fact_rule_sql(x: str) -> str:
    f = norm_sql(x)
    word = lambda w: f"regexp_matches(' ' || {f} || ' ', '[^\\pL]({w})[^\\pL]')"
    return (f"CASE WHEN {contains_sql(f, ['sneaker'])} THEN 5 WHEN {contains_sql(f, ['stiletto', 'pump'])} THEN 4 "
            f"WHEN {word('hat|hats|cap|caps')} THEN 7 WHEN {contains_sql(f, ['denim', 'jeans'])} THEN 6 "
            f"WHEN {contains_sql(f, ['dress'])} THEN 3 "
            f"WHEN ({word('men')} AND {word('women')}) OR {contains_sql(f, ['gender'])} THEN 8 "
            f"WHEN {contains_sql(f, ['date'])} THEN 1 WHEN {contains_sql(f, ['office', 'professional'])} THEN 2 END")


EXPECTED_FACTS_SQL = (
    "SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, expected_facts[i] AS fact, "
    f"CAST({_fact_rule_sql('expected_facts[i]')} AS INTEGER) AS rule_id "
    "FROM eval_cases, range(1, coalesce(len(expected_facts), 0) + 1) t(i)")

RETRIEVE_POLICIES_SQL = """
WITH r AS (SELECT request_id, any_value(embedding) AS q FROM request_vectors GROUP BY request_id),
s AS (
  SELECT r.request_id, p.policy_id,
    list_dot_product(CAST(r.q AS DOUBLE[]), CAST(p.embedding AS DOUBLE[]))
      / (sqrt(list_dot_product(CAST(r.q AS DOUBLE[]), CAST(r.q AS DOUBLE[])))
         * sqrt(list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])))) AS score
  FROM r JOIN policy_vectors p ON len(r.q) = len(p.embedding)
  WHERE r.q IS NOT NULL AND list_dot_product(CAST(r.q AS DOUBLE[]), CAST(r.q AS DOUBLE[])) > 0)
SELECT request_id, CAST(rank AS INTEGER) AS rank, policy_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, policy_id) AS rank FROM s)
WHERE rank <= 5
"""


def _policy_context_sql() -> str:
    from .styling import ROUTE_REQUESTS_SQL
    return (f"WITH rk AS ({RETRIEVE_POLICIES_SQL}), rt AS ({ROUTE_REQUESTS_SQL}), "
            "d AS (SELECT CAST(regexp_extract(fashion_rules, 'Rule\\s*(\\d+)', 1) AS BIGINT) AS policy_id, description FROM dress_rules), "
            "c AS (SELECT rk.request_id, list(d.description ORDER BY rk.rank) AS rules FROM rk LEFT JOIN d USING (policy_id) GROUP BY rk.request_id) "
            "SELECT c.request_id, rt.request, rt.tool, c.rules FROM c JOIN rt USING (request_id)")


POLICY_CONTEXT_FOR_REQUESTS_SQL = _policy_context_sql()
