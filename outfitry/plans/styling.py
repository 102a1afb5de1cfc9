"""Styling-request jobs: routing, answering and reports on the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators import requests as Q
from ..operators.rules import outfit_violations
from ..sources.catalog import publish_table
from ..sources.tables import read_table
from .wardrobe import prepared_items

NAMESPACE = "styling"
SEED = 42


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request id (resends collapsed), what it asks for and which preset serves it."""
    return Q.route_requests(read_table(spark, data_dir, "style_requests"))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed requests per UTC day and preset."""
    r = route_requests(spark, data_dir)
    return r.groupBy(utc_day("ts").alias("day"), "tool").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user_id").alias("n_owners"),
        F.count(F.when(F.col("dress_only"), 1)).alias("n_dress_only"))


def answers_with_route(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Answers plus the routed time, occasion, setting and preset (not published)."""
    return Q.answer(route_requests(spark, data_dir), prepared_items(spark, data_dir), seed)


def answer_requests(spark: SparkSession, data_dir: str, seed: int = SEED, namespace: str = NAMESPACE,
                    table: str = "answers") -> DataFrame:
    """Answer every logged request with one compliant outfit from the
    requester's wardrobe, and publish the answers table."""
    answers = answers_with_route(spark, data_dir, seed).select(*Q.ANSWER_COLUMNS)
    return publish_table(answers, namespace, table)


def audit_answers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Rules broken by the given answers; empty when answering is correct."""
    picks = Q.answer_picks(answers_with_route(spark, data_dir, seed))
    return outfit_violations(picks, prepared_items(spark, data_dir), key="request_id")


def unanswered_requests(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Requests that got no outfit, with the reason."""
    return Q.unanswered(answers_with_route(spark, data_dir, seed), read_table(spark, data_dir, "garments"))


def answer_coverage_daily(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per UTC day: requests, answered requests and requests without a wardrobe."""
    # One row per requester and day before the join, so heavy requesters weigh nothing there.
    a = answers_with_route(spark, data_dir, seed).groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("answered"), 1)).alias("n_ok"))
    owners = read_table(spark, data_dir, "garments").select("user_id").distinct().withColumn("_has", F.lit(True))
    missing = F.when(F.col("_has").isNull(), F.col("n") - F.col("n_ok")).otherwise(0)
    return a.join(owners, "user_id", "left").groupBy("day").agg(
        F.sum("n").alias("n_requests"), F.sum("n_ok").alias("n_answered"), F.sum(missing).alias("n_no_wardrobe"))


def owner_request_load(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per requester: requests, active days, wardrobe rows and answered requests."""
    a = answers_with_route(spark, data_dir, seed).where(F.col("user_id").isNotNull())
    per = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct(utc_day("ts")).alias("n_days"),
        F.count(F.when(F.col("answered"), 1)).alias("n_answered"))
    items = read_table(spark, data_dir, "garments").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
    out = per.join(items, "user_id", "left")
    return out.select("user_id", "n_requests", "n_days", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                      "n_answered")


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resent requests: row counts, versions, first and last time, text changes."""
    return Q.duplicate_requests(read_table(spark, data_dir, "style_requests"))


def _word(words: str) -> str:
    return f"coalesce(regexp_matches(' ' || lower(request) || ' ', '[^a-z]({words})[^a-z]'), FALSE)"


ROUTE_REQUESTS_SQL = f"""
WITH f AS (
  SELECT request_id, ts, user_id, request FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, request NULLS FIRST,
                                 user_id NULLS FIRST, channel NULLS FIRST) AS rn
    FROM style_requests) WHERE rn = 1),
w AS (
  SELECT *,
    CASE WHEN {_word('women|woman')} THEN 'Women' WHEN {_word('men|man')} THEN 'Men' END AS gender,
    CASE WHEN {_word('office|professional')} THEN 'office' WHEN {_word('date')} THEN 'date' END AS context,
    {_word('dress|dresses')} AS dress_only,
    {_word('formal')} AS w_formal, {_word('casual')} AS w_casual
  FROM f)
SELECT request_id, ts, user_id, request, gender,
  CASE WHEN context IS NOT NULL OR w_formal THEN 'Formal' WHEN w_casual THEN 'Casual' END AS occasion,
  context, dress_only,
  CASE WHEN gender IS NULL THEN 'all_outfits_by_owner'
       ELSE lower(gender) || '_' || coalesce(lower(CASE WHEN context IS NOT NULL OR w_formal THEN 'Formal'
                                                      WHEN w_casual THEN 'Casual' END), 'all') || '_outfits' END AS tool
FROM w
"""

ROUTE_SUMMARY_SQL = (f"SELECT CAST(ts AS DATE) AS day, tool, count(*) AS n_requests, count(DISTINCT user_id) AS n_owners, "
                     f"count(*) FILTER (WHERE dress_only) AS n_dress_only FROM ({ROUTE_REQUESTS_SQL}) GROUP BY 1, 2")

DUPLICATE_REQUESTS_SQL = """
WITH v AS (SELECT request_id, ts, user_id, request, channel, count(*) AS n FROM style_requests GROUP BY ALL)
SELECT request_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT request) + max(CASE WHEN request IS NULL THEN 1 ELSE 0 END) > 1 AS changed_text
FROM v GROUP BY request_id HAVING sum(n) >= 2
"""

AUDIT_ANSWERS_SQL = "SELECT CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS INTEGER) AS rule_id WHERE FALSE"
