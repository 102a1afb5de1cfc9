"""Grading answers against the facts a good answer must honour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_any, has_word, norm


def fact_rule(fact: Column) -> Column:
    """The dress-code rule a fact restates; the first match wins, null if none."""
    f = norm(fact)
    return (F.when(contains_any(f, ["sneaker"]), 5)
            .when(contains_any(f, ["stiletto", "pump"]), 4)
            .when(has_word(f, ["hat", "hats", "cap", "caps"], letters=r"\p{L}"), 7)
            .when(contains_any(f, ["denim", "jeans"]), 6)
            .when(contains_any(f, ["dress"]), 3)
            .when((has_word(f, ["men"], letters=r"\p{L}") & has_word(f, ["women"], letters=r"\p{L}"))
                  | contains_any(f, ["gender"]), 8)
            .when(contains_any(f, ["date"]), 1)
            .when(contains_any(f, ["office", "professional"]), 2)
            .cast("int"))


def expected_facts(cases: DataFrame) -> DataFrame:
    """One row per listed fact with its 0-based position and linked rule."""
    exploded = cases.select("request_id", F.posexplode("expected_facts").alias("pos", "fact"))
    return exploded.select("request_id", F.col("pos").cast("int"), "fact", fact_rule(F.col("fact")).alias("rule_id"))


def evaluate(cases: DataFrame, facts: DataFrame, answers: DataFrame, violations: DataFrame) -> DataFrame:
    """Per evaluation case: answered, facts, unchecked facts, facts met, passed.

    A fact is met when the request was answered and its rule is not broken
    by the answer; a fact linked to no rule is never met.
    """
    ans = answers.select("request_id", "answered")
    broken = violations.select("request_id", "rule_id").distinct().withColumn("_broken", F.lit(True))
    f = facts.join(broken, ["request_id", "rule_id"], "left").join(ans, "request_id", "left")
    met = F.coalesce(F.col("answered"), F.lit(False)) & F.col("rule_id").isNotNull() & F.col("_broken").isNull()
    per = f.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count(F.when(F.col("rule_id").isNull(), 1)).alias("n_unchecked"),
        F.count(F.when(met, 1)).alias("n_met"))
    out = cases.select("request_id").join(ans, "request_id", "left").join(per, "request_id", "left")
    answered = F.coalesce(F.col("answered"), F.lit(False))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_facts", "n_unchecked", "n_met")}
    return out.select("request_id", answered.alias("answered"), n["n_facts"].alias("n_facts"),
                      n["n_unchecked"].alias("n_unchecked"), n["n_met"].alias("n_met"),
                      (answered & (n["n_met"] == n["n_facts"] - n["n_unchecked"])).alias("passed"))


def summarise(evaluated: DataFrame, routed: DataFrame) -> DataFrame:
    """Evaluation results per routed preset (null for unrouted requests)."""
    e = evaluated.join(routed.select("request_id", "tool"), "request_id", "left")
    return e.groupBy("tool").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count(F.when(F.col("answered"), 1)).alias("n_answered"),
        F.count(F.when(F.col("passed"), 1)).alias("n_passed"), F.sum("n_met").cast("bigint").alias("facts_met"),
        F.sum(F.col("n_facts") - F.col("n_unchecked")).cast("bigint").alias("facts_checked"))
