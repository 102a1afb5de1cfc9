"""Dress-code jobs: item flags, compliant outfits, audits of proposed outfits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm
from ..operators import counts, rules
from ..operators.products import FIVE_SLOTS, FOUR_SLOTS, SLOT_CATEGORIES
from ..sources.tables import read_table
from .sqltext import item_flags_sql, item_rules_sql, norm_sql, outfit_sql, prepared_sql
from .wardrobe import prepared_items

# The two settings checked: (name, gender, occasion, context).
SETTINGS = (("women_office", "Women", "Formal", "office"), ("men_date", "Men", "Formal", "date"))


def _cats(slots: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(SLOT_CATEGORIES[s] for s in slots)


def item_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-level rules each prepared row breaks on a date and at the office."""
    return rules.item_rule_flags(prepared_items(spark, data_dir))


def rule_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting and item rule: wardrobe rows it flags, owners affected and
    the share of all rows, showing how much each rule shrinks compliant outfits."""
    flags = rules.item_rule_flags(prepared_items(spark, data_dir))
    per_rule = F.explode(F.array(*[F.struct(F.lit(int(c[1:])).alias("rule_id"), F.col(c).alias("hit"))
                                   for c in rules.FLAG_COLUMNS])).alias("f")
    rows = flags.select("context", "user_id", per_rule).select("context", "user_id", "f.rule_id", "f.hit")
    out = rows.groupBy("context", "rule_id").agg(
        F.count(F.when(F.col("hit"), 1)).alias("n_items"),
        F.count_distinct(F.when(F.col("hit"), F.col("user_id"))).alias("n_owners"),
        F.count(F.lit(1)).alias("_all"))
    return out.select("context", F.col("rule_id").cast("int"), "n_items", "n_owners",
                      (F.col("n_items") / F.col("_all")).cast("double").alias("share"))


def compliant_outfits_women_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formal women's office outfits per owner keeping all eight rules."""
    items = prepared_items(spark, data_dir, categories=_cats(FIVE_SLOTS), gender="Women", occasion="Formal")
    return rules.compliant_outfits(items, "Women", "Formal", "office")


def compliant_outfits_men_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formal men's date outfits per owner keeping all eight rules."""
    items = prepared_items(spark, data_dir, categories=_cats(FOUR_SLOTS), gender="Men", occasion="Formal")
    return rules.compliant_outfits(items, "Men", "Formal", "date")


def compliant_outfit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, how many compliant outfits each setting has, without listing them."""
    items = prepared_items(spark, data_dir)
    selections = []
    for name, gender, occasion, context in SETTINGS:
        items = items.withColumn(f"ok_{name}", rules.keeps_item_rules(context))
        cond = F.col("gender").isin(gender, "Unisex") & (F.col("occassion") == occasion) & F.col(f"ok_{name}")
        selections.append(counts.Selection(name, cond, FIVE_SLOTS if gender == "Women" else FOUR_SLOTS, True))
    return counts.outfit_counts(items, selections, label="setting")


def audit_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules each proposed outfit breaks, matched on item ids."""
    picks = read_table(spark, data_dir, "outfit_picks")
    return rules.outfit_violations(picks, read_table(spark, data_dir, "garments"))


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting and rule, how many proposed outfits break it and what share."""
    picks = read_table(spark, data_dir, "outfit_picks")
    audit = audit_outfits(spark, data_dir)
    ctx = picks.select(norm(F.col("context")).alias("context"), "outfit_id").distinct()
    totals = ctx.groupBy("context").agg(F.count(F.lit(1)).alias("n_outfits"))
    hits = ctx.join(audit, "outfit_id").groupBy("context", "rule_id").agg(F.count(F.lit(1)).alias("n_violating"))
    grid = totals.select("context", "n_outfits", F.explode(F.sequence(F.lit(1), F.lit(8))).alias("rule_id"))
    joined = grid.join(hits, grid["context"].eqNullSafe(hits["context"]) & (grid["rule_id"] == hits["rule_id"]), "left")
    n_v = F.coalesce(hits["n_violating"], F.lit(0)).cast("bigint")
    return joined.select(grid["context"], grid["rule_id"].cast("int").alias("rule_id"),
                         grid["n_outfits"].cast("bigint").alias("n_outfits"), n_v.alias("n_violating"),
                         (n_v / grid["n_outfits"]).cast("double").alias("share"))


def evaluate_logged_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade logged outfit proposals that answered a request against the rules."""
    picks = read_table(spark, data_dir, "outfit_picks")
    garments = read_table(spark, data_dir, "garments")
    known = garments.where(F.col("clothing_id").isNotNull()).select("user_id", "clothing_id").distinct() \
        .withColumn("_known", F.lit(True))
    pk = picks.join(known, ["user_id", "clothing_id"], "left")
    per = pk.groupBy("outfit_id").agg(
        F.min("request_id").alias("request_id"),
        F.count_distinct("slot").alias("n_picks"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unknown"),
    ).where(F.col("request_id").isNotNull())
    broken = audit_outfits(spark, data_dir).groupBy("outfit_id").agg(
        F.array_sort(F.collect_set("rule_id")).alias("rules_broken"))
    out = per.join(broken, "outfit_id", "left")
    rb = F.coalesce(F.col("rules_broken"), F.array().cast("array<int>"))
    return out.select("outfit_id", "request_id", F.col("n_picks").cast("bigint"),
                      F.col("n_unknown").cast("bigint"), rb.alias("rules_broken"),
                      (F.size(rb) == 0).alias("compliant"))


# --- reference SQL ----------------------------------------------------------

_P = f"({prepared_sql()})"

ITEM_RULE_FLAGS_SQL = (
    "SELECT user_id, clothing_id, item_desc, context, r1, r2, r4, r5, r6, r7 FROM ("
    + item_flags_sql(f"(SELECT * FROM {_P} p CROSS JOIN (VALUES ('date'), ('office')) v(context))", "context")
    + ")")


RULE_FLAG_SUMMARY_SQL = (
    "WITH f AS (" + ITEM_RULE_FLAGS_SQL + "), r AS ("
    + " UNION ALL ".join(f"SELECT context, user_id, {i} AS rule_id, r{i} AS hit FROM f" for i in (1, 2, 4, 5, 6, 7))
    + ") SELECT context, CAST(rule_id AS INTEGER) AS rule_id, count(*) FILTER (WHERE hit) AS n_items, "
    "count(DISTINCT user_id) FILTER (WHERE hit) AS n_owners, "
    "CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share FROM r GROUP BY context, rule_id")


def _compliant_items_sql(context: str) -> str:
    flags = item_flags_sql(f"(SELECT *, '{context}' AS context FROM {_P} p)", "context")
    return f"(SELECT * FROM ({flags}) WHERE NOT (r1 OR r2 OR r4 OR r5 OR r6 OR r7))"


COMPLIANT_OUTFITS_WOMEN_OFFICE_SQL = outfit_sql("Women", "Formal", FIVE_SLOTS, True, items=_compliant_items_sql("office"))
COMPLIANT_OUTFITS_MEN_DATE_SQL = outfit_sql("Men", "Formal", FOUR_SLOTS, True, items=_compliant_items_sql("date"))
COMPLIANT_OUTFIT_COUNTS_SQL = (
    "WITH owners AS (SELECT DISTINCT user_id FROM garments), c AS ("
    f"SELECT 'women_office' AS setting, user_id, count(*) AS n FROM ({COMPLIANT_OUTFITS_WOMEN_OFFICE_SQL}) GROUP BY user_id "
    f"UNION ALL SELECT 'men_date', user_id, count(*) FROM ({COMPLIANT_OUTFITS_MEN_DATE_SQL}) GROUP BY user_id), "
    "s AS (SELECT * FROM (VALUES ('women_office'), ('men_date')) v(setting)) "
    "SELECT o.user_id, s.setting, CAST(coalesce(c.n, 0) AS DECIMAL(38,0)) AS n_outfits "
    "FROM owners o CROSS JOIN s LEFT JOIN c ON c.user_id = o.user_id AND c.setting = s.setting")


def audit_sql(picks: str, items: str, key: str = "outfit_id") -> str:
    """Rules broken per outfit of `picks` against `items`, as (key, rule_id)."""
    slot = norm_sql("m.slot")
    r = item_rules_sql("m.context", "m.item_occasion", slot, "m.subcategory", "m.material",
                       f"{norm_sql('m.context')} = 'office' OR {norm_sql('m.occasion')} = 'formal'")
    flags = ", ".join(f"bool_or({r[i]}) AS r{i}" for i in (1, 2, 4, 5, 6, 7))
    agg = (f"SELECT {key}, {flags}, "
           f"bool_or(coalesce({slot} = 'top' AND contains({norm_sql('m.subcategory')}, 'dress'), FALSE)) AS dress_top, "
           f"bool_or(coalesce({slot} = 'bottom', FALSE)) AS has_bottom, "
           f"bool_or(coalesce({norm_sql('m.gender')} = 'men', FALSE)) AS men, "
           f"bool_or(coalesce({norm_sql('m.gender')} = 'women', FALSE)) AS women "
           f"FROM (SELECT p.{key}, p.slot, p.context, p.occasion, g.gender, g.occassion AS item_occasion, "
           f"g.subcategory, g.material FROM {picks} p JOIN {items} g "
           f"ON g.user_id = p.user_id AND g.clothing_id = p.clothing_id) m GROUP BY {key}")
    conds = {1: "r1", 2: "r2", 3: "dress_top AND has_bottom", 4: "r4", 5: "r5", 6: "r6", 7: "r7", 8: "men AND women"}
    return (f"WITH a AS ({agg}) " + " UNION ALL ".join(
        f"SELECT {key}, CAST({i} AS INTEGER) AS rule_id FROM a WHERE {c}" for i, c in conds.items()))


AUDIT_OUTFITS_SQL = audit_sql("outfit_picks", "garments")

RULE_VIOLATION_SUMMARY_SQL = (
    f"WITH ctx AS (SELECT DISTINCT {norm_sql('context')} AS context, outfit_id FROM outfit_picks), "
    f"aud AS ({AUDIT_OUTFITS_SQL}), r AS (SELECT CAST(range AS INTEGER) AS rule_id FROM range(1, 9)) "
    "SELECT c.context, r.rule_id, count(*) AS n_outfits, count(a.outfit_id) AS n_violating, "
    "CAST(count(a.outfit_id) AS DOUBLE) / count(*) AS share "
    "FROM ctx c CROSS JOIN r LEFT JOIN aud a ON a.outfit_id = c.outfit_id AND a.rule_id = r.rule_id "
    "GROUP BY c.context, r.rule_id")

EVALUATE_LOGGED_OUTFITS_SQL = (
    "WITH known AS (SELECT DISTINCT user_id, clothing_id FROM garments WHERE clothing_id IS NOT NULL), "
    "pk AS (SELECT p.*, k.user_id IS NOT NULL AS known FROM outfit_picks p LEFT JOIN known k "
    "ON k.user_id = p.user_id AND k.clothing_id = p.clothing_id), "
    "o AS (SELECT outfit_id, min(request_id) AS request_id, count(DISTINCT slot) AS n_picks, "
    "count(*) FILTER (WHERE NOT known) AS n_unknown FROM pk GROUP BY outfit_id HAVING min(request_id) IS NOT NULL), "
    f"a AS (SELECT outfit_id, list_sort(list(DISTINCT rule_id)) AS rules FROM ({AUDIT_OUTFITS_SQL}) GROUP BY outfit_id) "
    "SELECT o.outfit_id, o.request_id, o.n_picks, o.n_unknown, coalesce(a.rules, CAST([] AS INTEGER[])) AS rules_broken, "
    "a.rules IS NULL AS compliant FROM o LEFT JOIN a USING (outfit_id)")
