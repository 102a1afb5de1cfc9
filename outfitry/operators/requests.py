"""Styling requests: routing, answering and request-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.keys import seeded_key
from ..functions.text import contains_any, has_word, is_dress, norm

ANSWER_SLOTS = (("top", "Top"), ("bottom", "Bottom"), ("footwear", "Footwear"),
                ("accessory", "Accessories"), ("bag", "Bag"))
ANSWER_COLUMNS = ("request_id", "user_id", "gender", "answered",
                  "top_id", "top", "bottom_id", "bottom", "footwear_id", "footwear",
                  "accessory_id", "accessory", "bag_id", "bag")


def first_sent(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest ts, then the smallest text
    (nulls first), so resends collapse onto the original."""
    best = requests.groupBy("request_id").agg(
        F.min(F.struct("ts", "request", "user_id", "channel")).alias("r"))
    return best.select("request_id", "r.ts", "r.user_id", "r.request", "r.channel")


def route(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gender, occasion, setting, dress wish and outfit preset of each text; columns of `keep` follow.

    Words are maximal runs of ASCII letters of the lower-cased text, so
    'women' never matches 'men', 'update' never 'date', 'address' never
    'dress'. An office or date setting implies a formal occasion.
    """
    text = F.col("request")
    gender = (F.when(has_word(text, ["women", "woman"]), F.lit("Women"))
              .when(has_word(text, ["men", "man"]), F.lit("Men")))
    context = (F.when(has_word(text, ["office", "professional"]), F.lit("office"))
               .when(has_word(text, ["date"]), F.lit("date")))
    occasion = (F.when(context.isNotNull() | has_word(text, ["formal"]), F.lit("Formal"))
                .when(has_word(text, ["casual"]), F.lit("Casual")))
    tool = F.when(gender.isNull(), F.lit("all_outfits_by_owner")).otherwise(
        F.concat(F.lower(gender), F.lit("_"), F.coalesce(F.lower(occasion), F.lit("all")), F.lit("_outfits")))
    return requests.select("request_id", "ts", "user_id", "request", gender.alias("gender"),
                           occasion.alias("occasion"), context.alias("context"),
                           has_word(text, ["dress", "dresses"]).alias("dress_only"), tool.alias("tool"), *keep)


def route_requests(requests: DataFrame) -> DataFrame:
    return route(first_sent(requests))


# Every route an answer can take: the answer gender, then the routed
# occasion and setting ('' for none); a setting always implies Formal.
ROUTE_PROFILES = tuple((g, occ, ctx) for g in ("Men", "Women")
                       for occ, ctx in (("", ""), ("Casual", ""), ("Formal", ""), ("Formal", "office"),
                                        ("Formal", "date")))
PROFILE = ["user_id", "a_gender", "p_occ", "p_ctx"]


def answer_gender(seed: int) -> F.Column:
    """The routed gender; if none, Women for a dress wish, else a seeded coin."""
    coin = F.when(F.pmod(seeded_key(seed, F.col("request_id"), F.lit("gender")), F.lit(2)) == 0,
                  F.lit("Men")).otherwise(F.lit("Women"))
    return F.coalesce(F.col("gender"), F.when(F.col("dress_only"), F.lit("Women")).otherwise(coin))


def _eligible(gender: str, occasion: str, context: str) -> F.Column:
    """Whether an item id may fill its slot (column `slot`) for one route
    profile, from the per-id traits (all_: true for every row of the id;
    any_: true for some row). Profile values are literals."""
    slot = F.col("slot")
    cond = F.col(f"all_{gender.lower()}")
    if occasion:
        cond = cond & F.col(f"all_{occasion.lower()}")
    if context in ("date", "office"):
        cond = cond & ~F.col("any_not_formal")
    if context == "office":
        cond = cond & ~((slot == "footwear") & (F.col("any_stiletto_pump") | F.col("any_sneaker")))
        cond = cond & ~((slot == "accessory") & F.col("any_hat"))
    if context == "office" or occasion == "Formal":
        cond = cond & ~((slot == "bottom") & F.col("any_denim_pants"))
    if gender != "Women":
        cond = cond & (slot != "bag")
    return F.coalesce(cond, F.lit(False))


def candidates(items: DataFrame) -> DataFrame:
    """One row per owner and route profile, with an array of the eligible items of each slot.

    An id is eligible for a slot when every prepared row of it has exactly
    the slot's category, the answer gender or 'Unisex', the routed occasion
    when set, and breaks none of the item rules in the routed setting. Tops
    whose every row names a dress also form `dress_top`, for requests that want a
    dress. One aggregation per item id gathers a few traits; the
    ten fixed route profiles are then evaluated on them, so the work is
    linear in the wardrobe and independent of the requests.
    """
    # Normalised text is computed once per row, before the aggregation.
    rows = items.where(F.col("clothing_id") != "000").select(
        "user_id", "clothing_id", "gender", "occassion", "category", "item_desc",
        norm(F.col("subcategory")).alias("sub_n"), norm(F.col("material")).alias("mat_n"),
        norm(F.col("occassion")).alias("occ_n"))
    sub, mat = F.col("sub_n"), F.col("mat_n")
    g, occ = F.col("gender"), F.col("occassion")
    denim = contains_any(sub, ["jeans"]) | (contains_any(sub, ["pants"])
                                            & (contains_any(sub, ["denim"]) | contains_any(mat, ["denim"])))
    per_id = rows.groupBy("user_id", "clothing_id").agg(
        F.min("category").alias("_cmin"), F.max("category").alias("_cmax"),
        F.bool_and(g.isin("Men", "Unisex")).alias("all_men"),
        F.bool_and(g.isin("Women", "Unisex")).alias("all_women"),
        F.bool_and(occ == "Formal").alias("all_formal"), F.bool_and(occ == "Casual").alias("all_casual"),
        F.bool_or((F.col("occ_n") != "") & (F.col("occ_n") != "formal")).alias("any_not_formal"),
        F.bool_or(contains_any(sub, ["stiletto", "pump"])).alias("any_stiletto_pump"),
        F.bool_or(contains_any(sub, ["sneaker", "rubber shoe"])).alias("any_sneaker"),
        F.bool_or(denim).alias("any_denim_pants"),
        F.bool_or(R.is_hat_or_cap(sub)).alias("any_hat"),
        F.bool_and(is_dress("item_desc")).alias("all_dress"),
        F.max(F.when(is_dress("item_desc"), F.col("item_desc"))).alias("dress_desc"),
        F.max("item_desc").alias("any_desc"))
    one_category = F.when(F.col("_cmin") == F.col("_cmax"), F.col("_cmin"))
    slot_of = F.lit(None).cast("string")
    for slot, cat in ANSWER_SLOTS:
        slot_of = F.when(one_category == cat, F.lit(slot)).otherwise(slot_of)
    per_id = per_id.withColumn("slot", slot_of).where(F.col("slot").isNotNull())
    entries = [F.struct(F.lit(g).alias("a_gender"), F.lit(o).alias("p_occ"), F.lit(c).alias("p_ctx"),
                        _eligible(g, o, c).alias("ok")) for g, o, c in ROUTE_PROFILES]
    fits = per_id.select("user_id", "clothing_id", "slot", "all_dress", "dress_desc", "any_desc",
                         F.explode(F.filter(F.array(*entries), lambda e: e["ok"])).alias("e"))
    # Items are in a seeded-looking order that depends on nothing but their ids.
    entry = F.struct(F.xxhash64("user_id", "clothing_id").alias("order"), F.col("clothing_id").alias("id"),
                     F.coalesce("dress_desc", "any_desc").alias("d"), F.col("dress_desc").isNotNull().alias("names_dress"),
                     F.col("all_dress").alias("is_dress"))
    lists = fits.groupBy("user_id", *(F.col(f"e.{c}").alias(c) for c in PROFILE[1:])).agg(*(
        F.array_sort(F.collect_list(F.when(F.col("slot") == s, entry))).alias(s) for s, _ in ANSWER_SLOTS))
    return lists.withColumn("dress_top", F.filter("top", lambda item: item["is_dress"]))


def filled_slots(lists: DataFrame) -> DataFrame:
    """(profile, slot, p_dress) for each slot that has a candidate; `p_dress` marks tops that are dresses."""
    slots = [(s, s, False) for s, _ in ANSWER_SLOTS] + [("dress_top", "top", True)]
    filled = F.array(*(F.struct(F.lit(slot).alias("slot"), F.lit(dress).alias("p_dress"), (F.size(column) > 0).alias("any"))
                       for column, slot, dress in slots))
    return lists.select(*PROFILE, F.explode(F.filter(filled, lambda f: f["any"])).alias("f")).select(*PROFILE, "f.slot", "f.p_dress")


def answer(routed: DataFrame, items: DataFrame, seed: int, cand: DataFrame | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One outfit per routed request from the requester's own items.

    Each slot takes candidate number hash(seed, request, slot) mod n of the owner's
    list for the route, so a request meets one row and none of the other items. `cand`, the
    candidate lists of `items`, may be passed in when several calls share one
    wardrobe. Returns the answer columns plus the route and the columns of `keep`.
    """
    # Requests without a user each get a key of their own, so they do not meet in one task.
    owner = F.coalesce("user_id", F.concat(F.lit("\0"), F.col("request_id")))
    req = (routed.withColumn("owner", owner).withColumn("a_gender", answer_gender(seed))
           .withColumn("p_occ", F.coalesce(F.col("occasion"), F.lit("")))
           .withColumn("p_ctx", F.coalesce(F.col("context"), F.lit(""))))
    lists = (candidates(items) if cand is None else cand).withColumnRenamed("user_id", "owner")

    def pick(slot: str) -> F.Column:
        among = F.when(F.col("dress_only"), F.col("dress_top")).otherwise(F.col("top")) if slot == "top" else F.col(slot)
        number = F.pmod(seeded_key(seed, F.col("request_id"), F.lit(slot)), F.nullif(F.size(among), F.lit(0)))
        return F.get(among, number.cast("int"))

    out = req.join(lists, ["owner", *PROFILE[1:]], "left").select(
        *req.columns, *(pick(s).alias(s) for s, _ in ANSWER_SLOTS))
    dress_top = F.coalesce(F.col("top.names_dress"), F.lit(False))
    cols = {}
    for s, _ in ANSWER_SLOTS:
        cid, d = F.col(f"{s}.id"), F.col(f"{s}.d")
        if s == "bottom":
            cid = F.when(~dress_top, cid)
            d = F.when(~dress_top, d)
        cols[f"{s}_id"], cols[s] = cid, d
    answered = F.lit(False)
    for s, _ in ANSWER_SLOTS:
        answered = answered | cols[f"{s}_id"].isNotNull()
    return out.select("request_id", "user_id", F.col("a_gender").alias("gender"), answered.alias("answered"),
                      *[cols[c].alias(c) for c in ANSWER_COLUMNS[4:]],
                      "ts", "occasion", "context", "tool", *keep)


def answer_picks(answers: DataFrame) -> DataFrame:
    """Answers as one pick row per filled slot, for the outfit audit."""
    picks = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"{s}_id").alias("clothing_id")) for s, _ in ANSWER_SLOTS])
    return (answers.select("request_id", "user_id", "context", "occasion", F.explode(picks).alias("p"))
            .select("request_id", "user_id", "context", "occasion", "p.slot", "p.clothing_id")
            .where(F.col("clothing_id").isNotNull()))


def unanswered(answers: DataFrame, garments: DataFrame) -> DataFrame:
    """Requests without an outfit and why: no_user, no_wardrobe or no_candidates."""
    owners = garments.select("user_id").distinct().withColumn("_has", F.lit(True))
    # Requests without a user each get a key of their own, so they do not meet in one task.
    key = F.coalesce("user_id", F.concat(F.lit("\0"), F.col("request_id")))
    a = answers.where(~F.col("answered")).withColumn("_key", key).join(owners.withColumnRenamed("user_id", "_key"), "_key", "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("no_user"))
              .when(F.col("_has").isNull(), F.lit("no_wardrobe")).otherwise(F.lit("no_candidates")))
    return a.select("request_id", "user_id", reason.alias("reason"))


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Resent request ids: exact repeats versus resends with other time or text."""
    versions = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("request_id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("request").alias("_texts"), F.max(F.col("request").isNull().cast("int")).alias("_null"))
    return per.where(F.col("n_rows") >= 2).select(
        "request_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"), "first_ts", "last_ts",
        ((F.col("_texts") + F.col("_null")) > 1).alias("changed_text"))
