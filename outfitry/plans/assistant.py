"""Jobs that hold the assistant's logs against what requests ask for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_outer_space
from ..operators import conversations as C
from ..operators import requests as Q
from ..operators.mentions import find_phrases, plain
from ..operators.tool_learning import is_held_out, learn_tools, predict_tools
from ..session import materialize, shared_dir
from ..sources.catalog import publish_table
from ..sources.tables import read_table
from .styling import NAMESPACE, SEED, route_requests
from .wardrobe import prepared_items


def tool_choices(decisions: DataFrame, routed: DataFrame) -> DataFrame:
    """Per request with logged decisions: the tool it asks for, the one chosen first, and the later ones.

    Rows with equal request_id and step are copies. Tool names lose outer white
    space and are lower-cased; null means that no function was called.
    """
    steps = decisions.dropDuplicates(["request_id", "step"]).withColumn("tool", F.lower(strip_outer_space("tool")))
    per = steps.groupBy("request_id").agg(
        F.min("step").alias("first_step"), F.min_by(F.struct("tool", "arguments"), "step").alias("choice"),
        F.collect_set(F.struct("step", "tool")).alias("steps"))
    later = F.exists("steps", lambda s: (s["step"] > F.col("first_step")) & (s["tool"] == F.col("routed_tool")))
    return (per.join(routed.select("request_id", F.col("tool").alias("routed_tool")), "request_id", "left")
            .select("request_id", "routed_tool", F.col("choice.tool").alias("chosen_tool"), "choice.arguments",
                    F.coalesce(later, F.lit(False)).alias("later")))


def compare_tool_choices(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """How often the language model chose the outfit function a request asks for, and which it confuses.

    The requests on which the two differ are published as `tool_choice_differences`.
    """
    choices = materialize(tool_choices(read_table(spark, data_dir, "model_decisions"), route_requests(spark, data_dir)))
    differ = choices.where(~F.col("routed_tool").eqNullSafe(F.col("chosen_tool")))
    publish_table(differ.drop("later"), namespace, "tool_choice_differences")
    pairs = choices.groupBy("routed_tool", "chosen_tool").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("later"), 1)).alias("n_later"))
    of_tool = F.sum("n_requests").over(Window.partitionBy("routed_tool"))
    return pairs.select("routed_tool", "chosen_tool", "n_requests", "n_later", (F.col("n_requests") / of_tool).alias("share"),
                        F.coalesce(F.col("routed_tool") == F.col("chosen_tool"), F.lit(False)).alias("agrees"))


NEED = ["user_id", "gender", "occasion", "context", "dress_only"]


def find_gaps(routed: DataFrame, items: DataFrame) -> DataFrame:
    """Slots for which requesters own nothing that suits what they ask for.

    Requests that ask the same of the same wardrobe form one need. Without a
    gender, a slot counts as filled if either men's or women's items fill it.
    """
    needs = routed.where("user_id is not null").groupBy(*NEED).agg(F.count(F.lit(1)).alias("n_requests"))
    dress = F.col("dress_only")
    for_women = (F.col("gender") == "Women") | (F.col("gender").isNull() & dress)
    slots = F.concat(F.array(F.lit("top"), F.lit("footwear"), F.lit("accessory")),
                     F.when(dress, F.array().cast("array<string>")).otherwise(F.array(F.lit("bottom"))),
                     F.when(for_women, F.array(F.lit("bag"))).otherwise(F.array().cast("array<string>")))
    genders = (F.when(F.col("gender").isNotNull(), F.array("gender")).when(dress, F.array(F.lit("Women")))
               .otherwise(F.array(F.lit("Men"), F.lit("Women"))))
    wanted = (needs.withColumn("slot", F.explode(slots)).withColumn("a_gender", F.explode(genders))
              .withColumn("p_occ", F.coalesce("occasion", F.lit(""))).withColumn("p_ctx", F.coalesce("context", F.lit("")))
              .withColumn("p_dress", (F.col("slot") == "top") & dress))
    filled = Q.filled_slots(Q.candidates(items)).withColumn("filled", F.lit(1))
    gaps = (wanted.join(filled, [*Q.PROFILE, "slot", "p_dress"], "left").groupBy(*NEED, "slot", "n_requests")
            .agg(F.max("filled").alias("filled")).where("filled is null"))
    slot_of = F.create_map(*(F.lit(x) for slot, category in Q.ANSWER_SLOTS for x in (category, slot)))
    owned = (items.where("clothing_id <> '000'").groupBy("user_id", slot_of[F.col("category")].alias("slot"))
             .agg(F.count_distinct("clothing_id").alias("n_items")).where("slot is not null"))
    return gaps.join(owned, ["user_id", "slot"], "left").select(
        *NEED, "slot", "n_requests", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"))


def wardrobe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outfit slots that owners cannot fill for what they ask for."""
    return find_gaps(route_requests(spark, data_dir), prepared_items(spark, data_dir))


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that was logged about each request: route, functions called, status, reply and proposed outfits."""
    read = lambda name: read_table(spark, data_dir, name)
    by_id = F.col("conv_id").alias("request_id")
    turns = read("chat_turns")
    called = F.filter(F.flatten(F.transform(F.array_sort(F.collect_set(
        F.when(F.col("tool_calls").isNotNull(), F.struct("turn", "tool_calls")))), lambda t: t["tool_calls"])), lambda t: t.isNotNull())
    tools = turns.groupBy(by_id).agg(called.alias("called_tools"))
    status = C.conversation_status(turns).select(by_id, "status")
    messages = C.flatten_messages(read("step_updates")).groupBy(by_id).agg(F.count(F.lit(1)).alias("n_messages"))
    # The updates' own ids count too, when none of their steps has a message.
    updated = read("step_updates").select(by_id).distinct()
    replies = C.extract_replies(read("completions"))
    best = F.min(F.when(F.col("reply").isNotNull(), F.struct((-F.col("turn")).alias("t"), "reply")))
    completions = replies.groupBy(by_id).agg(F.count(F.lit(1)).alias("n_completions"), best["reply"].alias("reply"))
    outfits = read("outfit_picks").where("request_id is not null").groupBy("request_id").agg(
        F.array_sort(F.collect_set("outfit_id")).alias("outfit_ids"))
    trace = route_requests(spark, data_dir).select("request_id", "ts", "user_id", "request", "tool")
    for part in (tools, status, messages, updated, completions, outfits):
        trace = trace.join(part, "request_id", "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return trace.where("request_id is not null").select(
        "request_id", "ts", "user_id", "request", "tool", F.coalesce("called_tools", F.array().cast("array<string>")).alias("called_tools"),
        "status", count("n_messages"), count("n_completions"), "reply",
        F.coalesce("outfit_ids", F.array().cast("array<bigint>")).alias("outfit_ids"))


def check_reply_garments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garments that the assistant's replies name, and whether the requester owns them.

    A garment's name is its colour and kind, such as 'navy blazer'.
    """
    colour, kind = strip_outer_space("subcolor"), strip_outer_space("subcategory")
    owned = (prepared_items(spark, data_dir).where((colour != "") & (kind != ""))
             .select("user_id", plain(F.concat_ws(" ", colour, kind)).alias("item")).distinct())
    owned = materialize(owned)
    # Equal replies of a conversation are read once; their text is not carried along.
    replies = (C.extract_replies(read_table(spark, data_dir, "completions")).where("reply is not null")
               .groupBy("conv_id", "reply").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("reply_key", F.md5("reply")))
    mentioned = (find_phrases(replies, owned.select("item").distinct(), ["conv_id", "reply_key", "n"], "reply")
                 .distinct().groupBy("conv_id", F.col("phrase").alias("item")).agg(F.sum("n").alias("n_replies")))
    users = route_requests(spark, data_dir).select(F.col("request_id").alias("conv_id"), "user_id")
    return (mentioned.join(users, "conv_id", "left").join(owned.withColumn("owned", F.lit(True)), ["user_id", "item"], "left")
            .select("conv_id", "user_id", "item", "n_replies", F.coalesce("owned", F.lit(False)).alias("owned")))


def learn_tool_choices(spark: SparkSession, data_dir: str, seed: int = SEED, namespace: str = NAMESPACE) -> DataFrame:
    """The outfit function that the language model would choose for every request, learned from its logged choices.

    The model is saved in the shared folder. Its path, its accuracy on held-out requests and
    that of the commonest function are published as `tool_choice_model`.
    """
    routed = materialize(route_requests(spark, data_dir).select("request_id", "request"))
    chosen = (tool_choices(read_table(spark, data_dir, "model_decisions"), routed.withColumn("tool", F.lit(None).cast("string")))
              .where("chosen_tool is not null").select("request_id", F.col("chosen_tool").alias("tool")))
    choices = materialize(routed.join(chosen, "request_id"))
    learned = learn_tools(choices, seed)
    if learned is None:
        return routed.select("request_id", F.lit(None).cast("string").alias("tool"), F.lit(False).alias("held_out"))
    path = f"{shared_dir(spark)}/models/tool_choices/{uuid.uuid4().hex}"
    learned.model.save(path)
    report = [(path, learned.n_learned, learned.n_held_out, learned.accuracy, learned.commonest_accuracy)]
    publish_table(spark.createDataFrame(report, "path string, n_learned long, n_held_out long, accuracy double, "
                                                "commonest_accuracy double"), namespace, "tool_choice_model")
    with_choice = choices.select("request_id", (is_held_out(seed) & F.lit(learned.n_held_out > 0)).alias("held_out"))
    return (predict_tools(learned.model, routed).join(with_choice, "request_id", "left")
            .select("request_id", "tool", F.coalesce("held_out", F.lit(False)).alias("held_out")))
