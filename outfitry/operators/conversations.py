"""Assistant conversation logs: prompts, loop status, messages and replies.

Logged rows with the same (conv_id, turn) or (conv_id, step) are copies.
Where a conversation is gathered anyway (the prompt of one conversation is
one row), copies are dropped by collecting a set, so dedup and grouping
share one shuffle; message numbering gathers nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SYSTEM_PROMPT = "Use tools to retrieve all information needed."


def build_prompts(turns: DataFrame, system_prompt: str | None = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Each conversation's messages in turn order, with the system prompt first
    when it is non-empty (even if the conversation already has one)."""
    per = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "content"))).alias("_t"))
    msgs = F.transform("_t", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    if system_prompt:
        msgs = F.concat(F.array(F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content"))), msgs)
    return per.select("conv_id", msgs.alias("messages")).withColumn("n_messages", F.size("messages").cast("int"))


def _length(items: str | Column) -> Column:
    """Entries of an array, 0 for null (where size() gives -1 or null, by session setting)."""
    items = F.col(items) if isinstance(items, str) else items
    return F.when(items.isNotNull(), F.size(items)).otherwise(0)


def _status(tool_calls: Column) -> Column:
    return F.when(_length(tool_calls) > 0, F.lit("continue")).otherwise(F.lit("end"))


def conversation_status(turns: DataFrame) -> DataFrame:
    """'continue' if the last turn names a tool, else 'end'."""
    per = turns.groupBy("conv_id").agg(F.max("turn").alias("last_turn"), F.max_by("tool_calls", "turn").alias("_tc"))
    return per.select("conv_id", "last_turn", _status(F.col("_tc")).alias("status"))


def flatten_messages(updates: DataFrame) -> DataFrame:
    """One row per logged message, numbered per conversation in step order
    and list order; empty or null lists add nothing.

    Messages are never gathered per conversation: each step's position is
    the message count of the conversation's earlier steps, summed over a
    table of one row per step and joined back.
    """
    steps = updates.dropDuplicates(["conv_id", "step"])
    sizes = steps.select("conv_id", "step", _length("messages").alias("_n")).where("_n > 0")
    before = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("conv_id", "step", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    msgs = steps.select("conv_id", "step", F.posexplode("messages").alias("pos", "m"))
    out = msgs.join(offsets, ["conv_id", "step"])
    return out.select("conv_id", (F.col("_off") + F.col("pos")).cast("bigint").alias("seq"), "step",
                      F.col("pos").cast("int").alias("pos"), "m.role", "m.content")


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one valid JSON object, with nothing after it.

    The parser stops at the end of the first value, so the text is read inside
    two wrappers: no trailing text can close both and leave them valid. These
    accept single quotes and raw line breaks in strings, so a strict parser has
    to find no fault either.
    """
    inside_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    inside_object = F.get_json_object(F.concat(F.lit('{"b":'), body, F.lit(',"end":1}')), "$.end") == "1"
    strict = F.from_json(body, "fault string", {"columnNameOfCorruptRecord": "fault", "allowSingleQuotes": "false"})
    return F.coalesce(body.rlike(r"\A[ \t\r\n]*\{") & inside_array & inside_object & strict["fault"].isNull(), F.lit(False))


def extract_replies(completions: DataFrame) -> DataFrame:
    """The first choice's message text of each logged model response.

    `parsed` requires the whole body to be one valid JSON object (nothing
    after it; repeated keys are valid); `reply` is null unless that content is a
    JSON string.
    """
    parsed = is_json_object(F.col("body"))
    message = F.from_json(F.get_json_object("body", "$.choices[0].message"), "content variant")
    is_string = F.schema_of_variant(message["content"]) == "STRING"
    reply = F.when(parsed & is_string, F.get_json_object("body", "$.choices[0].message.content"))
    return completions.select("conv_id", "turn", parsed.alias("parsed"), reply.alias("reply"))


def tool_call_counts(turns: DataFrame) -> DataFrame:
    """Per tool name: calls, turns naming it and conversations."""
    calls = turns.select("conv_id", "turn", F.posexplode("tool_calls").alias("pos", "tool")) \
        .where(F.col("tool").isNotNull()).distinct()
    per_turn = calls.groupBy("tool", "conv_id", "turn").agg(F.count(F.lit(1)).alias("n"))
    per_conv = per_turn.groupBy("tool", "conv_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("t"))
    return per_conv.groupBy("tool").agg(F.sum("n").cast("bigint").alias("n_calls"),
                                        F.sum("t").cast("bigint").alias("n_turns"),
                                        F.count(F.lit(1)).alias("n_conversations"))


def conversation_summary(turns: DataFrame) -> DataFrame:
    """Per conversation: turns, tool calls, first and last role, gaps, status."""
    t = turns.dropDuplicates(["conv_id", "turn"])
    per = t.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sum(_length("tool_calls")).cast("bigint").alias("n_tool_calls"),
        F.min_by("role", "turn").alias("first_role"), F.max_by("role", "turn").alias("last_role"),
        F.min("turn").alias("_lo"), F.max("turn").alias("_hi"), F.max_by("tool_calls", "turn").alias("_tc"))
    gaps = ~((F.col("_lo") == 0) & (F.col("_hi") == F.col("n_turns") - 1))
    return per.select("conv_id", "n_turns", "n_tool_calls", "first_role", "last_role", gaps.alias("has_gaps"),
                      _status(F.col("_tc")).alias("status"))
