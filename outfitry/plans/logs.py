"""Assistant-log jobs: prompts, loop status, messages, replies and tool use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import conversations as C
from ..sources.tables import read_table


def build_prompts(spark: SparkSession, data_dir: str, system_prompt: str | None = C.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Each logged conversation as the ordered message list sent to the model."""
    return C.build_prompts(read_table(spark, data_dir, "chat_turns"), system_prompt)


def conversation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each conversation's loop continues to a tool call or ends."""
    return C.conversation_status(read_table(spark, data_dir, "chat_turns"))


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step message lists flattened into one ordered sequence per conversation."""
    return C.flatten_messages(read_table(spark, data_dir, "step_updates"))


def extract_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply text of each logged model response."""
    return C.extract_replies(read_table(spark, data_dir, "completions"))


def tool_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tool was called over all logged conversations."""
    return C.tool_call_counts(read_table(spark, data_dir, "chat_turns"))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, tool use, gaps and final status of each conversation."""
    return C.conversation_summary(read_table(spark, data_dir, "chat_turns"))


_DEDUP_TURNS = "(SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns ORDER BY conv_id, turn)"

BUILD_PROMPTS_SQL = f"""
SELECT conv_id, list_concat([{{'role': 'system', 'content': '{C.DEFAULT_SYSTEM_PROMPT}'}}],
         list({{'role': role, 'content': content}} ORDER BY turn)) AS messages,
       CAST(count(*) + 1 AS INTEGER) AS n_messages
FROM {_DEDUP_TURNS} GROUP BY conv_id
"""

CONVERSATION_STATUS_SQL = f"""
SELECT conv_id, max(turn) AS last_turn,
  CASE WHEN coalesce(len(arg_max_null(tool_calls, turn)), 0) > 0 THEN 'continue' ELSE 'end' END AS status
FROM {_DEDUP_TURNS} GROUP BY conv_id
"""

FLATTEN_MESSAGES_SQL = """
WITH s AS (SELECT DISTINCT ON (conv_id, step) * FROM step_updates ORDER BY conv_id, step),
m AS (SELECT conv_id, step, CAST(i - 1 AS INTEGER) AS pos, messages[i].role AS role, messages[i].content AS content
      FROM s, range(1, coalesce(len(messages), 0) + 1) t(i))
SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY step, pos) - 1 AS seq, step, pos, role, content FROM m
"""

EXTRACT_REPLIES_SQL = """
WITH v AS (SELECT conv_id, turn, CASE WHEN json_valid(body) THEN body END AS b FROM completions),
o AS (SELECT conv_id, turn, CASE WHEN json_type(b) = 'OBJECT' THEN b END AS j FROM v)
SELECT conv_id, turn, j IS NOT NULL AS parsed,
  CASE WHEN json_type(j, '$.choices[0].message.content') = 'VARCHAR'
       THEN json_extract_string(j, '$.choices[0].message.content') END AS reply
FROM o
"""

TOOL_CALL_COUNTS_SQL = f"""
WITH c AS (SELECT conv_id, turn, tool_calls[i] AS tool FROM {_DEDUP_TURNS}, range(1, coalesce(len(tool_calls), 0) + 1) t(i))
SELECT tool, count(*) AS n_calls, count(DISTINCT (conv_id, turn)) AS n_turns, count(DISTINCT conv_id) AS n_conversations
FROM c WHERE tool IS NOT NULL GROUP BY tool
"""

CONVERSATION_SUMMARY_SQL = f"""
SELECT conv_id, count(*) AS n_turns, CAST(sum(coalesce(len(tool_calls), 0)) AS BIGINT) AS n_tool_calls,
  arg_min(role, turn) AS first_role, arg_max(role, turn) AS last_role,
  NOT (min(turn) = 0 AND max(turn) = count(*) - 1) AS has_gaps,
  CASE WHEN coalesce(len(arg_max_null(tool_calls, turn)), 0) > 0 THEN 'continue' ELSE 'end' END AS status
FROM {_DEDUP_TURNS} GROUP BY conv_id
"""
