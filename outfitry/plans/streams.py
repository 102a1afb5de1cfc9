"""Streaming jobs over the request and step-update tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.tables import table_path
from ..streaming import answers, replies
from .styling import SEED
from .wardrobe import prepared_items


def answer_requests_stream(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Answer requests as their files arrive; returns the answers so far.

    The sink and checkpoint live in a folder named after the source and
    seed under the shared folder, so a rerun resumes rather than repeats.
    """
    source = table_path(data_dir, "style_requests")
    base = job_dir(spark, "answer_requests_stream", source, seed)
    answers.run_answer_stream(spark, source, prepared_items(spark, data_dir), seed,
                              f"{base}/answers", f"{base}/checkpoint")
    return answers.answers_view(spark, f"{base}/answers")


def reply_chunks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit conversation messages as step updates arrive; returns the messages so far."""
    source = table_path(data_dir, "step_updates")
    base = job_dir(spark, "reply_chunks_stream", source)
    replies.run_reply_stream(spark, source, f"{base}/messages", f"{base}/checkpoint")
    return replies.messages_view(spark, f"{base}/messages")
