"""Learning from logged decisions which outfit function a request text leads to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import seeded_key

FEATURES = 1 << 14
HELD_OUT = 5  # one request in so many is kept out of learning


@dataclass(frozen=True)
class ToolModel:
    """A fitted classifier and how well it does on requests that it didn't learn from.

    `commonest_accuracy` is what always giving the commonest function would reach there.
    """
    model: PipelineModel
    n_learned: int
    n_held_out: int
    accuracy: float | None
    commonest_accuracy: float | None


def is_held_out(seed: int) -> Column:
    return F.pmod(seeded_key(seed, F.col("request_id"), F.lit("held out")), F.lit(HELD_OUT)) == 0


def with_words(requests: DataFrame) -> DataFrame:
    """Adds `words`: the lower-cased words of the request and its pairs of adjacent words. Null and empty texts have none."""
    words = F.regexp_extract_all(F.lower(F.coalesce("request", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return requests.withColumn("w", words).withColumn("words", F.array_distinct(F.concat("w", pairs))).drop("w")


def learn_tools(choices: DataFrame, seed: int) -> ToolModel | None:
    """A model of `tool` by `request` from rows of (request_id, request, tool); None without any.

    Counts of equal texts are learned together, so the work after the first
    aggregation grows with the different texts. All counts are whole numbers, so
    the same rows give the same model on any cluster.
    """
    counted = with_words(choices.groupBy("request", "tool", is_held_out(seed).alias("held_out")).count())
    counted = counted.withColumn("n", F.col("count").cast("double"))
    if counted.where("not held_out").isEmpty():
        counted = counted.withColumn("held_out", F.lit(False))  # so few choices that all of them were drawn
    learned = counted.where("not held_out")
    tools = [r["tool"] for r in learned.groupBy("tool").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "tool").collect()]
    if not tools:
        return None
    learned = learned.withColumn("label", F.array_position(F.lit(tools), F.col("tool")).cast("double") - 1)
    stages = [HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
              NaiveBayes(weightCol="n", predictionCol="class")]
    stages.append(IndexToString(inputCol="class", outputCol="predicted", labels=tools))
    model = Pipeline(stages=stages).fit(learned)

    tested = model.transform(counted.where("held_out")).groupBy().agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("predicted") == F.col("tool"), F.col("count"))).alias("right"),
        F.sum(F.when(F.col("tool") == tools[0], F.col("count"))).alias("commonest")).first()
    share = lambda hits: (hits or 0) / tested["n"] if tested["n"] else None
    return ToolModel(model, learned.agg(F.sum("count")).first()[0], tested["n"] or 0, share(tested["right"]), share(tested["commonest"]))


def predict_tools(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """`requests` with `tool`, the function that the model expects for the text."""
    kept = [c for c in requests.columns if c != "tool"]
    return model.transform(with_words(requests.select(*kept))).select(*kept, F.col("predicted").alias("tool"))
