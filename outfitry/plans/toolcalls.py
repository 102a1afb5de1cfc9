"""Running the function calls that the language model logged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_outer_space
from ..operators.conversations import is_json_object
from ..operators.products import FIVE_SLOTS, PRESETS
from ..operators.sampling import SUGGESTION_COLUMNS, random_pick
from ..session import materialize
from ..sources.catalog import publish_parts
from ..sources.tables import read_table
from .outfits import OUTFIT_COUNTS_BY_OWNER_SQL
from .sqlfunctions import call_for_owners, publish_outfit_functions
from .styling import ROUTE_REQUESTS_SQL, SEED, route_requests
from .wardrobe import NAMESPACE

STYLE = "style_by_occasion"
RESULTS = "tool_results"


def check_calls(decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Each logged call with its requester, whether it can run, and the occasion it asks for.

    Rows with equal request_id and step are copies. The style function needs a JSON object with
    `p_occasion`, a text or null; the outfit functions ignore their arguments.
    """
    calls = decisions.dropDuplicates(["request_id", "step"]).withColumn("tool", F.lower(strip_outer_space("tool")))
    # Repeated names make the parser give null.
    given = F.try_parse_json("arguments")
    kind = F.schema_of_variant(F.try_variant_get(given, "$.p_occasion", "variant"))
    usable = F.coalesce(is_json_object(F.col("arguments")) & kind.isin("STRING", "VOID"), F.lit(False))
    status = (F.when(F.col("tool").isNull(), F.lit("no_call"))
              .when(~F.col("tool").isin(STYLE, *(p.name for p in PRESETS)), F.lit("unknown_tool"))
              .when((F.col("tool") == STYLE) & ~usable, F.lit("bad_arguments"))
              .when(F.col("user_id").isNull(), F.lit("no_user")).otherwise(F.lit("ok")))
    occasion = F.when((F.col("tool") == STYLE) & usable, F.try_variant_get(given, "$.p_occasion", "string"))
    return calls.join(users.select("request_id", "user_id"), "request_id", "left").select(
        "request_id", "step", "user_id", "tool", status.alias("status"), occasion.alias("p_occasion"))


def suggest_styles(garments: DataFrame, asked: DataFrame, seed: int) -> DataFrame:
    """One random top and bottom for each (user_id, p_occasion) of `asked`; a null occasion means any."""
    tops_and_bottoms = garments.where(F.col("category").isin("Top", "Bottom"))
    fits = F.col("p_occasion").isNull() | (F.col("p_occasion") == F.col("occassion"))
    fields = [c for c in SUGGESTION_COLUMNS if c != "category"]
    return random_pick(tops_and_bottoms.join(asked, "user_id").where(fits), seed, ["user_id", "category"], fields, apart=["p_occasion"])


def run_tool_calls(spark: SparkSession, data_dir: str, seed: int = SEED, namespace: str = NAMESPACE) -> DataFrame:
    """Every logged function call with how many rows it returns for the requester, or why it fails.

    The rows themselves are published as `tool_results`, once for each owner, function and occasion.
    """
    publish_outfit_functions(spark, data_dir, namespace, seed)
    calls = materialize(check_calls(read_table(spark, data_dir, "model_decisions"), route_requests(spark, data_dir)))
    asked = materialize(calls.where("status = 'ok'").select("user_id", "tool", "p_occasion").distinct())
    of_tool = lambda name: asked.where(F.col("tool") == name)
    returned = {p.name: call_for_owners(spark, namespace, p, of_tool(p.name).select("user_id")).select("user_id", *p.slots)
                for p in PRESETS}
    returned[STYLE] = suggest_styles(read_table(spark, data_dir, "garments"), of_tool(STYLE).drop("tool"), seed)
    results = publish_parts(returned, namespace, RESULTS, "tool", ["user_id", "tool", "p_occasion", *FIVE_SLOTS, *SUGGESTION_COLUMNS])

    # Counted function by function, which reads no column but the owner's (and the occasion's).
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        rows.groupBy(*(c for c in ("user_id", "p_occasion") if c in rows.columns)).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("tool", F.lit(name)) for name, rows in results.items()))
    counts = counts.select(F.col("user_id").alias("c_user"), F.col("tool").alias("c_tool"), F.col("p_occasion").alias("c_occasion"), "n")
    same = ((F.col("status") == "ok") & (F.col("user_id") == F.col("c_user")) & (F.col("tool") == F.col("c_tool"))
            & F.col("p_occasion").eqNullSafe(F.col("c_occasion")))
    n_rows = F.when(F.col("status") == "ok", F.coalesce("n", F.lit(0))).cast("decimal(38,0)")
    return calls.join(counts, same, "left").select("request_id", "step", "user_id", "tool", "status", n_rows.alias("n_rows"))


_PRESET_NAMES = ", ".join(f"'{p.name}'" for p in PRESETS)

# Expects no repeated names in the arguments.
RUN_TOOL_CALLS_SQL = f"""
WITH d AS (SELECT DISTINCT request_id, step, lower(trim(tool, ' \t\n\r\f\x0b')) AS tool, arguments FROM model_decisions),
c AS (SELECT d.*, r.user_id, coalesce(json_type(CASE WHEN json_valid(arguments) THEN arguments END, '$.p_occasion')
        IN ('VARCHAR', 'NULL'), FALSE) AS usable FROM d LEFT JOIN ({ROUTE_REQUESTS_SQL}) r USING (request_id)),
s AS (SELECT *, CASE WHEN tool IS NULL THEN 'no_call' WHEN tool NOT IN ('{STYLE}', {_PRESET_NAMES}) THEN 'unknown_tool'
        WHEN tool = '{STYLE}' AND NOT usable THEN 'bad_arguments' WHEN user_id IS NULL THEN 'no_user' ELSE 'ok' END AS status,
        CASE WHEN usable THEN json_extract_string(arguments, '$.p_occasion') END AS p_occasion FROM c),
n AS ({OUTFIT_COUNTS_BY_OWNER_SQL}),
g AS (SELECT DISTINCT user_id, category, occassion FROM garments WHERE category IN ('Top', 'Bottom'))
SELECT request_id, step, user_id, tool, status, CAST(CASE WHEN status <> 'ok' THEN NULL
  WHEN tool = '{STYLE}' THEN (SELECT count(DISTINCT category) FROM g WHERE g.user_id = s.user_id
                              AND (s.p_occasion IS NULL OR g.occassion = s.p_occasion))
  ELSE coalesce((SELECT max(n_outfits) FROM n WHERE n.user_id = s.user_id AND n.preset = s.tool), 0) END AS DECIMAL(38,0)) AS n_rows
FROM s
"""
