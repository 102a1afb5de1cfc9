"""Table readers with fixed schemas.

Every reader takes the folder that holds the tables (one Parquet file or
folder per table, named after the table) and returns a DataFrame with a
declared schema, so no job infers types at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fifteen wardrobe columns, all text as exported ('occassion' is the
# export's own spelling and stays the column name).
WARDROBE_COLUMNS = (
    "user_id", "clothing_id", "brand_name", "age", "gender", "occassion",
    "weather", "category", "subcategory", "color", "subcolor",
    "purchase_date", "material", "pattern", "product_display_name",
)
WARDROBE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in WARDROBE_COLUMNS])

PREPARED_COLUMNS = tuple(c for c in WARDROBE_COLUMNS if c != "age") + ("item_desc",)

STYLE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()), T.StructField("request", T.StringType()),
    T.StructField("channel", T.StringType()),
])

VECTOR_ARRAY = T.ArrayType(T.FloatType())
REQUEST_VECTORS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("embedding", VECTOR_ARRAY)])
POLICY_VECTORS_SCHEMA = T.StructType([
    T.StructField("policy_id", T.LongType()), T.StructField("embedding", VECTOR_ARRAY)])
DRESS_RULES_SCHEMA = T.StructType([
    T.StructField("fashion_rules", T.StringType()), T.StructField("description", T.StringType())])

CHAT_TURNS_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("tool_calls", T.ArrayType(T.StringType())),
])
MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
STEP_UPDATES_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("step", T.LongType()),
    T.StructField("messages", T.ArrayType(MESSAGE)),
])
COMPLETIONS_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("body", T.StringType()),
])
EVAL_CASES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("request", T.StringType()),
    T.StructField("expected_facts", T.ArrayType(T.StringType())),
])
OUTFIT_PICKS_SCHEMA = T.StructType([
    T.StructField("outfit_id", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()), T.StructField("context", T.StringType()),
    T.StructField("occasion", T.StringType()), T.StructField("slot", T.StringType()),
    T.StructField("clothing_id", T.StringType()),
])
MODEL_DECISIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("step", T.LongType()),
    T.StructField("tool", T.StringType()), T.StructField("arguments", T.StringType()),
])

SCHEMAS = {
    "garments": WARDROBE_SCHEMA,
    "style_requests": STYLE_REQUESTS_SCHEMA,
    "request_vectors": REQUEST_VECTORS_SCHEMA,
    "policy_vectors": POLICY_VECTORS_SCHEMA,
    "dress_rules": DRESS_RULES_SCHEMA,
    "chat_turns": CHAT_TURNS_SCHEMA,
    "step_updates": STEP_UPDATES_SCHEMA,
    "completions": COMPLETIONS_SCHEMA,
    "eval_cases": EVAL_CASES_SCHEMA,
    "outfit_picks": OUTFIT_PICKS_SCHEMA,
    "model_decisions": MODEL_DECISIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_wardrobe_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read an exported wardrobe CSV: header row, quoted fields, every column text.

    Empty fields come back as null and other values byte for byte; mapping
    null tokens such as 'NA' is left to `prepare_wardrobe`, as for Parquet.
    Values may hold line breaks, so each file is read by one task; without
    `line_breaks`, Spark splits large files.
    """
    return (spark.read.schema(WARDROBE_SCHEMA)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", line_breaks).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_policies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dress-code CSV: two text columns, named by position whatever the header says.

    Values come back byte for byte; a quoted empty value is an empty text, not null.
    """
    return (spark.read.schema(DRESS_RULES_SCHEMA).option("enforceSchema", True)
            .option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "\0")
            .option("multiLine", True).option("encoding", "UTF-8").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
