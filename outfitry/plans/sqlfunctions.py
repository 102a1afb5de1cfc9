"""The outfit presets and the style suggestion as SQL table functions.

`store_outfit_functions` keeps one SQL function per preset in the catalog, each
with a return schema and a comment. They outlast the session: after `USE wardrobe`, anybody can
write `SELECT * FROM women_formal_outfits()`. Every call reads the published wardrobe as
it is stored then. The bodies are plain Spark SQL (per-owner sets exploded
laterally), so Catalyst inlines and optimises them like any query.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.products import FIVE_SLOTS, PRESETS, SLOT_CATEGORIES, Preset
from ..session import materialize
from ..sources.catalog import publish_table
from ..sources.tables import table_path
from .styling import ROUTE_REQUESTS_SQL, route_requests
from .wardrobe import NAMESPACE, prepared_items

OWNED_ITEMS = "items_by_owner"

FUNCTION_COMMENTS = {
    "all_outfits_by_owner": "Every four-slot outfit per owner; no gender, occasion or dress rule.",
    "men_formal_outfits": "Formal four-slot outfits per owner from men's and unisex items.",
    "men_casual_outfits": "Casual four-slot outfits per owner from men's and unisex items.",
    "men_all_outfits": "Four-slot outfits per owner from men's and unisex items of any occasion.",
    "women_formal_outfits": "Formal five-slot outfits per owner from women's and unisex items; a dress takes no bottom.",
    "women_casual_outfits": "Casual five-slot outfits per owner from women's and unisex items; a dress takes no bottom.",
    "women_all_outfits": "Five-slot outfits per owner from women's and unisex items; a dress takes no bottom.",
}


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _preset_body(p: Preset, table: str, partitions: int) -> str:
    where = [f"category IN ({', '.join(repr(SLOT_CATEGORIES[s]) for s in p.slots)})"]
    if p.gender:
        where.append(f"gender IN ('{p.gender}', 'Unisex')")
    if p.occasion:
        where.append(f"occassion = '{p.occasion}'")
    sets = ", ".join(f"collect_set(CASE WHEN category = '{SLOT_CATEGORIES[s]}' THEN item_desc END) AS s_{s}"
                     for s in p.slots)
    rest = p.slots[1:]
    # Tops are exploded first and spread by (owner, top), as in the DataFrame
    # plan, so one owner's product is not expanded by a single task.
    bottom = "s_bottom"
    if p.dress_rule:
        bottom = "CASE WHEN lower(top) LIKE '%dress%' THEN array('') ELSE s_bottom END"
    carried = ", ".join(bottom + " AS s_bottom" if s == "bottom" else f"s_{s}" for s in rest)
    tops = (f"SELECT /*+ REPARTITION({partitions}, user_id, top) */ user_id, top, {carried} FROM (SELECT user_id, {sets} FROM {table} "
            f"WHERE {' AND '.join(where)} GROUP BY user_id) LATERAL VIEW OUTER explode(s_top) AS top "
            f"WHERE {' OR '.join(f'size(s_{s}) > 0' for s in p.slots)}")
    # Each COALESCE parts the chain of explodes (see `hand_on`), so few outfits are in memory at once.
    rows = tops
    for i, s in enumerate(rest[:-2], 1):
        columns = ", ".join([*p.slots[:i + 1], *(f"s_{later}" for later in rest[i:])])
        rows = f"SELECT /*+ COALESCE({partitions}) */ user_id, {columns} FROM ({rows}) LATERAL VIEW OUTER explode(s_{s}) AS {s}"
    views = " ".join(f"LATERAL VIEW OUTER explode(s_{s}) AS {s}" for s in rest[-2:])
    return f"SELECT user_id, {', '.join(p.slots)} FROM ({rows}) {views}"


def _style_body(table: str, seed: int) -> str:
    # One row per owner and category (Top, Bottom), drawn uniformly over the
    # matching rows: copies are counted and an exponential race picks one.
    fields = "occassion, category, brand_name, product_display_name"
    u = (f"((shiftrightunsigned(xxhash64(CAST({seed} AS BIGINT), user_id, category, occassion, brand_name, "
         f"product_display_name), 11) + 0.5) / 9007199254740992.0)")
    return (f"SELECT user_id, c.occassion, c.category, c.brand_name, c.product_display_name FROM ("
            f"SELECT user_id, min_by(struct({fields}), struct(-ln({u}) / n, {fields})) AS c FROM ("
            f"SELECT user_id, {fields}, count(1) AS n FROM {table} "
            f"WHERE category IN ('Top', 'Bottom') AND (p_occasion IS NULL OR occassion = p_occasion) "
            f"GROUP BY user_id, {fields}) GROUP BY user_id, category)")


@contextmanager
def using(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Makes `namespace` the current one for a while, as SQL calls table functions by their bare names."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def store_outfit_functions(spark: SparkSession, namespace: str, items: str, closet: str, seed: int = 42) -> list[str]:
    """Keep the seven preset functions over table `items` (prepared) and
    `get_style(p_occasion)` over `closet` (uncleaned) in `namespace`; returns their names.

    Both are tables that SQL can name from any session, not temporary views.
    """
    # Tops of large wardrobes make far more outfits than others; several tasks for each core even that out.
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    functions = [(p.name, "", "".join(f", {s} STRING" for s in p.slots), FUNCTION_COMMENTS[p.name],
                  _preset_body(p, items, partitions)) for p in PRESETS]
    functions.append(("get_style", "p_occasion STRING",
                      ", occassion STRING, category STRING, brand_name STRING, product_display_name STRING",
                      "One random top and bottom per owner for an occasion; NULL means any occasion.", _style_body(closet, seed)))
    for name, parameters, columns, comment, body in functions:
        spark.sql(f"CREATE OR REPLACE FUNCTION `{namespace}`.`{name}`({parameters}) RETURNS TABLE (user_id STRING{columns}) "
                  f"COMMENT '{_quote(comment)}' RETURN {body}")
    return [f[0] for f in functions]


def publish_outfit_functions(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE, seed: int = 42) -> list[str]:
    """Publish the prepared wardrobe, stored by owner, and the functions over it."""
    publish_table(prepared_items(spark, data_dir), namespace, OWNED_ITEMS, group_by="user_id")
    return store_outfit_functions(spark, namespace, f"`{namespace}`.`{OWNED_ITEMS}`",
                                  f"parquet.`{table_path(data_dir, 'garments')}`", seed)


def sql_outfit_functions(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE, seed: int = 42) -> DataFrame:
    """Store the SQL table functions over the published wardrobe and report
    how many rows each returns when called from SQL."""
    names = publish_outfit_functions(spark, data_dir, namespace, seed)
    calls = [f"SELECT '{n}' AS function_name, count(1) AS n_rows FROM {n}()" for n in names[:-1]]
    calls.append("SELECT 'get_style' AS function_name, count(1) AS n_rows FROM get_style('Formal')")
    with using(spark, namespace):
        return spark.sql(" UNION ALL ".join(calls))


def call_for_owners(spark: SparkSession, namespace: str, preset: Preset, owners: DataFrame) -> DataFrame:
    """What a stored preset returns for the `user_id`s of `owners`; slots that it lacks are null.

    The owners restrict the wardrobe before any outfit is made.
    """
    with using(spark, namespace):
        outfits = spark.sql(f"SELECT * FROM {preset.name}()").join(owners, "user_id", "left_semi")
    slots = [F.col(s) if s in preset.slots else F.lit(None).cast("string").alias(s) for s in FIVE_SLOTS]
    return outfits.select("user_id", F.lit(preset.name).alias("tool"), *slots)


def requested_outfits(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """For each owner and outfit function that their requests ask for, the outfits that it returns."""
    publish_outfit_functions(spark, data_dir, namespace)
    asked = materialize(route_requests(spark, data_dir).where("user_id is not null").select("user_id", "tool").distinct())
    return reduce(DataFrame.unionByName, (
        call_for_owners(spark, namespace, p, asked.where(F.col("tool") == p.name).select("user_id")) for p in PRESETS))


def _report_sql() -> str:
    from .sqltext import outfit_sql
    parts = [f"SELECT '{p.name}' AS function_name, count(*) AS n_rows FROM ({outfit_sql(p.gender, p.occasion, p.slots, p.dress_rule)})"
             for p in PRESETS]
    parts.append("SELECT 'get_style' AS function_name, count(*) AS n_rows FROM (SELECT DISTINCT user_id, category "
                 "FROM garments WHERE category IN ('Top', 'Bottom') AND occassion = 'Formal')")
    return " UNION ALL ".join(parts)


SQL_OUTFIT_FUNCTIONS_SQL = _report_sql()


def _requested_sql() -> str:
    from .sqltext import outfit_sql
    parts = []
    for p in PRESETS:
        slots = ", ".join(s if s in p.slots else f"CAST(NULL AS VARCHAR) AS {s}" for s in FIVE_SLOTS)
        parts.append(f"SELECT user_id, '{p.name}' AS tool, {slots} FROM ({outfit_sql(p.gender, p.occasion, p.slots, p.dress_rule)}) "
                     f"WHERE user_id IN (SELECT user_id FROM asked WHERE tool = '{p.name}')")
    return f"WITH asked AS ({ROUTE_REQUESTS_SQL}) {' UNION ALL '.join(parts)}"


REQUESTED_OUTFITS_SQL = _requested_sql()
