"""Outfit enumeration jobs: the seven presets per owner, the keyed and raw
products, and the pooled form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts, outfit_ranks, products
from ..operators.products import FIVE_SLOTS, FOUR_SLOTS
from .sqltext import SLOT_CATEGORY, count_formula_sql, outfit_sql, prepared_sql, raw_product_sql
from .wardrobe import prepared_items


KEYED_CATEGORIES = tuple(products.SLOT_CATEGORIES[s] for s in FOUR_SLOTS)


def _preset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    p = products.PRESET_BY_NAME[name]
    cats = tuple(products.SLOT_CATEGORIES[s] for s in p.slots)
    items = prepared_items(spark, data_dir, categories=cats, gender=p.gender, occasion=p.occasion)
    return products.preset_outfits(items, name)


def all_outfits_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every four-slot outfit of each owner; no gender, occasion or dress rule."""
    return _preset(spark, data_dir, "all_outfits_by_owner")


def men_formal_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formal four-slot outfits from men's and unisex items."""
    return _preset(spark, data_dir, "men_formal_outfits")


def men_casual_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual four-slot outfits from men's and unisex items."""
    return _preset(spark, data_dir, "men_casual_outfits")


def men_all_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-slot outfits from men's and unisex items of any occasion."""
    return _preset(spark, data_dir, "men_all_outfits")


def women_formal_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formal five-slot outfits from women's and unisex items, dress rule on."""
    return _preset(spark, data_dir, "women_formal_outfits")


def women_casual_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual five-slot outfits from women's and unisex items, dress rule on."""
    return _preset(spark, data_dir, "women_casual_outfits")


def women_all_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-slot outfits from women's and unisex items of any occasion, dress rule on."""
    return _preset(spark, data_dir, "women_all_outfits")


def raw_slot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the four-slot product of every item row's description, repeats kept."""
    return products.raw_slot_product(prepared_items(spark, data_dir, categories=KEYED_CATEGORIES))


RAW_SLOT_PRODUCT_SQL = raw_product_sql()
ALL_OUTFITS_BY_OWNER_SQL = outfit_sql(None, None, FOUR_SLOTS, False)
MEN_FORMAL_OUTFITS_SQL = outfit_sql("Men", "Formal", FOUR_SLOTS, False)
MEN_CASUAL_OUTFITS_SQL = outfit_sql("Men", "Casual", FOUR_SLOTS, False)
MEN_ALL_OUTFITS_SQL = outfit_sql("Men", None, FOUR_SLOTS, False)
WOMEN_FORMAL_OUTFITS_SQL = outfit_sql("Women", "Formal", FIVE_SLOTS, True)
WOMEN_CASUAL_OUTFITS_SQL = outfit_sql("Women", "Casual", FIVE_SLOTS, True)
WOMEN_ALL_OUTFITS_SQL = outfit_sql("Women", None, FIVE_SLOTS, True)


# --- keyed outfits ---------------------------------------------------------

KEYED_VARIANTS = (("men_formal", "Men", "Formal"), ("men_casual", "Men", "Casual"),
                  ("women_formal", "Women", "Formal"), ("women_casual", "Women", "Casual"))


def keyed_outfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, four-slot outfits of item rows keyed by concatenated ids."""
    return products.keyed_outfits(prepared_items(spark, data_dir, categories=KEYED_CATEGORIES))


def keyed_outfits_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed outfits for men or women, formal or casual, as one union."""
    out = None
    for name, gender, occasion in KEYED_VARIANTS:
        items = prepared_items(spark, data_dir, categories=KEYED_CATEGORIES, gender=gender, occasion=occasion)
        part = products.keyed_outfits(products.keep_items(items, gender, occasion))
        part = part.select(F.lit(name).alias("variant"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


def _keyed_sql(gender: str | None, occasion: str | None) -> str:
    where = "TRUE"
    if gender:
        where += f" AND gender IN ('{gender}', 'Unisex') AND occassion = '{occasion}'"
    k = f"(SELECT * FROM ({prepared_sql()}) p WHERE {where})"
    return (f"SELECT t.user_id, t.item_desc AS top, b.item_desc AS bottom, f.item_desc AS footwear, "
            f"a.item_desc AS accessories, t.clothing_id || b.clothing_id || f.clothing_id || a.clothing_id AS combination_id "
            f"FROM {k} t JOIN {k} b ON b.user_id = t.user_id AND b.category = 'Bottom' "
            f"JOIN {k} f ON f.user_id = t.user_id AND f.category = 'Footwear' "
            f"JOIN {k} a ON a.user_id = t.user_id AND a.category = 'Accessories' WHERE t.category = 'Top'")


KEYED_OUTFITS_SQL = _keyed_sql(None, None)
KEYED_OUTFITS_FILTERED_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS variant, * FROM ({_keyed_sql(g, o)})" for n, g, o in KEYED_VARIANTS)


# --- counts without enumeration -------------------------------------------

def outfit_counts_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and preset, the number of outfits the preset returns."""
    return counts.outfit_counts(prepared_items(spark, data_dir), counts.preset_selections())


def pooled_outfit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset, the number of outfits with all owners pooled in one closet."""
    return counts.outfit_counts(prepared_items(spark, data_dir), counts.preset_selections(), by=None)


_PRESET_SQL = {p.name: outfit_sql(p.gender, p.occasion, p.slots, p.dress_rule) for p in products.PRESETS}

OUTFIT_COUNTS_BY_OWNER_SQL = (
    "WITH owners AS (SELECT DISTINCT user_id FROM garments), c AS ("
    + " UNION ALL ".join(f"SELECT '{n}' AS preset, user_id, count(*) AS n FROM ({q}) GROUP BY user_id"
                         for n, q in _PRESET_SQL.items())
    + "), presets AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{p.name}')" for i, p in enumerate(products.PRESETS))
    + ") v(i, preset)) SELECT o.user_id, p.preset, CAST(coalesce(c.n, 0) AS DECIMAL(38,0)) AS n_outfits "
    "FROM owners o CROSS JOIN presets p LEFT JOIN c ON c.user_id = o.user_id AND c.preset = p.preset")


def _pooled_counts_sql() -> str:
    parts = []
    for p in products.PRESETS:
        cond = "TRUE"
        if p.gender:
            cond += f" AND gender IN ('{p.gender}', 'Unisex')"
        if p.occasion:
            cond += f" AND occassion = '{p.occasion}'"
        cnt = {s: f"(SELECT count(DISTINCT item_desc) FROM p WHERE {cond} AND category = '{SLOT_CATEGORY[s]}')"
               for s in p.slots}
        dress = (f"(SELECT count(DISTINCT item_desc) FROM p WHERE {cond} AND category = 'Top' "
                 f"AND lower(item_desc) LIKE '%dress%')")
        f = count_formula_sql(cnt, p.slots, p.dress_rule, dress)
        parts.append(f"SELECT '{p.name}' AS preset, CAST({f} AS DECIMAL(38,0)) AS n_outfits")
    return f"WITH p AS ({prepared_sql()}) " + " UNION ALL ".join(parts)


POOLED_OUTFIT_COUNTS_SQL = _pooled_counts_sql()


def owner_outfit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: prepared rows in outfit slots, the all-outfits count and the
    largest preset with its count (ties: smallest name), to find the owners
    that dominate outfit output and size the fan-out before enumerating."""
    items = prepared_items(spark, data_dir)
    per = counts.outfit_counts(items, counts.preset_selections())
    load = per.groupBy("user_id").agg(
        F.max(F.when(F.col("preset") == "all_outfits_by_owner", F.col("n_outfits"))).alias("n_outfits_all"),
        F.min(F.struct((-F.col("n_outfits")).alias("k"), F.col("preset").alias("p"))).alias("_m"))
    slot_rows = items.where(F.col("category").isin(*products.SLOT_CATEGORIES.values())).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"))
    out = load.join(slot_rows, "user_id", "left")
    return out.select("user_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"), "n_outfits_all",
                      F.col("_m.p").alias("largest_preset"), (-F.col("_m.k")).cast(counts.COUNT_TYPE).alias("n_outfits_max"))


OWNER_OUTFIT_LOAD_SQL = (
    f"WITH c AS ({OUTFIT_COUNTS_BY_OWNER_SQL}), p AS ({prepared_sql()}) "
    "SELECT c.user_id, coalesce(max(i.n), 0) AS n_items, "
    "max(c.n_outfits) FILTER (WHERE c.preset = 'all_outfits_by_owner') AS n_outfits_all, "
    "arg_min(c.preset, (-c.n_outfits, c.preset)) AS largest_preset, max(c.n_outfits) AS n_outfits_max "
    "FROM c LEFT JOIN (SELECT user_id, count(*) AS n FROM p "
    "WHERE category IN ('Top', 'Bottom', 'Footwear', 'Accessories', 'Bag') GROUP BY user_id) i USING (user_id) "
    "GROUP BY c.user_id")


# --- seeded order and samples ---------------------------------------------

def _formal_women_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_items(spark, data_dir, categories=tuple(products.SLOT_CATEGORIES.values()), gender="Women", occasion="Formal")


def shuffled_outfits(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each owner's formal women's outfits with a seeded random position."""
    return outfit_ranks.shuffled_outfits(_formal_women_items(spark, data_dir), "women_formal_outfits", seed)


def sample_outfits(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Up to n random formal women's outfits per owner, reproducible by seed."""
    return outfit_ranks.sampled_outfits(_formal_women_items(spark, data_dir), "women_formal_outfits", n, seed)
