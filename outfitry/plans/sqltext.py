"""SQL fragments (DuckDB dialect) shared by the jobs' test queries.

These test queries state results independently of the DataFrame plans:
products are written as outer joins plus DISTINCT, not as slot arrays.
"""

from __future__ import annotations

from ..functions.text import NULL_TOKENS
from ..sources.tables import WARDROBE_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def prepared_sql(trim: bool = False, blank_unspecified: bool = False, source: str = "garments") -> str:
    """SELECT giving the prepared wardrobe from the raw table."""
    cols = {}
    for c in WARDROBE_COLUMNS:
        v = c
        if blank_unspecified:
            v = f"CASE WHEN {v} = 'Unspecified' THEN '' ELSE {v} END"
        if trim:
            v = f"regexp_replace({v}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
        cols[c] = f"coalesce(CASE WHEN ({v}) IN ({_TOKENS}) THEN NULL ELSE ({v}) END, '')"
    cid = cols["clothing_id"]
    parts = []
    for c in WARDROBE_COLUMNS:
        if c == "age":
            continue
        if c == "clothing_id":
            parts.append(f"CASE WHEN length({cid}) >= 3 THEN {cid} ELSE lpad({cid}, 3, '0') END AS clothing_id")
        else:
            parts.append(f"{cols[c]} AS {c}")
    parts.append(f"{cols['pattern']} || ' ' || {cols['subcolor']} || ' ' || {cols['brand_name']} || ' ' || {cols['subcategory']} AS item_desc")
    return "SELECT " + ",\n  ".join(parts) + f"\nFROM {source}"


SLOT_CATEGORY = {"top": "Top", "bottom": "Bottom", "footwear": "Footwear",
                 "accessory": "Accessories", "bag": "Bag"}


def outfit_sql(gender: str | None, occasion: str | None, slots: tuple[str, ...], dress_rule: bool,
               by_owner: bool = True, items: str | None = None) -> str:
    """Distinct outfits as left joins from the owners to each slot."""
    where = ["TRUE"]
    if gender:
        where.append(f"gender IN ('{gender}', 'Unisex')")
    if occasion:
        where.append(f"occassion = '{occasion}'")
    cats = ", ".join(f"'{SLOT_CATEGORY[s]}'" for s in slots)
    items = items or f"({prepared_sql()})"
    key = "user_id" if by_owner else "1"
    ctes = [f"k AS (SELECT *, {key} AS ok FROM {items} p WHERE {' AND '.join(where)})",
            f"o AS (SELECT DISTINCT ok FROM k WHERE category IN ({cats}))"]
    for s in slots:
        ctes.append(f"s_{s} AS (SELECT DISTINCT ok, item_desc AS v FROM k WHERE category = '{SLOT_CATEGORY[s]}')")
    sel = []
    for s in slots:
        if s == "bottom" and dress_rule:
            sel.append("CASE WHEN lower(s_top.v) LIKE '%dress%' THEN '' ELSE s_bottom.v END AS bottom")
        else:
            sel.append(f"s_{s}.v AS {s}")
    joins = " ".join(f"LEFT JOIN s_{s} ON s_{s}.ok = o.ok" for s in slots)
    head = "o.ok AS user_id, " if by_owner else ""
    return f"WITH {', '.join(ctes)}\nSELECT DISTINCT {head}{', '.join(sel)} FROM o {joins}"


def norm_sql(x: str) -> str:
    """Lower-cased value without outer white space."""
    return f"lower(regexp_replace({x}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))"


def contains_sql(x: str, needles: list[str]) -> str:
    return "coalesce(" + " OR ".join(f"contains({x}, '{n}')" for n in needles) + ", FALSE)"


def slot_sql(category: str) -> str:
    c = norm_sql(category)
    return (f"CASE {c} WHEN 'top' THEN 'top' WHEN 'bottom' THEN 'bottom' WHEN 'footwear' THEN 'footwear' "
            f"WHEN 'accessories' THEN 'accessory' WHEN 'bag' THEN 'bag' END")


def item_rules_sql(ctx: str, occ: str, slot: str, sub: str, mat: str, applies6: str) -> dict[int, str]:
    """SQL predicates of the item rules, each false when not applicable."""
    c, o, s, m = norm_sql(ctx), norm_sql(occ), norm_sql(sub), norm_sql(mat)
    not_formal = f"({o} <> '' AND {o} <> 'formal')"
    hat = f"regexp_matches(' ' || {s} || ' ', '[^\\pL](hat|hats|cap|caps)[^\\pL]')"
    denim = (f"({contains_sql(s, ['jeans'])} OR ({contains_sql(s, ['pants'])} AND "
             f"({contains_sql(s, ['denim'])} OR {contains_sql(m, ['denim'])})))")
    return {
        1: f"coalesce({c} = 'date' AND {not_formal}, FALSE)",
        2: f"coalesce({c} = 'office' AND {not_formal}, FALSE)",
        4: f"coalesce({c} = 'office' AND {slot} = 'footwear' AND {contains_sql(s, ['stiletto', 'pump'])}, FALSE)",
        5: f"coalesce({c} = 'office' AND {slot} = 'footwear' AND {contains_sql(s, ['sneaker', 'rubber shoe'])}, FALSE)",
        6: f"coalesce(({applies6}) AND {slot} = 'bottom' AND {denim}, FALSE)",
        7: f"coalesce({c} = 'office' AND {slot} = 'accessory' AND {hat}, FALSE)",
    }


def item_flags_sql(items: str, ctx: str) -> str:
    """Prepared rows with r1..r7 columns for setting column `ctx`."""
    r = item_rules_sql(ctx, "occassion", slot_sql("category"), "subcategory", "material", "TRUE")
    return ("SELECT *, " + ", ".join(f"{r[i]} AS r{i}" for i in (1, 2, 4, 5, 6, 7)) + f" FROM {items}")


def count_formula_sql(counts: dict[str, str], slots: tuple[str, ...], dress_rule: bool, dress: str = "") -> str:
    """Outfit count from distinct-description counts per slot, as HUGEINT."""
    one = {s: f"greatest(CAST({counts[s]} AS HUGEINT), 1)" for s in slots}
    if dress_rule:
        t, d = f"CAST({counts['top']} AS HUGEINT)", f"CAST({dress} AS HUGEINT)"
        prod = f"(CASE WHEN {t} = 0 THEN {one['bottom']} ELSE ({t} - {d}) * {one['bottom']} + {d} END)"
        rest = [s for s in slots if s not in ("top", "bottom")]
    else:
        prod, rest = "CAST(1 AS HUGEINT)", list(slots)
    for s in rest:
        prod += f" * {one[s]}"
    empty = " AND ".join(f"{counts[s]} = 0" for s in slots)
    return f"CASE WHEN {empty} THEN 0 ELSE {prod} END"


def raw_product_sql(items: str | None = None) -> str:
    """Every combination of one item row per slot, repeats kept, as left joins
    from the owners that have any row in the four slots."""
    items = items or f"({prepared_sql()})"
    slots = ("top", "bottom", "footwear", "accessory")
    cats = ", ".join(f"'{SLOT_CATEGORY[s]}'" for s in slots)
    ctes = [f"k AS (SELECT * FROM {items} p WHERE category IN ({cats}))", "o AS (SELECT DISTINCT user_id FROM k)"]
    for s in slots:
        ctes.append(f"s_{s} AS (SELECT user_id, item_desc AS v FROM k WHERE category = '{SLOT_CATEGORY[s]}')")
    joins = " ".join(f"LEFT JOIN s_{s} ON s_{s}.user_id = o.user_id" for s in slots)
    return (f"WITH {', '.join(ctes)} SELECT o.user_id, " + ", ".join(f"s_{s}.v AS {s}" for s in slots)
            + f" FROM o {joins}")
