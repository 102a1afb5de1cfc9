"""Cleaning a raw wardrobe into the prepared item table.

The prepared table keeps one row per raw row (repeats and conflicting
versions stay), drops `age`, has no nulls, pads item ids to three digits and
adds `item_desc`, the description that identifies an item in outfits.
Everything is one narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import item_description, null_token_to_null, pad_item_id, strip_outer_space
from ..sources.tables import PREPARED_COLUMNS, WARDROBE_COLUMNS


def prepare_wardrobe(raw: DataFrame, trim: bool = False, blank_unspecified: bool = False) -> DataFrame:
    """Clean a raw wardrobe.

    Steps, in order: optionally blank cells equal to 'Unspecified'; optionally
    strip outer white space from every value; map null tokens to null; drop
    `age`; fill nulls with ''; pad `clothing_id`; build `item_desc` from
    pattern, subcolor, brand_name and subcategory.
    """
    cols = {c: F.col(c) for c in WARDROBE_COLUMNS}
    if blank_unspecified:
        cols = {c: F.when(v == "Unspecified", F.lit("")).otherwise(v) for c, v in cols.items()}
    if trim:
        cols = {c: strip_outer_space(v) for c, v in cols.items()}
    cols = {c: F.coalesce(null_token_to_null(v), F.lit("")) for c, v in cols.items() if c != "age"}
    cols["clothing_id"] = pad_item_id(cols["clothing_id"])
    cols["item_desc"] = item_description(cols["pattern"], cols["subcolor"], cols["brand_name"], cols["subcategory"])
    return raw.select(*[cols[c].alias(c) for c in PREPARED_COLUMNS])
