"""Scalar text helpers, all JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a default CSV loader reads as missing; an exact match
# (no trimming, case kept) becomes null before cleaning.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Leading or trailing spaces, tabs and line breaks.
OUTER_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: str | Column) -> Column:
    """Null for a cell that is exactly one of NULL_TOKENS, else the cell."""
    c = col_(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space; inner space and case stay."""
    return F.regexp_replace(col_(c), OUTER_SPACE, "")


def pad_item_id(c: str | Column) -> Column:
    """Left-pad an item id with zeros to three characters, never truncating.

    Spark's lpad cuts longer strings, so it is applied only to short ones.
    A null id is padded from ''.
    """
    c = F.coalesce(col_(c), F.lit(""))
    return F.when(F.length(c) >= 3, c).otherwise(F.lpad(c, 3, "0"))


def item_description(pattern="pattern", subcolor="subcolor", brand="brand_name",
                     subcategory="subcategory") -> Column:
    """Pattern, subcolour, brand and subcategory joined by single spaces.

    Inputs are filled with '' first, so an empty part leaves a stray space,
    as the description is the identity of an item in outfits.
    """
    parts = [F.coalesce(col_(p), F.lit("")) for p in (pattern, subcolor, brand, subcategory)]
    return F.concat_ws(" ", *parts)


def utc_day(ts: str | Column) -> Column:
    """The UTC day of a time stamp, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def norm(c: str | Column) -> Column:
    """Lower-cased value without outer white space, for rule comparisons."""
    return F.lower(strip_outer_space(c))


def has_word(text: Column, words: list[str], letters: str = "a-z") -> Column:
    """True when lower-cased `text` holds one of `words` as a whole word.

    A word is a maximal run of the characters in `letters`, so 'women'
    never matches 'men' and 'address' never matches 'dress'. Null text
    gives false.
    """
    alt = "|".join(words)
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.coalesce(padded.rlike(f"[^{letters}]({alt})[^{letters}]"), F.lit(False))


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when `text` contains one of `needles`; null text gives false."""
    cond = None
    for n in needles:
        c = text.contains(n)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def is_dress(desc: str | Column) -> Column:
    """An item description that names a dress, in any case ('Dress Shirt' too)."""
    return F.coalesce(F.lower(col_(desc)).contains("dress"), F.lit(False))


def dress_blanks_bottom(top: str | Column, bottom: str | Column) -> Column:
    """'' when the top names a dress (any case), otherwise the bottom; a null
    top keeps its bottom."""
    return F.when(is_dress(top), F.lit("")).otherwise(col_(bottom))


def combination_id(*ids: str | Column, sep: str = "") -> Column:
    """Padded item ids joined in slot order. With the default empty
    separator, ids longer than three digits can make two keys equal; pass a
    separator such as '-' where keys must be unique."""
    return F.concat_ws(sep, *[col_(i) for i in ids])
