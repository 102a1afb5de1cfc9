"""Finding known phrases in free text.

A text is cut into pieces: words (runs of letters and digits) and single other
characters, each with the space before it. An index tells for each piece that
starts a phrase how many pieces such phrases have. So only stretches of
these lengths are compared with the phrases, by equality; no text meets all phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import fits_broadcast

WORD = r"[\p{L}\p{Nd}]"
PIECE = rf" ?(?:{WORD}+|[^\p{{L}}\p{{Nd}} ])"


def plain(text: str | Column) -> Column:
    """Lower-cased text with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}\x{85}]+", " "))


def find_phrases(texts: DataFrame, phrases: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(keys, phrase) for each place where a text mentions a phrase, the longest one there.

    `keys` must identify the rows of `texts`; `phrases` has one column of distinct
    phrases as `plain` gives them. Case and the length of white space don't matter. A mention has no
    letter or digit directly before or after it, and doesn't lie inside a longer one.
    Null and empty texts and phrases mention nothing.
    """
    name = phrases.columns[0]
    pieces = F.regexp_extract_all(F.col(name), F.lit(PIECE), F.lit(0))
    known = phrases.where(F.length(name) > 0).select(F.col(name).alias("phrase"), pieces.alias("p"))
    if fits_broadcast(known, F.length("phrase") * 4):
        known = F.broadcast(known)
    longest = known.agg(F.max(F.size("p"))).first()[0] or 0
    index = known.groupBy(F.element_at("p", 1).alias("first")).agg(F.collect_set(F.size("p")).alias("lengths"))
    if fits_broadcast(index, F.length("first") * 4 + 4 * F.size("lengths")):
        index = F.broadcast(index)

    cut = texts.select(F.struct(*keys).alias("key"), F.regexp_extract_all(plain(text_col), F.lit(PIECE), F.lit(0)).alias("p"))
    # Each place with the pieces that a phrase there may take, and one on either side.
    places = F.transform("p", lambda piece, i: F.struct(
        i.alias("at"), F.ltrim(piece).alias("first"), F.when(i > 0, F.get("p", i - 1)).alias("before"),
        F.slice("p", i + 1, F.lit(longest + 1)).alias("next")))
    starts = cut.select("key", F.explode(places).alias("s")).select("key", "s.*").join(index, "first")
    tried = (starts.select("*", F.explode("lengths").alias("n")).where(F.col("n") <= F.size("next"))
             .withColumn("phrase", F.ltrim(F.array_join(F.slice("next", 1, F.col("n")), "")))
             .withColumn("after", F.get("next", F.col("n"))))
    # Only beside a sign can a letter touch the phrase: words are never cut.
    glued_before = F.col("before").rlike(WORD) & ~F.get("next", F.lit(0)).startswith(" ")
    glued_after = F.col("after").rlike(f"^{WORD}")
    free = ~F.coalesce(glued_before, F.lit(False)) & ~F.coalesce(glued_after, F.lit(False))
    found = tried.where(free).join(known.select("phrase"), "phrase").select("key", "phrase", "at", (F.col("at") + F.col("n")).alias("end"))
    # A longer mention that covers this one starts earlier, or at the same place and comes first.
    earlier = Window.partitionBy("key").orderBy("at", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier) >= F.col("end"), F.lit(False))
    return found.withColumn("covered", covered).where(~F.col("covered")).select("key.*", "phrase")
