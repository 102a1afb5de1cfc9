"""Text helpers on odd characters."""

from __future__ import annotations

from outfitry.functions.text import strip_outer_space


def test_only_outer_white_space_goes(spark):
    texts = ["abc \u0085", " a b\t", "x\n", "\u2028 ", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in rows.select("i", strip_outer_space("t").alias("t")).orderBy("i").collect()]
    assert got == ["abc \u0085", "a b", "x", "\u2028", None]
