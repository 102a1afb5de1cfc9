"""Seeded order, samples and picks are reproducible and well formed."""

from __future__ import annotations

from pyspark.sql import functions as F

from outfitry.operators import ranking, sampling
from outfitry.plans import closet, outfits

from .helpers import rows_of
from .test_outfit_cases import raw


def with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return rows_of(fn())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_shuffle_positions_are_gap_free_and_stable(spark, small_dir):
    one = with_partitions(spark, 1, lambda: outfits.shuffled_outfits(spark, small_dir, seed=7))
    seven = with_partitions(spark, 7, lambda: outfits.shuffled_outfits(spark, small_dir, seed=7))
    assert one == seven
    other_seed = rows_of(outfits.shuffled_outfits(spark, small_dir, seed=8))
    assert one != other_seed
    by_owner = {}
    for r in one.elements():
        by_owner.setdefault(r[0], []).append(r[-1])
    assert all(sorted(p) == list(range(len(p))) for p in by_owner.values())
    base = rows_of(outfits.women_formal_outfits(spark, small_dir))
    assert sorted(tuple(r[:-1]) for r in one.elements()) == sorted(base.elements())


def test_sample_is_a_reproducible_subset(spark, small_dir):
    a = with_partitions(spark, 1, lambda: outfits.sample_outfits(spark, small_dir, n=10, seed=3))
    b = with_partitions(spark, 5, lambda: outfits.sample_outfits(spark, small_dir, n=10, seed=3))
    assert a == b
    base = outfits.women_formal_outfits(spark, small_dir)
    sizes = {r.user_id: r["count"] for r in base.groupBy("user_id").count().collect()}
    got = {}
    for r in a.elements():
        got[r[0]] = got.get(r[0], 0) + 1
    assert got == {u: min(10, m) for u, m in sizes.items()}
    assert not (a - rows_of(base))


def test_hashed_positions_split_one_group(spark):
    df = spark.range(5000).select(F.lit("U0").alias("user_id"), F.col("id").cast("string").alias("v"))
    ranked = sampling.shuffle_positions(df, 1, ["user_id"]).select("pos").collect()
    assert sorted(r.pos for r in ranked) == list(range(5000))


def test_row_index_orders_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "v string")
    got = sorted((r["index"], r.v) for r in ranking.row_index(df, [F.col("v").asc_nulls_first()]).collect())
    assert got == [(0, None), (1, "a"), (2, "a"), (3, "b")]


def test_closet_index_is_gap_free(spark, small_dir):
    idx = closet.closet_index(spark, small_dir)
    n = idx.count()
    assert sorted(r["index"] for r in idx.select("index").collect()) == list(range(n))
    assert spark.sql("SELECT count(*) AS n FROM closet").collect()[0].n == n


def test_pick_weighs_copies(spark):
    # Made-up owners: each has two copies of item a and one of item b.
    rows = []
    for u in range(900):
        rows += [{"user_id": f"U{u}", "category": "Top", "occassion": "Casual", "brand_name": "a"}] * 2
        rows.append({"user_id": f"U{u}", "category": "Top", "occassion": "Casual", "brand_name": "b"})
    picks = sampling.random_item(raw(spark, rows), "Top", "Casual", seed=11).collect()
    share = sum(r.brand_name == "a" for r in picks) / len(picks)
    assert len(picks) == 900 and 0.6 < share < 0.73


def test_random_picks_are_real_rows_and_stable(spark, small_dir):
    pair = rows_of(closet.casual_pair(spark, small_dir, seed=5))
    again = with_partitions(spark, 3, lambda: closet.casual_pair(spark, small_dir, seed=5))
    assert pair == again
    garments = spark.read.parquet(f"{small_dir}/garments.parquet")
    real = rows_of(garments.where((F.col("occassion") == "Casual") & F.col("category").isin("Top", "Bottom"))
                   .select("user_id", "occassion", "category", "brand_name", "product_display_name"))
    assert not (pair - real) or all(real[r] for r in pair)
    per_owner = {}
    for r in pair.elements():
        per_owner.setdefault(r[0], []).append(r[2])
    assert all(sorted(c) in (["Bottom"], ["Top"], ["Bottom", "Top"]) for c in per_owner.values())
    style_null = closet.style_by_occasion(spark, small_dir, p_occasion=None, seed=5)
    assert style_null.count() >= closet.style_by_occasion(spark, small_dir, p_occasion="Formal", seed=5).count()


def test_random_item_one_per_owner(spark, small_dir):
    df = closet.random_item(spark, small_dir, seed=9)
    assert df.count() == df.select("user_id").distinct().count()
    assert {r.category for r in df.collect()} == {"Top"}
