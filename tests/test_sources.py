"""CSV readers and table publishing."""

from __future__ import annotations

import os

import pytest

from outfitry.operators.prepare import prepare_wardrobe
from outfitry.plans import closet, wardrobe
from outfitry.sources.catalog import publish_parts, publish_table, read_published
from outfitry.sources.tables import read_policies_csv, read_wardrobe_csv

HEADER = ("user_id,clothing_id,brand_name,age,gender,occassion,weather,category,subcategory,color,subcolor,"
          "purchase_date,material,pattern,product_display_name")


def test_wardrobe_csv_round_trip(spark, scratch_dir):
    # A made-up export with CRLF line ends, a quoted comma, NA, a lone space and accents.
    lines = [HEADER,
             'B1,1,"Acme, Inc.",,Men,Formal ,Unspecified,Top ,Polo,Dark,Écru,2024-01-01,NA,Plain,"Acme ""Slim"" Polo™"',
             "B1,,Zed,,Women,Casual, ,Bottom,Jeans,,Blue,01/02/2024,Denim,,"]
    path = os.path.join(scratch_dir, "wardrobe.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines))
    raw = read_wardrobe_csv(spark, path)
    rows = sorted(raw.collect(), key=lambda r: r.brand_name)
    assert rows[0].brand_name == "Acme, Inc." and rows[0].product_display_name == 'Acme "Slim" Polo™'
    assert rows[0].occassion == "Formal " and rows[0].category == "Top " and rows[0].subcolor == "Écru"
    assert rows[1].weather == " " and rows[1].clothing_id is None
    prepared = sorted(prepare_wardrobe(raw).collect(), key=lambda r: r.brand_name)
    assert prepared[0].material == "" and prepared[1].clothing_id == "000"
    assert prepared[1].item_desc == " Blue Zed Jeans"


def test_policies_csv_renamed_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rules.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Fashion Rules,Rule Description\nRule 1,"Formal, always."\n')
    df = read_policies_csv(spark, path)
    assert df.columns == ["fashion_rules", "description"] and df.collect()[0].description == "Formal, always."


def test_policies_csv_keeps_every_value(spark, scratch_dir):
    # Made-up rules with awkward texts, quoted as in an export.
    texts = ["a, b", 'say "no"', "back\\slash \\", "two\nlines", "cr\rlf\r\nend", " outer ", "NA", "", "日本語 ™"]
    for part in (0, 1):
        with open(os.path.join(scratch_dir, f"part{part}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("Fashion Rules,Description\n" + "".join(
                f'Rule {i},"{t.replace(chr(34), chr(34) * 2)}"\n' for i, t in enumerate(texts) if i % 2 == part))
    rows = closet.load_policies_csv(spark, scratch_dir).orderBy("rule_id").collect()
    assert [(r.fashion_rules, r.description, r.rule_id) for r in rows] == [(f"Rule {i}", t, i) for i, t in enumerate(texts)]


def test_publish_replaces_previous_version(spark, small_dir):
    t1 = publish_table(spark.range(3), "scratch_ns", "numbers")
    t2 = publish_table(spark.range(5), "scratch_ns", "numbers")
    assert t2.count() == 5 and spark.table("scratch_ns.numbers").count() == 5
    assert wardrobe.prepare_wardrobe(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/garments.parquet").count()
    assert [r.rule_id for r in closet.publish_policies(spark, small_dir).orderBy("rule_id").collect()] == list(range(1, 9))


def test_failed_write_keeps_the_previous_version(spark):
    publish_table(spark.range(4), "scratch_ns", "kept")
    before = read_published(spark, "scratch_ns", "kept")
    with pytest.raises(Exception, match="on purpose"):
        publish_table(spark.range(9).selectExpr("if(id = 7, raise_error('on purpose'), id) AS id"), "scratch_ns", "kept")
    assert read_published(spark, "scratch_ns", "kept").count() == before.count() == 4


def test_a_job_may_replace_the_table_that_it_reads(spark):
    publish_table(spark.range(4), "scratch_ns", "grown")
    for group_by in (None, None, "id", "id"):  # also with another layout than before
        now = read_published(spark, "scratch_ns", "grown")
        publish_table(now.union(now), "scratch_ns", "grown", group_by=group_by)
    assert read_published(spark, "scratch_ns", "grown").count() == 64
    publish_table(spark.range(2).selectExpr("id", "'x' AS kind"), "scratch_ns", "grown")
    assert read_published(spark, "scratch_ns", "grown").columns == ["id", "kind"]


def test_publish_partitioned_and_read_back(spark, small_dir):
    items = wardrobe.prepared_items(spark, small_dir)
    publish_table(items, "scratch_ns", "items_by_category", partition_by=["category"])
    back = read_published(spark, "scratch_ns", "items_by_category")
    assert back.count() == items.count()
    plan = back.where("category = 'Top'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan


def test_parts_are_published_as_one_table_and_stored_apart(spark):
    for n in (3, 2):  # the second time replaces the first
        parts = publish_parts({"few": spark.range(n), "named": spark.createDataFrame([("a", 7)], "name string, id long")},
                              "scratch_ns", "in_parts", "part", ["id", "part", "name"])
        assert [parts[p].columns for p in ("few", "named")] == [["id"], ["name", "id"]]
        table = read_published(spark, "scratch_ns", "in_parts")
        assert table.dtypes == [("id", "bigint"), ("part", "string"), ("name", "string")]
        assert sorted(map(tuple, table.collect())) == [*((i, "few", None) for i in range(n)), (7, "named", "a")]
