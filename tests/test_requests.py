"""Routing, answering, the answer stream and its restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from outfitry.operators import requests as Q
from outfitry.plans import styling
from outfitry.plans.wardrobe import prepared_items
from outfitry.sources.tables import STYLE_REQUESTS_SCHEMA
from outfitry.streaming import answers as stream

from .helpers import rows_of
from .test_plans import plan_of


def requests_df(spark, texts):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, ts, "U1", t, "chat") for i, t in enumerate(texts)], STYLE_REQUESTS_SCHEMA)


def test_routing_by_whole_words(spark):
    texts = ["Pick one formal look for women", "Date ideas for men", "Office outfits for women",
             "Anything with a dress", "Casual looks for men", "One casual outfit for a woman",
             "Professional looks for a man", "Update my address", "  OFFICE   wear for WOMEN ", None]
    got = {r.request_id: (r.gender, r.occasion, r.context, r.dress_only, r.tool)
           for r in Q.route_requests(requests_df(spark, texts)).collect()}
    assert got[0] == ("Women", "Formal", None, False, "women_formal_outfits")
    assert got[1] == ("Men", "Formal", "date", False, "men_formal_outfits")
    assert got[2] == ("Women", "Formal", "office", False, "women_formal_outfits")
    assert got[3] == (None, None, None, True, "all_outfits_by_owner")
    assert got[4] == ("Men", "Casual", None, False, "men_casual_outfits")
    assert got[5] == ("Women", "Casual", None, False, "women_casual_outfits")
    assert got[6] == ("Men", "Formal", "office", False, "men_formal_outfits")
    assert got[7] == (None, None, None, False, "all_outfits_by_owner")
    assert got[8] == got[2]
    assert got[9] == (None, None, None, False, "all_outfits_by_owner")


def test_resends_collapse_to_the_earliest(spark):
    t0, t1 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(1, t0, "U1", "Casual looks for men", "chat"), (1, t1, "U1", "Date ideas for men", "api"),
                                (1, t1, "U1", None, "api")], STYLE_REQUESTS_SCHEMA)
    r = Q.route_requests(df).collect()
    assert len(r) == 1 and r[0].request is None and r[0].ts == t1


def test_answers_keep_every_rule_and_every_request(spark, small_dir):
    assert styling.audit_answers(spark, small_dir).count() == 0
    answers = styling.answers_with_route(spark, small_dir)
    routed = styling.route_requests(spark, small_dir)
    assert answers.count() == routed.count() == answers.select("request_id").distinct().count()
    wardrobe_owners = spark.read.parquet(f"{small_dir}/garments.parquet").select("user_id").distinct()
    homeless = answers.join(wardrobe_owners, "user_id", "left_anti")
    assert homeless.where("answered").count() == 0
    assert answers.where("top_id IS NOT NULL AND bottom_id IS NOT NULL AND lower(top) LIKE '%dress%'").count() == 0
    assert answers.where("gender = 'Men' AND bag_id IS NOT NULL").count() == 0


def test_answers_do_not_depend_on_partitioning(spark, small_dir):
    a = rows_of(styling.answers_with_route(spark, small_dir, seed=4))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(styling.answers_with_route(spark, small_dir, seed=4))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def arrival_files(table_path: str, folder: str, groups: list[list[int]]):
    """Split a Parquet table into files of `folder`, one per group of
    buckets (request_id plus text length, mod 4), so copies of one request
    may land in different files; returns a writer per file in arrival order."""
    import os

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    t = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    length = pc.cast(pc.utf8_length(pc.fill_null(t["request"], "")), "int64")
    bucket = pc.bit_wise_and(pc.add(t["request_id"], length), 3)
    writers = []
    for i, g in enumerate(groups):
        part = t.filter(pc.is_in(bucket, value_set=pa.array(g, "int64")))
        path = os.path.join(folder, f"part-{i}.parquet")
        writers.append(lambda part=part, path=path: pq.write_table(part, path))
    return writers


def test_stream_equals_batch_across_restarts(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/incoming"
    files = arrival_files(f"{small_dir}/style_requests.parquet", source, [[2], [0], [1, 3]])
    items = prepared_items(spark, small_dir)
    sink, ckpt = f"{scratch_dir}/answers", f"{scratch_dir}/checkpoint"
    files[0]()
    files[1]()
    stream.run_answer_stream(spark, source, items, 42, sink, ckpt, max_files=1)
    first = stream.answers_view(spark, sink).count()
    files[2]()
    stream.run_answer_stream(spark, source, items, 42, sink, ckpt, max_files=1)
    stream.run_answer_stream(spark, source, items, 42, sink, ckpt, max_files=1)
    final = rows_of(stream.answers_view(spark, sink))
    batch = rows_of(styling.answers_with_route(spark, small_dir, seed=42).select(*Q.ANSWER_COLUMNS))
    assert 0 < first < sum(final.values())
    assert final == batch


def test_unanswered_reasons_on_hand_rows(spark):
    from outfitry.operators.prepare import prepare_wardrobe

    from .test_outfit_cases import item, raw
    garments = raw(spark, [item("U1", "1", "Top", "Polo", gender="Men", occ="Casual"),
                           item("U2", "2", "Top ", "Polo")])
    ts = dt.datetime(2025, 3, 1)
    reqs = spark.createDataFrame([(1, ts, None, "Casual looks for men", "chat"),
                                  (2, ts, "U9", "Casual looks for men", "chat"),
                                  (3, ts, "U1", "Formal looks for men", "chat"),
                                  (4, ts, "U1", "Casual looks for men", "chat"),
                                  (5, ts, "U2", "Formal looks for women", "chat")], STYLE_REQUESTS_SCHEMA)
    answers = Q.answer(Q.route_requests(reqs), prepare_wardrobe(garments), seed=1)
    got = {r.request_id: r.reason for r in Q.unanswered(answers, garments).collect()}
    assert got == {1: "no_user", 2: "no_wardrobe", 3: "no_candidates", 5: "no_candidates"}
    top = {r.request_id: r.top_id for r in answers.collect()}
    assert top[4] == "001" and top[3] is None


def test_dress_wish_and_seeds(spark, small_dir):
    from outfitry.operators.prepare import prepare_wardrobe

    from .test_outfit_cases import item, raw
    garments = raw(spark, [item("U1", "1", "Top", "Maxi Dress"), item("U1", "2", "Top", "Polo"),
                           item("U1", "3", "Bottom", "Skirt"), item("U1", "4", "Bag", "Tote"),
                           item("U1", "5", "Top", "Shirt", gender="Men")])
    ts = dt.datetime(2025, 3, 1)
    reqs = spark.createDataFrame([(i, ts, "U1", "Anything with a dress", "chat") for i in range(20)],
                                 STYLE_REQUESTS_SCHEMA)
    rows = Q.answer(Q.route_requests(reqs), prepare_wardrobe(garments), seed=3).collect()
    assert all(r.gender == "Women" and r.top_id == "001" and r.bottom_id is None and r.bag_id == "004" for r in rows)
    a = rows_of(styling.answers_with_route(spark, small_dir, seed=1))
    b = rows_of(styling.answers_with_route(spark, small_dir, seed=2))
    assert a != b


def test_answers_of_one_batch_are_read_without_a_shuffle(spark, small_dir, scratch_dir):
    sink = f"{scratch_dir}/answers"
    stream.run_answer_stream(spark, f"{small_dir}/style_requests.parquet", prepared_items(spark, small_dir), 42, sink, f"{scratch_dir}/ckpt")
    view = stream.answers_view(spark, sink)
    assert "Exchange" not in plan_of(view)
    assert rows_of(view) == rows_of(styling.answer_requests(spark, small_dir))
