"""Benchmark items are retrieved as a full search would, and found in texts that hold them."""

import random
from collections import defaultdict

from outfitry.llm import decontamination
from outfitry.llm.decontamination import ItemIndex, question_and_answer, with_leaks
from tests.llm.tables import ODD_TEXTS, documents, prose


def test_retrieval_equals_full_search(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 4)
    rng = random.Random(3)
    words = prose(60, 1).split()
    index = ItemIndex([(i, " ".join(rng.choices(words, k=30))) for i in range(120)])
    for _ in range(100):
        terms = rng.sample(range(len(index.codes)), rng.randint(1, 80))
        scores = defaultdict(float)
        for t in terms:
            for item, weight in zip(*index.postings[t][:2]):
                scores[item] += weight
        for threshold in (0.02, 0.1, 0.3):
            assert {i for i, _ in index.retrieve(terms, threshold)} == {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_question_and_answer():
    assert question_and_answer("What is it? It is blue. A sky.") == (["what", "is", "it", "it", "is", "blue"], ["a", "sky"])
    assert question_and_answer("one two three") == (["one", "two"], ["three"])


def test_finds_items_wherever_they_stand(spark):
    items = [prose(12, i).capitalize() + "? " + prose(8, 50 + i).capitalize() + "." for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (30, items[4]), (31, None), (32, "too short"), (None, items[5])],
                                      "item_id long, text string")
    question_only = items[3].split("?")[0]
    texts = [prose(500, 100), prose(77, 101) + " " + items[2].upper() + " " + prose(300, 102), items[4], question_only,
             items[0].replace("?", " -") + "\n" + items[1], *ODD_TEXTS]
    rows = with_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [sorted(x["item_id"] for x in r["leaks"]) for r in rows] == [[], [2], [4, 30], [], [0, 1]] + [[]] * len(ODD_TEXTS)
    assert with_leaks(documents(spark, []), benchmark).count() == 0
    assert with_leaks(documents(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Hamlet? Shakespeare.", "水的化学式是什么？水分子由氢和氧组成，化学式是H2O。", "日本の首都は？東京。",
             "เมืองหลวงของไทยคืออะไร กรุงเทพ", "Hamlet", "Red? Blue."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [prose(40, 1) + " who wrote HAMLET? shakespeare! " + prose(40, 2), "今天的课。" + items[1] + "下课了。",
             "問題：" + items[2] + "次の問題", "ถาม " + items[3] + " ครับ", "Shakespeare wrote Hamlet. Who else?",
             "東京は日本の首都です。", "Red, blue"]
    rows = with_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in rows] == [[0], [1], [2], [3], [], [], [5]]
    rows = with_leaks(documents(spark, texts), benchmark.where("item_id = 0")).orderBy("doc_id").collect()
    assert [len(r["leaks"]) for r in rows] == [1, 0, 0, 0, 0, 0, 0]


def test_parts_of_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 400)
    items = [prose(20, i) for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = with_leaks(documents(spark, items), benchmark).collect()
    assert all([x["item_id"] for x in r["leaks"]] == [r["doc_id"]] for r in rows)


def test_parts_score_like_one_index(spark, monkeypatch):
    items = [prose(10 + 3 * i, i % 7) + " " + prose(12, 100 + i) for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [prose(30, 200 + i) + " " + " ".join(t.split()[i % 9:-(i % 5) - 1]) + " " + prose(90, 300 + i) for i, t in enumerate(items)]

    def found():
        rows = with_leaks(documents(spark, texts), benchmark).collect()
        return {(r["doc_id"], x["item_id"], round(x["score"], 9), x["question"], x["answer"]) for r in rows for x in r["leaks"]}

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1_500)
    assert whole and found() == whole


def test_parts_of_short_items_only(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 20)
    benchmark = spark.createDataFrame([(0, "Red? Blue."), (1, "Who is it? Me."), (2, "Big? Very.")], "item_id long, text string")
    rows = with_leaks(documents(spark, ["so red, blue", "x y"]), benchmark).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r["leaks"]] for r in rows] == [[0], []]
