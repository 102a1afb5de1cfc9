"""The learned outfit function of request texts."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import PipelineModel

from outfitry.operators.tool_learning import learn_tools, predict_tools
from outfitry.plans import assistant


def test_predictions_on_logged_choices(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = assistant.learn_tool_choices(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/style_requests.parquet").select("request_id").distinct().count()
    texts = {r.request_id: r.request for r in assistant.route_requests(spark, folder).collect()}
    of_text = {}
    for r in rows:
        assert of_text.setdefault(texts[r.request_id], r.tool) == r.tool is not None

    routed = assistant.route_requests(spark, folder)
    chosen = {r.request_id: r.chosen_tool for r in assistant.tool_choices(
        spark.read.parquet(f"{folder}/model_decisions.parquet"), routed).where("chosen_tool is not null").collect()}
    held = [r for r in rows if r.held_out]
    assert {r.tool for r in rows} <= set(chosen.values()) and all(r.request_id in chosen for r in held)
    assert 0.15 < len(held) / sum(i in texts for i in chosen) < 0.25
    right = sum(chosen[r.request_id] == r.tool for r in held) / len(held)
    assert right >= 0.65

    report = spark.table("styling.tool_choice_model").first()
    assert abs(report.accuracy - right) < 1e-9 and report.n_held_out == len(held)
    learned = Counter(t for i, t in chosen.items() if i in texts and i not in {r.request_id for r in held})
    commonest = learned.most_common(1)[0][0]
    assert abs(report.commonest_accuracy - sum(chosen[r.request_id] == commonest for r in held) / len(held)) < 1e-9
    again = predict_tools(PipelineModel.load(report.path), routed.select("request_id", "request")).collect()
    assert {r.request_id: r.tool for r in again} == {r.request_id: r.tool for r in rows}


def test_few_choices(spark):
    schema = "request_id long, request string, tool string"
    assert learn_tools(spark.createDataFrame([], schema), 1) is None
    for n in range(1, 4):
        few = learn_tools(spark.createDataFrame([(i, None, "a") for i in range(n)], schema), 1)
        asked = spark.createDataFrame([(9, "anything"), (10, None), (11, "")], "request_id long, request string")
        assert [r.tool for r in predict_tools(few.model, asked).collect()] == ["a"] * 3
