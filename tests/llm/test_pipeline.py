"""The stages on small tables: what each one keeps."""

import corpus_pipeline
from tests.llm.tables import prose


def test_stages(spark, scratch_dir):
    item = prose(25, 500)
    texts = [prose(150, i) for i in range(60)]
    texts += [texts[3], texts[4] + " more", prose(100, 90) + " " + item, None, "", "12 34"]
    rows = [(i, t, "aa", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), docs.schema)
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert kept == {"language": set(range(63)), "near_duplicates": {*range(60), 62}, "decontamination": set(range(60))}

    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert {r["doc_id"] for r in result.collect()} <= set(range(60))


def test_unlabelled_documents_stay(spark, scratch_dir):
    texts = [prose(50, 1), "日本語", "12 34", "", None]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir).collect()
        assert sorted(r["doc_id"] for r in kept) == [0, 1]


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_rows_with_one_id_and_without_any(spark, scratch_dir):
    text = prose(80, 1)
    rows = [(1, text, "aa", "s", 1), (1, text, "aa", "s", 1), (None, prose(80, 2), "aa", None, None), (2, prose(80, 3), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(r["doc_id"] or 0 for r in stages["near_duplicates"](spark, docs, scratch_dir).collect()) == [0, 1, 2]
    unnamed = spark.createDataFrame([(None, prose(80, i % 4), "aa", "s", 1) for i in range(8)], docs.schema)
    kept = spark.createDataFrame(stages["near_duplicates"](spark, unnamed, scratch_dir).collect(), docs.schema)
    assert sorted(r["text"] for r in kept.collect()) == sorted(prose(80, i) for i in range(4))
    assert stages["mixing"](spark, kept, scratch_dir).count() == 4
    assert stages["decontamination"](spark, docs, scratch_dir).count() == 4
    mixed = [r["doc_id"] for r in stages["mixing"](spark, docs, scratch_dir).collect()]
    assert mixed.count(1) in (0, 2, 4, 6)
    assert stages["sharding"](spark, docs, scratch_dir).count() == 4
