"""Ranked documents equal those of a plain scoring of every document."""

import math
import re
from collections import Counter

from outfitry.llm import lexical_search
from outfitry.llm.lexical_search import benchmark_search, search
from tests.llm.tables import ODD_TEXTS, documents, prose

ITEMS = "item_id long, text string, doc_id string, rank int, score string"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, best=10):
    """(item, rank, document, score) for lists of (id, text)."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            score = 0
            for t in set(terms(text)) & set(c):
                m = 100 - 90 + (90 * c.total() * n_docs) // total
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


def as_rows(df):
    return sorted(tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in df.collect())


def test_small_tables(spark, small_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert as_rows(benchmark_search(spark, small_dir)) == plain_search(docs, items)


def test_many_blocks_and_bundles(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUNDLE", 5)
    texts = [prose(5 + i % 40, i % 90) for i in range(130)] + ["common words"] * 30 + ODD_TEXTS
    items = [(i, prose(6, i) + " Common WORDS") for i in range(12)] + [(90, None), (91, ""), (92, "!?"), (93, "été-日本語")]
    queries = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in items], ITEMS)
    for best in (1, 10, 500):
        assert as_rows(search(documents(spark, texts).repartition(7), queries, best)) == plain_search(
            list(enumerate(texts)), items, best)


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "red hat"), (1, "red hat"), (None, "red hat"), (2, "blue"), (3, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "red"), (7, "red"), (7, "hat"), (None, "blue")], "item_id long, text string")
    found = search(docs, queries).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(None, 1, 2), (7, 1, 1), (7, 2, 1), (7, 3, None)]
    assert found[1]["score"] == found[3]["score"] > 0
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0
