"""What is removed equals a plain search over all windows."""

import random

import pytest

from outfitry.llm import repeated_passages
from outfitry.llm.repeated_passages import without_repeats
from tests.llm.tables import ODD_TEXTS, documents, prose


def plain(texts: list) -> dict:
    """Words kept of each document, by comparing every window with all earlier documents."""
    seen: dict[tuple, int] = {}
    kept = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                covered.update(range(k, k + 13))
        kept[i] = " ".join(w for k, w in enumerate(words) if k not in covered)
    return kept


def texts() -> list:
    rng = random.Random(8)
    passage, line = prose(70, 1).split(), prose(9, 2)
    made = []
    for i in range(60):
        a = rng.randint(0, 50)
        part = passage[a:a + rng.randint(5, 60)]
        if i % 4 == 0:
            part[len(part) // 2] = f"changed{i}"
        made.append(" ".join([prose(rng.randint(0, 30), 100 + i), *part, line, prose(rng.randint(0, 30), 200 + i)]))
    return [*made, "to be " * 30, "to be " * 30, "is " * 40, "as " * 40, made[7], made[7], *ODD_TEXTS]


@pytest.mark.parametrize("common", [20_000, 2])
def test_equals_plain_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "SHARD_ROWS", 50)
    made = texts()
    rows = without_repeats(documents(spark, made)).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == plain(made)
    assert all(r["n_words"] - r["n_removed"] == len(r["kept"].split()) for r in rows)


def test_order_of_rows_does_not_matter_and_empty(spark):
    made = texts()
    rows = without_repeats(documents(spark, made).repartition(5, "doc_id")).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == plain(made)
    assert without_repeats(documents(spark, [])).count() == 0


def test_rows_without_an_id_stay_whole(spark):
    text = prose(30, 1)
    rows = without_repeats(spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (3, 0), (3, 0), (4, 30)]
