"""Languages on held-out texts and on mixtures. The languages are made up from different syllables."""

import random

from outfitry.llm.language import learn_languages, with_language
from tests.llm.tables import ODD_TEXTS, documents

PARTS = {"aa": ["ban", "tor", "el", "iso"], "bb": ["kru", "ügt", "schn", "ost"], "cc": ["lle", "qua", "éto", "ami"]}


def text_in(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_mixed_and_odd(spark):
    langs = [k for k in PARTS for _ in range(20)] + [None, "aa"]
    texts = [text_in(k, 40, i) for i, k in enumerate(langs[:60])] + ["no label", None]
    model = learn_languages(documents(spark, texts, langs))
    assert list(model) == ["aa", "bb", "cc"]

    new = [text_in(k, n, 99) for k in PARTS for n in (3, 200)]
    mixed = text_in("aa", 120, 5) + " " + text_in("bb", 60, 6)
    rows = with_language(documents(spark, [*new, mixed, "12 34 -", *ODD_TEXTS]), model).orderBy("doc_id").collect()
    found = [r["language"] for r in rows]
    assert [f["lang"] for f in found[:6]] == ["aa", "aa", "bb", "bb", "cc", "cc"]
    assert all(len(f["languages"]) == 1 for f in found[:6])
    assert found[6]["languages"] == ["aa", "bb"] and 0.5 < found[6]["score"] < 0.8
    assert [(f["lang"], f["score"]) for f in found[7:11]] == [("und", 0.0)] * 4
    assert all(0 <= f["score"] <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    model = learn_languages(documents(spark, []))
    assert model == {}
    assert with_language(documents(spark, ["a b"]), model).first()["language"]["lang"] == "und"
    assert with_language(documents(spark, []), model).count() == 0
