"""Small tables of documents for the tests. All texts are made up for them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int, shard string, kind string, leaks int"
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "ve", "zu"]


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    """Documents 0, 1, ... with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, langs[i] if langs else None, sources[i] if sources else None, "x", 1, "s", "k", 2)
         for i, t in enumerate(texts)], SCHEMA)


# Null, empty, only white space, one word, other scripts, repeated text, one very long word.
ODD_TEXTS = [None, "", " \n\t ", "one", "日本語 \U0001f600 été", "same words again", "same words again", "x" * 50_000]
