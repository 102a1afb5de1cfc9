"""Text measures on hand-made texts, and what compression rejects."""

import base64
import random

from outfitry.llm.quality import repeated_lines, repeated_words, with_quality
from tests.llm.tables import ODD_TEXTS, documents, prose


def test_repeats():
    assert repeated_words("a b c x a b c".split()) == 6
    assert repeated_words("a a a a a".split()) == 5
    assert repeated_words("a b c d".split()) == 0
    assert repeated_lines("a\n\n\na\nb\na ") == 1


def test_verdicts(spark):
    noise = base64.b85encode(random.Random(2).randbytes(9_000)).decode()
    part_noise = prose(3_000, 1) + noise
    texts = [prose(400, 1), "again and " * 400, noise, part_noise, prose(60, 5), "ab #* |\nab #* |"]
    rows = [r["quality"] for r in with_quality(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [r["usual_ratio"] for r in rows] == [True, False, False, False, True, True]
    last = rows[-1]
    assert (last["n_words"], last["word_chars"], last["n_symbols"], last["n_dup_lines"], last["n_repeat_words"]) == (6, 10, 6, 1, 6)


def test_encoded_text_of_any_length(spark):
    # Encoded random bytes in short lines and random Chinese characters, made up for the test.
    rng = random.Random(4)
    lengths = [256, 383, 384, 511, 512, 1_023, 1_024, 2_000, 4_095, 4_096, 9_000, 16_384, 20_000]
    encoded = [base64.b64encode(rng.randbytes(n)).decode() for n in lengths for _ in range(3)]
    lines = ["\n".join(t[i:i + 20] for i in range(0, len(t), 20))[:n] for t, n in zip(encoded, sorted(lengths * 3))]
    chinese = ["".join(chr(0x4E00 + int(rng.paretovariate(0.4)) % 3_000) for _ in range(n)) for n in (100, 200, 400)]
    others = [prose(n, n) for n in (50, 80, 150, 400, 1_500)] + chinese
    rows = with_quality(documents(spark, lines + others)).orderBy("doc_id").collect()
    assert [r["quality"]["usual_ratio"] for r in rows] == [False] * len(lines) + [True] * len(others)


def test_odd_rows(spark):
    rows = with_quality(documents(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    assert [r["quality"]["n_words"] for r in rows] == [0, 0, 0, 1, 3, 3, 3, 1]
    assert with_quality(documents(spark, [])).count() == 0
