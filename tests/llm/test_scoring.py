"""Scores against plain sums over all segmentations and on held-out text."""

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from outfitry.llm import piece_lattice
from outfitry.llm.piece_lattice import SPACE, PieceLattice
from outfitry.llm.scoring import learn_pieces, score_documents, vocabulary_pieces
from tests.llm.tables import ODD_TEXTS, documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = [SPACE, SPACE + "a", "a", "b", "ab", "ba", "aba"]


def cuts(word: str) -> list[list[str]]:
    return [[word[:n], *rest] for n in range(1, len(word) + 1) for rest in cuts(word[n:])] if word else [[]]


def test_lattice_sums_over_all_cuts():
    p = np.arange(1, len(PIECES) + 257) / 40_000
    lattice = PieceLattice(PIECES, np.log(p))
    words = ["a", "abab", "bab", "aé"]
    weight = dict(zip(PIECES, p)) | {"é": math.prod(p[len(PIECES) + b] for b in "é".encode())}
    ways = {w: [(c, math.prod(weight.get(x, 0) for x in c)) for c in cuts(SPACE + w)] for w in words}
    assert np.allclose(lattice.log_probabilities(words), [math.log(sum(x for _, x in ways[w])) for w in words])

    want = Counter()
    for w, times in zip(words, (1, 2, 3, 4)):
        for c, x in ways[w]:
            for piece in c:
                want[piece] += times * x / sum(y for _, y in ways[w])
    counts = lattice.expected_counts(words, np.array([1.0, 2, 3, 4]))
    assert np.allclose(counts[:len(PIECES)], [want[x] for x in PIECES])
    assert np.isclose(counts[len(PIECES) + "é".encode()[0]], want["é"])


def test_long_words_are_cut_like_short_ones(monkeypatch):
    pieces = vocabulary_pieces(MODEL)
    p = 1 / (np.arange(len(pieces) + 256) + 10.0)
    lattice = PieceLattice(pieces, np.log(p / p.sum()))
    words = [prose(40, 1).replace(" ", ""), "short", "x" * 700, "日本語é\U0001f600" * 60]
    times = np.array([1.0, 5, 2, 3])
    scores, counts = lattice.log_probabilities(words), lattice.expected_counts(words, times)
    monkeypatch.setattr(piece_lattice, "LONG_WORD", 20)
    monkeypatch.setattr(piece_lattice, "STRETCH", 37)
    assert np.allclose(lattice.log_probabilities(words), scores, rtol=1e-12)
    assert np.allclose(lattice.expected_counts(words, times), counts, atol=1e-9)


def test_scores(spark):
    texts = [*(prose(200, i) for i in range(40)), *ODD_TEXTS, prose(200, 99), prose(200, 99)[::-1].replace("a", "q")]
    rows = score_documents(documents(spark, texts), F.col("doc_id") < 40, MODEL).orderBy("doc_id").collect()
    words = [[*(t or "").lower().split(), ""] for t in texts]
    c = Counter(w for own in words[:40] for w in own)
    n, v = c.total(), len(c)
    for r, own in zip(rows, words, strict=True):
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in c for w in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert math.isfinite(r["score"]) and r["score"] < 0
    # Text of the same kind is likelier than the same letters in an unknown order.
    assert rows[-2]["score"] > rows[-1]["score"] + 100


def test_score_is_the_sum_over_all_cuts_of_every_word(spark):
    texts = ["banana band banana", "banana", "band and", None, "banana unseen"]
    docs = documents(spark, texts)
    counts = Counter(w for t in texts[:4] for w in (t or "").split())
    words = spark.createDataFrame(list(counts.items()), "word string, c long")
    lattice, end = learn_pieces(words, vocabulary_pieces(MODEL), 4)
    assert math.isclose(np.exp(lattice.log_p).sum() + math.exp(end), 1)
    rows = score_documents(docs, F.col("doc_id") < 4, MODEL).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        want = lattice.log_probabilities((text or "").split()).sum() + end
        assert math.isclose(r["score"], want / math.log(10), rel_tol=1e-9)


def test_pieces_are_learned_from_how_often_words_occur(spark):
    words = spark.createDataFrame([("banana", 1000), ("window", 1)], "word string, c long")
    lattice, _ = learn_pieces(words, vocabulary_pieces(MODEL), 1)
    often, once = lattice.log_probabilities(["banana", "window"])
    assert often > once + math.log(100)


def test_no_training_and_no_rows(spark):
    rows = score_documents(documents(spark, ["a b", None]), F.lit(None).cast("boolean"), MODEL).orderBy("doc_id").collect()
    assert [r["train_tokens"] for r in rows] == [0, 0] and all(math.isfinite(r["score"]) for r in rows)
    assert score_documents(documents(spark, []), F.lit(True), MODEL).count() == 0
