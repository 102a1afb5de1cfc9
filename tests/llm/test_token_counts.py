"""Token counts equal those of the library that the vocabulary belongs to."""

import os
import random

import sentencepiece

from outfitry.llm.token_counts import PairMerger, document_token_counts, with_token_counts
from tests.llm.tables import ODD_TEXTS, documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library():
    with open(MODEL, "rb") as f:
        merger = PairMerger(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab e\n\t▁  the<s>é日本語\0\U0001f600|.,0123ing", k=rng.randint(0, 40))) for _ in range(3_000)]
    texts += ["<s> </s> <unk> <0x0A>", prose(500, 1)]
    assert [merger.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_odd_rows(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = with_token_counts(documents(spark, ODD_TEXTS), MODEL).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(library.encode(t or "")) for t in ODD_TEXTS]
    assert with_token_counts(documents(spark, []), MODEL).count() == 0


def test_limit(spark, small_dir):
    rows = document_token_counts(spark, small_dir, limit=500).collect()
    assert {r["over_limit"] for r in rows} == {True, False}
    assert all(r["over_limit"] == (r["n_tokens"] > 500) for r in rows)
