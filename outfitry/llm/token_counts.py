"""Counting the tokens of documents without producing them.

A byte-pair vocabulary joins adjacent symbols in order of rank. The number
of tokens is the number of symbols at the start minus the joins made, so a
count needs no token ids. Joins run over a linked list of symbols with a heap
of the pairs that can be joined.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents

SPACE = "▁"  # stands for a space in the vocabulary
REMEMBERED_PARTS = 800_000


class PairMerger(dict):
    """Token counts of text parts, worked out when first asked for.

    `model` is the serialized sentencepiece byte-pair model. The mapping
    remembers up to `REMEMBERED_PARTS` parts and then starts afresh, which
    bounds its memory and changes no count.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        normal = [i for i in range(p.get_piece_size())
                  if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.ranks = {p.id_to_piece(i): -p.get_score(i) for i in normal}
        joined = {c for piece in self.ranks if len(piece) > 1 for c in piece} - {SPACE}
        some = "".join(map(re.escape, sorted(joined)))
        # No piece holds a space after another character, and characters that
        # occur in no longer piece join nothing: text falls apart there.
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("pieces that span several words are not supported")
        self.parts = re.compile(f"{SPACE}*[{some}]+|{SPACE}+|[^{SPACE}{some}]")

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null or empty text."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.parts.findall(self.processor.normalize(text))))

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        n = self[part] = self._tokens(part)
        return n

    def _tokens(self, part: str) -> int:
        ranks, n = self.ranks, len(part)
        # A character without a piece of its own counts as its UTF-8 bytes.
        total = sum(1 if c in ranks else len(c.encode()) for c in part)
        symbols, after, before = list(part), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := part[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or not symbols[i] or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one side has been joined to something else meanwhile
            symbols[i], symbols[j] = pair, ""
            total -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (joined := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[joined], i, joined))
            h = before[i]
            if h >= 0 and (joined := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[joined], h, joined))
        return total


def with_token_counts(docs: DataFrame, model_path: str, text_col: str = "text",
                      count_col: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text in `count_col`.

    Null and empty texts have 0 tokens, repeated rows are counted each, an
    empty table stays empty, and an input column named `count_col` is replaced.
    The model file is read once by the driver and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = PairMerger(model.value)
        for batch in texts:
            yield pd.Series([merger.count(t) for t in batch], dtype="int64")

    return docs.withColumn(count_col, tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
