"""Scoring documents by the probability that a language model gives their text.

The model draws a text piece by piece from an existing subword vocabulary,
until it draws the end. The probability of a text is the sum over all ways to
cut it into pieces. No piece reaches across words, so this is the product of
the sums of its words. The weights of the pieces and of the end are learned
from the training documents by expectation maximisation.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.language import fold
from outfitry.llm.piece_lattice import LONGEST, PieceLattice
from outfitry.llm.text import read_documents
from outfitry.session import materialize

END = ""  # the token after the last word
ROUNDS = 5  # later rounds change the probability of a text by less than 0.1 % of its logarithm
SMOOTHING = 0.01  # times that each piece counts as seen before training
FREQUENT = 1_000_000  # every task holds the scores of words above this part of all; there can be no more of them
HELD_WORDS = 500_000  # different words that a task counts before it passes them on


def vocabulary_pieces(model_path: str) -> list[str]:
    """The text pieces of a sentencepiece vocabulary, most frequent first."""
    p = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [piece for i in range(p.get_piece_size())
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i)) and len(piece := p.id_to_piece(i)) <= LONGEST]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c, total): how often each token occurs in training documents and in all.

    `docs` has columns text and train. Words are in lower case (A to Z only).
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            words = list(sums[False].keys() | sums[True].keys())
            c = np.array([sums[True][w] for w in words], dtype=np.int64)
            total = c + np.array([sums[False][w] for w in words], dtype=np.int64)
            return pd.DataFrame({"word": [w.decode() for w in words], "c": c, "total": total})

        sums = {False: Counter(), True: Counter()}
        for batch in batches:
            for text, train in zip(batch["text"], batch["train"]):
                own = sums[bool(train)]
                own.update((text or "").encode().lower().split())
                own[END.encode()] += 1
            if sum(map(len, sums.values())) > HELD_WORDS:
                yield rows()
                sums = {False: Counter(), True: Counter()}
        if any(sums.values()):
            yield rows()

    return (docs.mapInPandas(count, "word string, c long, total long")
            .groupBy("word").agg(F.sum("c").alias("c"), F.sum("total").alias("total")))


def learn_pieces(words: DataFrame, pieces: list[str], ends: int) -> tuple[PieceLattice, float]:
    """A lattice whose weights make the training documents most likely, and the log probability of the end.

    `words` has each different word and how often it occurs (c), `ends` is the
    number of documents. Starts from the order of the vocabulary. Each round
    adds up expected counts of the pieces, so only as many numbers as there are
    pieces reach the driver.
    """
    spark, size = words.sparkSession, len(pieces) + 256
    counts = 1 / (np.arange(size) + 10.0)
    lattice = PieceLattice(pieces, np.log(counts / counts.sum()))
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            sums = np.zeros(size)
            for batch in batches:
                sums += shared.value.expected_counts(batch["word"].tolist(), batch["c"].to_numpy(dtype=float))
            used = np.flatnonzero(sums)
            if len(used):
                yield pd.DataFrame({"piece": used, "n": sums[used]})

        found = (words.select("word", "c").mapInPandas(expect, "piece int, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full(size, SMOOTHING)
        counts[found["piece"]] += found["n"]
        total = counts.sum() + ends + SMOOTHING
        lattice = PieceLattice(pieces, np.log(counts / total))
    return lattice, math.log((ends + SMOOTHING) / total)


def score_documents(docs: DataFrame, train: Column, model_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Scores of all documents by a model learned from those where `train` is true.

    Returns a row for each row of `docs`: its id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (word counts with half a count
    added, all unseen words alike) and score (the model's), both logarithms to
    base 10. A null or empty text is just an end. Where `train` is null the
    document is not learned from. Without any training documents all pieces
    are equally likely. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    words = materialize(count_words(rows.select("text", "train")))
    n, v, everything, ends = (x or 0 for x in words.agg(
        F.sum("c"), F.count_if(F.col("c") > 0), F.sum("total"), F.sum(F.when(F.col("word") == END, F.col("c")))).first())
    lattice, end = learn_pieces(words.where("c > 0").where(F.col("word") != END), vocabulary_pieces(model_path), ends)
    shared = spark.sparkContext.broadcast(lattice)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for word in batches:
            yield pd.Series(np.where(word == END, end, shared.value.log_probabilities(word.tolist())) / math.log(10))

    base = F.log10((F.col("c") + 0.5) / F.lit(n + 0.5 * (v + 1)))
    scored = materialize(words.select("word", "c", "total", base.alias("base"), score("word").alias("score")))
    top = scored.where(F.col("total") * FREQUENT > everything).toPandas()
    frequent = spark.sparkContext.broadcast(
        {w.encode(): x for w, *x in top[["word", "c", "base", "score"]].itertuples(index=False)})
    names = ["row", "id", "word", "n", "tokens", "known", "base_sum", "score_sum"]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over a document's frequent words, and a row for each other word."""
        held = frequent.value
        for batch in batches:
            out = []
            for row, doc, text in zip(batch["row"].tolist(), batch["id"].tolist(), batch["text"]):
                counts = Counter((text or "").encode().lower().split())
                counts[END.encode()] = 1
                known, base_sum, score_sum = 0, 0.0, 0.0
                for word, times in counts.items():
                    if (x := held.get(word)) is None:
                        out.append((row, doc, word.decode(), times, 0, 0, 0.0, 0.0))
                        continue
                    known += times * (x[0] > 0)
                    base_sum += times * x[1]
                    score_sum += times * x[2]
                # No word holds a line end, so this row meets none in the join.
                out.append((row, doc, f"\n{row}", 0, counts.total(), known, base_sum, score_sum))
            yield pd.DataFrame(out, columns=names)

    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.select("row", "id", "text").mapInPandas(
        look_up, f"row long, id {kind}, word string, n int, tokens long, known long, base_sum double, score_sum double")
    joined = parts.join(scored.select("word", "c", "base", "score"), "word", "left")
    times = F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)
    add = lambda own, rare: F.sum(F.col(own) + F.coalesce(times * rare, F.lit(0)))
    return joined.groupBy("row", "id").agg(
        F.sum("tokens").alias("n_tokens"),
        add("known", (F.col("c") > 0).cast("long")).alias("n_known"),
        add("base_sum", F.col("base")).alias("base_score"), add("score_sum", F.col("score")).alias("score"),
    ).select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
             "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is kept out of training."""
    held_out = fold("doc_id", 5) == 1
    docs = read_documents(spark, data_dir)
    scores = score_documents(docs, ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
