"""Telling the languages of documents, which may mix several.

Labelled documents give each language a distribution over character trigrams.
A document is taken as a mixture: expectation maximisation finds the share of
each language in its trigrams, and a penalty for each further language decides
how many of them it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents

BUCKETS = 1 << 16  # trigrams are counted by hash
SMOOTHING = 0.1
ROUNDS = 12
PRIOR = 0.5  # trigrams that each language has before any is seen
UNKNOWN = "und"


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of a lower-cased text and how often each occurs."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    mixed = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount(mixed >> np.uint32(16), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def mixture(p: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The share of each language, for probabilities `p` (languages x trigrams) seen `n` times each."""
    share = np.full(len(p), 1 / len(p))
    total = n.sum() + PRIOR * len(p)
    for _ in range(ROUNDS):
        joint = p * share[:, None]
        now = (joint @ (n / joint.sum(axis=0)) + PRIOR) / total
        if np.abs(now - share).max() < 1e-3:
            return now
        share = now
    return share


def languages_of(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Shares of all languages and the chosen set, the largest first.

    The set grows by the language with the next largest share as long as the
    log-likelihood gains more than the Bayesian information criterion asks.
    """
    share = mixture(p, n)
    order = np.argsort(-share, kind="stable")
    cost = np.log(max(2.0, n.sum()))
    alone = n @ np.log(p[order[0]])
    if n @ np.log(share @ p) - alone <= cost:  # no set can gain more than all languages together
        return share, [int(order[0])]
    chosen, best = 1, alone
    for k in range(2, len(order) + 1):
        some = order[:k]
        likelihood = n @ np.log(mixture(p[some], n) @ p[some]) - cost * (k - 1)
        if likelihood <= best:
            break
        chosen, best = k, likelihood
    return share, [int(i) for i in order[:chosen]]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log-free trigram probabilities of each language, from all labelled documents.

    Rows without text or label are left out. What reaches the driver is bounded
    by the number of languages times `BUCKETS`.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                buckets, n = trigram_counts(text)
                sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[buckets] += n
        for lang, n in sums.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (rows.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    model = {}
    for lang, own in sorted(counts.groupby("lang")):
        n = np.full(BUCKETS, SMOOTHING)
        n[own["bucket"]] += own["n"]
        model[lang] = n / n.sum()
    return model


def with_language(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text",
                  into: str = "language") -> DataFrame:
    """`docs` with a struct `into`: main language `lang`, its share `score`, and all `languages` found.

    Texts that are null or have no letter, and all texts if the model is
    empty, get 'und', score 0 and no languages. Repeated rows agree, an empty
    table stays empty and an input column named `into` is replaced.
    """
    names = list(model)
    table = docs.sparkSession.sparkContext.broadcast(np.array([model[k] for k in names]))

    @F.pandas_udf("lang string, score double, languages array<string>")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = []
            for text in batch:
                if not names or not has_letter(text):
                    found.append((UNKNOWN, 0.0, []))
                    continue
                buckets, n = trigram_counts(text)
                share, chosen = languages_of(table.value[:, buckets], n)
                found.append((names[chosen[0]], float(share[chosen[0]]), [names[i] for i in chosen]))
            yield pd.DataFrame(found, columns=["lang", "score", "languages"])

    return docs.withColumn(into, predict(F.col(text_col)))


def fold(id_col: str, folds: int) -> Column:
    """A stable part of the documents, 0 to folds - 1, by id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labelled documents is kept out of training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = learn_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.languages").alias("languages"))
