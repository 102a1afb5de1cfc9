"""Finding passages of benchmark items in training documents.

The items are indexed by pairs of adjacent words with BM25 weights. Every
passage of every document is a query. Block-max WAND retrieves all items above
the threshold: it keeps the posting lists sorted by item and skips items, and
whole blocks of them, whose best possible score is too low. What it retrieves
counts only if both the question and the answer of the item occur in the passage.
Short items are too easily met in part, so they count only where all their words
follow each other.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents
from outfitry.session import materialize

# Letters, marks and digits of scripts that put no spaces between words: Thai, Lao,
# Tibetan, Burmese, Khmer, Japanese and Chinese. Each is a word of its own.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u0f20-\u0f33\u0f40-\u0fbc\u1000-\u1049\u1050-\u109f"
            "\u1780-\u17d3\u17e0-\u17e9\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3105-\u312f"
            "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SENTENCE_END = re.compile(r"(?<=[.?!\n])\s+|(?<=[。？！｡])\s*")
K1, B = 1.2, 0.75
BLOCK = 64  # postings that share one bound
THRESHOLD = 0.5  # part of an item's own score that a passage must reach
OVERLAP = 0.5  # part of the question's and of the answer's word pairs that it must hold
MIN_WORDS = 5  # parts of shorter items occur in ordinary text
CHARACTERS_A_WORD = 3  # about so many make a word in scripts without spaces
INDEX_BYTES = 1 << 24  # benchmark text in one index; a larger benchmark takes several


def tokens(text: str) -> list[str]:
    text = text.lower()
    return (WORD if text.isascii() or not CHARACTER.search(text) else WORD_OR_CHARACTER).findall(text)


def is_short(words: list[str]) -> bool:
    characters = sum(CHARACTER.match(w) is not None for w in words)
    return len(words) - characters + characters / CHARACTERS_A_WORD < MIN_WORDS


def pairs(words: list[str]) -> set[tuple[str, ...]]:
    """Pairs of adjacent words, or the only word."""
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and answer: all sentences but the last, and the last.

    If there is one sentence only, its last third is taken as the answer.
    """
    parts = [w for s in SENTENCE_END.split(text) if (w := tokens(s))]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    words = parts[0] if parts else []
    cut = len(words) - len(words) // 3
    return words[:cut], words[cut:]


class Statistics(NamedTuple):
    """What the scores of an item take from the other items of the benchmark."""

    n_items: int
    n_pairs: int
    longest: int  # words of the longest item
    shared: pa.Table  # word pairs `a`, `b` of more than one item, and the number `n` of those

    def spread(self) -> dict[tuple[str, str], int]:
        a, b, n = (self.shared[c].to_pylist() for c in ("a", "b", "n"))
        return dict(zip(zip(a, b), n))


class Cursor:
    """A place in the posting list of one term."""

    __slots__ = ("at", "ends", "items", "top", "tops", "weights")

    def __init__(self, postings: tuple[list[int], list[float], list[float]]):
        self.items, self.weights, self.tops = postings
        self.top, self.at = max(self.tops), 0

    @property
    def item(self) -> int:
        return self.items[self.at]

    def seek(self, item: int) -> bool:
        """Moves to the first posting from `item` on; false at the end of the list."""
        self.at = bisect_left(self.items, item, self.at)
        return self.at < len(self.items)

    def block(self, item: int) -> tuple[float, int]:
        """Highest weight in the block where `item` would be, and the block's last item."""
        i = bisect_left(self.items, item, self.at)
        if i == len(self.items):
            return 0.0, self.items[-1] if item <= self.items[-1] else 1 << 60
        k = i // BLOCK
        return self.tops[k], self.items[min(len(self.items), (k + 1) * BLOCK) - 1]


class ItemIndex:
    """BM25 index of benchmark items; an item's own text scores 1.

    If `items` are only a part of the benchmark, `whole` describes all of it.
    """

    def __init__(self, items: list[tuple[object, str]], whole: Statistics | None = None):
        split = [(i, text, tokens(text)) for i, text in items]
        self.items = [x for x in split if not is_short(x[2])]
        # Ids of the short items by their words, and the lengths of those that start with a pair of words.
        self.short: dict[tuple[str, ...], list] = defaultdict(list)
        self.starts: dict[tuple[str, ...], set[int]] = defaultdict(set)
        for i, text, w in split:
            if is_short(w) and all(question_and_answer(text)):
                self.short[tuple(w)].append(i)
                self.starts[tuple(w[:2])].add(len(w))
        counts = [Counter(zip(w, w[1:])) for *_, w in self.items]
        if whole:
            n_items, n_pairs, self.longest, spread = whole.n_items, whole.n_pairs, whole.longest, whole.spread()
        else:
            n_items, n_pairs = len(counts), sum(c.total() for c in counts)
            self.longest = max((len(w) for *_, w in self.items), default=0)
            spread = Counter(t for c in counts for t in c)
        mean = n_pairs / max(1, n_items)
        postings = defaultdict(lambda: ([], []))
        for k, c in enumerate(counts):
            norm = K1 * (1 - B + B * c.total() / mean)
            weights = {t: math.log1p((n_items - (m := spread.get(t, 1)) + 0.5) / (m + 0.5)) * n * (K1 + 1) / (n + norm)
                       for t, n in c.items()}
            own = sum(weights.values())
            for t, w in weights.items():
                postings[t][0].append(k)
                postings[t][1].append(w / own)
        self.words = {w: n for n, w in enumerate(sorted({w for t in postings for w in t}), 1)}
        code = {self.words[a] * (len(self.words) + 1) + self.words[b]: p for (a, b), p in postings.items()}
        self.codes = np.array(sorted(code), dtype=np.int64)
        self.postings = [(i, w, [max(w[k:k + BLOCK]) for k in range(0, len(w), BLOCK)])
                         for i, w in map(code.__getitem__, self.codes.tolist())]
        self.bounds = np.array([max(p[2]) for p in self.postings] + [0.0])
        self.parts = [tuple(map(pairs, question_and_answer(text))) for _, text, _ in self.items]

    def terms(self, words: list[str]) -> np.ndarray:
        """The term at each place of a text, or the number of terms where there is none."""
        ids = np.fromiter(map(self.words.get, words, [0] * len(words)), dtype=np.int64, count=len(words))
        codes = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * (len(self.words) + 1) + ids[1:], -1)
        found = np.full(len(codes), len(self.codes))
        known = np.flatnonzero(codes >= 0)
        at = np.minimum(np.searchsorted(self.codes, codes[known]), len(self.codes) - 1)
        hit = self.codes[at] == codes[known]
        found[known[hit]] = at[hit]
        return found

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score `threshold` or more for distinct terms, by block-max WAND."""
        threshold -= 1e-9
        live, found = [Cursor(self.postings[t]) for t in terms], []
        while live:
            live.sort(key=lambda c: c.item)
            bound, last = 0.0, None
            for k, c in enumerate(live):
                bound += c.top
                if bound >= threshold:
                    last = k
                    break
            if last is None:
                break
            pivot = live[last].item
            while last + 1 < len(live) and live[last + 1].item == pivot:
                last += 1
            ahead = live[:last + 1]
            blocks = [c.block(pivot) for c in ahead]
            if sum(top for top, _ in blocks) < threshold:
                target = min(end for _, end in blocks) + 1
                if last + 1 < len(live):
                    target = min(target, live[last + 1].item)
                target = max(target, pivot + 1)
            elif ahead[0].item == pivot:
                score = sum(c.weights[c.at] for c in ahead)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            live = [c for c in ahead if c.seek(target)] + live[last + 1:]
        return found

    def short_leaks(self, words: list[str]) -> list[tuple]:
        """The short items whose words all follow each other in a text."""
        if not self.short:
            return []
        held = {w for at, start in enumerate(zip(words, words[1:])) if start in self.starts
                for n in self.starts[start] if (w := tuple(words[at:at + n])) in self.short}
        return [(i, 1.0, 1.0, 1.0) for w in sorted(held) for i in self.short[w]]

    def leaks(self, text: str | None, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> list[tuple]:
        """(item id, score, question overlap, answer overlap) of each item found in a text."""
        if not text or not (self.items or self.short):
            return []
        words = tokens(text)
        if len(words) < 2:
            return []
        short = self.short_leaks(words)
        if not self.items:
            return short
        # Passages overlap so that each item fits into one as a whole.
        found = self.terms(words)
        sums = np.concatenate(([0.0], np.cumsum(self.bounds[found])))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(found))
        best: dict[int, tuple] = {}
        for i in np.flatnonzero(sums[ends] - sums[starts] >= threshold - 1e-6):
            terms = np.unique(found[starts[i]:ends[i]])
            held = None
            for item, score in self.retrieve(terms[terms < len(self.codes)].tolist(), threshold):
                if held is None:
                    passage = words[starts[i]:ends[i] + 1]
                    held = pairs(passage) | {(w,) for w in passage}
                parts = [len(p & held) / len(p) if p else 1.0 for p in self.parts[item]]
                if min(parts) >= overlap and score > best.get(item, (None, 0.0))[1]:
                    best[item] = (self.items[item][0], score, *parts)
        return [best[k] for k in sorted(best)] + short


def _statistics(items: DataFrame, n_parts: int) -> list[Statistics]:
    """Statistics of the whole benchmark for each part, with the shared word pairs that occur there.

    `items` have a `text` and their `part`.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(part, w) for part, text in zip(batch["part"], batch["text"]) if not is_short(w := tokens(text))]
            if rows:
                yield pd.DataFrame({"part": [p for p, _ in rows], "n_words": [len(w) for _, w in rows],
                                    "pairs": [[{"a": a, "b": b} for a, b in pairs(w)] for _, w in rows]})

    words = materialize(items.select("part", "text").mapInPandas(
        split, "part long, n_words long, pairs array<struct<a: string, b: string>>"))
    n_items, n_words, longest = words.agg(F.count("*"), F.sum("n_words"), F.max("n_words")).first()
    shared = materialize(words.select("part", F.explode("pairs").alias("pair")).groupBy("pair")
                         .agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).where("n > 1")
                         .select("pair.a", "pair.b", "n", F.explode("parts").alias("part")))
    return [Statistics(n_items, (n_words or 0) - n_items, longest or 0,
                       shared.where(F.col("part") == part).select("a", "b", "n").toArrow()) for part in range(n_parts)]


def _leaks_in(part, kind: str):
    """A function from texts to the items of one broadcast part of the benchmark that they hold."""
    names = ("item_id", "score", "question", "answer")

    @F.pandas_udf(kind)
    def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(*part.value)
        for batch in texts:
            yield pd.Series([[dict(zip(names, x)) for x in index.leaks(t)] for t in batch], dtype="object")

    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", into: str = "leaks",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`docs` with an array `into` of the benchmark items that each text holds.

    Entries are structs of item_id, score, question and answer (overlaps).
    Null and empty texts hold none. Items of fewer than 5 words are found where
    a text holds them word for word. Items without text, and one or two words that
    are no question with an answer, are not searched; items with equal texts are all
    reported. Repeated rows agree, empty tables are no error, and an input column
    named `into` is replaced.
    The benchmark is indexed in parts of bounded size, which share the term
    statistics of the whole; every document is searched for all parts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(size / INDEX_BYTES))
    kind = f"array<struct<item_id: {items.schema['id'].dataType.simpleString()}, score: double, question: double, answer: double>>"
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)))
    found = []
    for part, whole in enumerate(_statistics(items, n_parts) if n_parts > 1 else [None]):
        own = items.where(F.col("part") == part).select("id", "text").collect()
        index = spark.sparkContext.broadcast((sorted(map(tuple, own), key=lambda x: (x[1], str(x[0]))), whole))
        found.append(_leaks_in(index, kind)(F.col(text_col)))
    return docs.withColumn(into, F.concat(*found))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with score and overlaps."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
