"""Removing passages that an earlier document already holds.

A window is a run of 13 consecutive words. A word goes if it lies in a window
whose words also occur, in the same order, in a document with a smaller id.

Comparing all windows of a corpus would move far more data than its text. So
windows are gathered by anchor: the longest word of the window. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so one
excerpt stands for several windows. Excerpts with equal anchors meet in one
shard. There the windows that recur are confirmed, an Aho-Corasick automaton is
compiled from them, and all excerpts of the shard run through it, which
locates every occurrence. Excerpts are short: one byte marks each word, and a
hash of each window's full words tells apart what the marks do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import WORDS, read_documents
from outfitry.session import materialize

WINDOW = 13
SHARD_ROWS = 100_000  # excerpts for which one automaton is compiled
COMMON = 20_000  # anchors of more excerpts are not searched in one shard but spread by window
MOST_COMMON = 1_000_000  # and only those above this part of them, so their list stays bounded


class Windows:
    """The windows of one text, in runs that share an anchor.

    `anchor`, `first` and `last` hold each run's anchor and its first and last
    window. Fewer than 13 words have no window.
    """

    def __init__(self, text: str | None):
        words = (text or "").encode().split()
        self.hashes = h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        if len(words) < WINDOW:
            self.anchor = self.first = self.last = np.zeros(0, dtype=np.int64)
            return
        # Long words are rare; equally long ones are ordered by hash.
        length = np.fromiter(map(len, words), dtype=np.uint64, count=len(words))
        rank = ((np.uint64(255) - np.minimum(length, np.uint64(255))) << np.uint64(56)) | (h >> np.uint64(8))
        views = np.lib.stride_tricks.sliding_window_view(rank, WINDOW)
        place = np.arange(len(views)) + views.argmin(axis=1)
        self.first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        self.last = np.concatenate((self.first[1:], [len(place)])) - 1
        self.anchor = h[place[self.first]].view(np.int64)

    def window_hashes(self) -> np.ndarray:
        """A 64-bit hash of the words of each window, in order."""
        def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            x = (a[:len(b)] ^ (a[:len(b)] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + b
            return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)

        one = self.hashes
        two = join(one, one[1:])
        four = join(two, two[2:])
        eight = join(four, four[4:])
        return join(join(eight, four[8:]), one[12:])


def among(anchors: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which anchors are in the sorted array `common`."""
    if not len(common):
        return np.zeros(len(anchors), dtype=bool)
    return common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Sorted anchors that very many excerpts share.

    Counts an anchor where a batch has several excerpts of it, so rare ones are
    never shuffled. An anchor that is missed occurs about once a batch.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Windows(t).anchor for t in batch["text"]]
            if found:
                anchor, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"anchor": anchor[n > 1], "n": n[n > 1]})

    counts = docs.select("text").mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where(F.col("n") >= COMMON))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") * MOST_COMMON >= total).select("anchor")
    return np.sort(rows.toPandas()["anchor"].to_numpy(dtype=np.int64))


def _excerpts(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(anchor, id, start, excerpt) for all anchors of all documents.

    `start` is the first of the excerpt's windows. The excerpt has a byte for each
    word, then four for each window. Excerpts of common anchors are cut into
    single windows with a key of their own. Where several documents of a batch
    hold such a window, only the smallest id goes on to be compared; the others
    are known to repeat it and get an empty excerpt. So not even a window that
    most documents hold fills a shard.
    """
    known = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = anchor, ids, start, excerpts = [], [], [], []
            single: dict[int, list[tuple[int, int, bytes]]] = {}
            for doc, text in zip(batch["id"].tolist(), batch["text"]):
                w = Windows(text)
                if not len(w.anchor):
                    continue
                is_common = among(w.anchor, known.value)
                first, last = w.first[~is_common], w.last[~is_common]
                marks = (w.hashes >> np.uint64(56)).astype(np.uint8).tobytes()
                windows = w.window_hashes()
                checks = windows.astype(np.uint32).tobytes()
                anchor.append(w.anchor[~is_common])
                ids.append(np.full(len(first), doc, dtype=np.int64))
                start.append(first)
                excerpts += [marks[a:b + WINDOW] + checks[4 * a:4 * b + 4] for a, b in zip(first.tolist(), last.tolist())]
                for a, b in zip(w.first[is_common].tolist(), w.last[is_common].tolist()):
                    for k, window in enumerate(windows[a:b + 1].view(np.int64).tolist(), a):
                        single.setdefault(window, []).append((doc, k, marks[k:k + WINDOW] + checks[4 * k:4 * k + 4]))
            rows = [(window if doc == least else doc, doc, k, excerpt if doc == least else b"")
                    for window, own in single.items() for least in [min(own)[0]] for doc, k, excerpt in own]
            if rows:
                for column, values in zip(columns, zip(*rows)):
                    column.extend(values) if column is excerpts else column.append(np.array(values, dtype=np.int64))
            if excerpts:
                yield pd.DataFrame({"anchor": np.concatenate(anchor), "id": np.concatenate(ids),
                                    "start": np.concatenate(start), "excerpt": excerpts})

    return docs.mapInPandas(cut, "anchor long, id long, start int, excerpt binary")


def locate_repeats(excerpts: pd.DataFrame) -> list[tuple[int, int, int]]:
    """(id, first, last) for runs of windows in these excerpts that occur in one with a smaller id."""
    # Copies of an excerpt are searched once.
    places: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
    for anchor, excerpt, doc, start in zip(*(excerpts[c].tolist() for c in ("anchor", "excerpt", "id", "start"))):
        places.setdefault(anchor, {}).setdefault(excerpt, []).append((doc, start))
    # The phrases that recur, with the first document of each.
    first: dict[tuple[bytes, bytes], int] = {}
    recurring = set()
    for found in places.values():
        for excerpt, own in found.items():
            doc = min(own)[0]
            several = max(own)[0] != doc
            words = (len(excerpt) - WINDOW + 1) // 5 + WINDOW - 1
            if len(found) == 1:  # equal wherever its anchor occurs: one phrase
                if several:
                    phrase = excerpt[:words], excerpt[words:]
                    first[phrase] = doc
                    recurring.add(phrase)
                continue
            for k in range(words - WINDOW + 1):
                phrase = excerpt[k:k + WINDOW], excerpt[words + 4 * k:words + 4 * k + 4]
                seen = first.setdefault(phrase, doc)
                if several or seen != doc:
                    recurring.add(phrase)
                    if doc < seen:
                        first[phrase] = doc
    if not recurring:
        return []
    phrases = ahocorasick.Automaton()
    for marks, checks in recurring:
        marks = marks.decode("latin-1")
        _, earliest = phrases.get(marks, (0, {}))
        earliest[checks] = first[marks.encode("latin-1"), checks]
        phrases.add_word(marks, (len(marks), earliest))
    phrases.make_automaton()
    repeats = []
    for found in places.values():
        for excerpt, own in found.items():
            if len(found) == len(own) == 1:
                continue
            words = (len(excerpt) - WINDOW + 1) // 5 + WINDOW - 1
            runs: list[list[int]] = []  # first and last window, earliest document
            for end, (length, earliest) in phrases.iter(excerpt[:words].decode("latin-1")):
                k, last = end - length + 1, end - WINDOW + 1
                doc = earliest.get(excerpt[words + 4 * k:words + 4 * last + 4])
                if doc is None:
                    continue
                if runs and runs[-1][1:] == [k - 1, doc]:
                    runs[-1][1] = last
                else:
                    runs.append([k, last, doc])
            repeats += [(d, start + a, start + b) for d, start in own for a, b, doc in runs if doc < d]
    return repeats


def _search_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Searches a shard whose excerpts come sorted by anchor, some anchors at a time."""
    kept: list[pd.DataFrame] = []

    def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        is_known = rows["excerpt"].str.len() == 0
        if is_known.any():
            known, rows = rows[is_known], rows[~is_known]
            yield pd.DataFrame({"id": known["id"], "first": known["start"], "last": known["start"]})
            if not len(rows):
                return
        a = rows["anchor"].to_numpy()
        same = a[1:] == a[:-1]
        rows = rows[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        if found := locate_repeats(rows):
            yield pd.DataFrame(found, columns=["id", "first", "last"])

    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        if sum(map(len, kept)) >= SHARD_ROWS and batch["anchor"].iloc[-1] != kept[0]["anchor"].iloc[0]:
            rows = pd.concat(kept, ignore_index=True)
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            kept = [rows[cut:]]
            yield from search(rows[:cut])
    if kept:
        yield from search(pd.concat(kept, ignore_index=True))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of `docs` (id long, text) that a document with a smaller id holds too, as runs (id, first, last)."""
    docs = docs.where("id is not null")
    excerpts = _excerpts(docs, common_anchors(docs))
    shards = excerpts.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInPandas(_search_shard, "id long, first int, last int")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed and `kept`, the words left, joined by one space.

    Null and empty texts have no words. Windows within one document, or in
    rows with the same id, are no repeats of each other; rows without an id
    are left whole and repeat nothing. An empty table gives no rows; other
    columns are ignored. Ids are whole numbers.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = repeated_windows(plain).groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, first, last):
            words = WORDS.findall(text or "")
            n = len(words)
            if begin is not None and n >= WINDOW:
                inside = end < n  # only a row that shares its id with another text has others
                steps = np.zeros(n + WINDOW + 1, dtype=np.int64)
                np.add.at(steps, begin[inside], 1)
                np.add.at(steps, end[inside] + WINDOW, -1)
                words = [w for w, covered in zip(words, np.cumsum(steps)) if not covered]
            rows.append((n, n - len(words), " ".join(words)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (plain.join(runs, "id", "left").select("id", remove("text", "first", "last").alias("r"))
            .select(F.col("id").alias(id_col), "r.*"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier documents, and a digest of the rest."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
