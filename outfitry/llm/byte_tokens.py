"""Encoding texts as byte-pair tokens, and decoding them again.

A pattern splits a text into parts, and the bytes of each part are joined pair
by pair: always the pair whose joined bytes have the lowest rank, the leftmost
first. The symbols of a part form a linked list. Its pairs wait in one bucket
for each rank, and two levels of bitmaps tell the lowest rank with a bucket
in two steps. A pair that changed while it waited is skipped when its turn
comes. The time for a part therefore grows with its length, also where a whole
page is one part.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents

# How the vocabulary splits a text: words, contractions, numbers, symbols, white space.
SPLIT = (" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+"
         "|[{space}]+(?![^{space}])|[{space}]+")
CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
FIRST_RARE = 0x10000  # characters from here on are looked up more slowly
REMEMBERED_PARTS = 500_000
REMEMBERED_LENGTH = 64  # longer parts are encoded each time
BITS = 256  # of one bitmap
BIT = [1 << i for i in range(BITS)]


class RankQueue:
    """Positions waiting by rank: the lowest rank comes first, within it the lowest position.

    Each bit of a lower bitmap stands for a rank whose bucket holds positions, and each
    bit of the upper one for a lower bitmap that isn't empty. The first bits set lead to
    the lowest rank.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.upper, self.lower = 0, [0] * (n_ranks // BITS + 1)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank // BITS
        self.lower[word] |= BIT[rank % BITS]
        self.upper |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        """The next (rank, position), or None when nothing waits."""
        upper = self.upper
        if not upper:
            return None
        word = (upper & -upper).bit_length() - 1
        bits = self.lower[word]
        first = bits & -bits
        rank = word * BITS + first.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.lower[word] = bits ^ first
        if bits == first:
            self.upper = upper & (upper - 1)
        return rank, bucket[0]


class ByteEncoder(dict):
    """Token ids of text parts, worked out when first asked for.

    `ranks` gives the rank of each joined byte string, which is also its id;
    `patterns` split texts without and with rare characters. The mapping
    remembers `REMEMBERED_PARTS` short parts and those that were used since it held
    as many before, which bounds its memory and changes no id.
    """

    def __init__(self, ranks: dict[bytes, int], patterns: tuple[str, str]):
        super().__init__()
        self.ranks = ranks
        self.common, self.all = map(re.compile, patterns)
        self.rare = re.compile(f"[{chr(FIRST_RARE)}-{chr(sys.maxunicode)}]")
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.before: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> array:
        """Ids of a whole text; none for null or empty text."""
        ids = array("i")
        if text:
            split = self.common if text.isascii() or not self.rare.search(text) else self.all
            ids.extend(chain.from_iterable(map(self.__getitem__, split.findall(text))))
        return ids

    def __missing__(self, part: str) -> tuple[int, ...]:
        ids = self.before.get(part)
        if ids is None:
            known = part.encode()
            ids = (self.ranks[known],) if known in self.ranks else tuple(self._join(known))
            if len(part) > REMEMBERED_LENGTH:
                return ids
        if len(self) >= REMEMBERED_PARTS:
            self.before = dict(self)
            self.clear()
        self[part] = ids
        return ids

    def _join(self, part: bytes) -> Iterator[int]:
        rank_of, push, pop, n = self.ranks.get, self.queue.push, self.queue.pop, len(part)
        # A symbol is named by where it starts: where it ends, which one is before it,
        # and the rank of joining it to the next one.
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waits = [rank_of(part[i:i + 2]) for i in range(n)]
        waits[-1] = None
        for i, rank in enumerate(waits):
            if rank is not None:
                push(rank, i)
        while (entry := pop()) is not None:
            rank, i = entry
            if waits[i] != rank:
                continue
            gone = end[i]
            after = end[i] = end[gone]
            waits[gone] = None
            if after < n:
                before[after] = i
                rank = waits[i] = rank_of(part[i:end[after]])
                if rank is not None:
                    push(rank, i)
            else:
                waits[i] = None
            left = before[i]
            if left >= 0:
                rank = waits[left] = rank_of(part[left:after])
                if rank is not None:
                    push(rank, left)
        i = 0
        while i < n:
            yield self.ranks[part[i:end[i]]]
            i = end[i]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: on each line a byte string in base64 and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache
def split_patterns() -> tuple[str, str]:
    """`SPLIT` for texts without and with rare characters.

    Which characters are letters, numbers and white space is asked of the
    vocabulary's own library, as Unicode versions differ in it.
    """
    single_bytes = {bytes([i]): i for i in range(256)}
    common, every = {}, {}
    for name, kind in CLASSES.items():
        library = tiktoken.Encoding(name, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        ranges: list[list[int]] = []
        for code in range(sys.maxunicode + 1):
            if not 0xD800 <= code < 0xE000 and library.encode_ordinary(chr(code)):
                if ranges and ranges[-1][1] == code - 1:
                    ranges[-1][1] = code
                else:
                    ranges.append([code, code])
        common[name], every[name] = ("".join(f"{chr(a)}-{chr(b)}" for a, b in ranges if a < limit)
                                     for limit in (FIRST_RARE, sys.maxunicode))
    return SPLIT.format(**common), SPLIT.format(**every)


def with_token_ids(docs: DataFrame, ranks_path: str, text_col: str = "text",
                   ids_col: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text in `ids_col` (array of int).

    Null and empty texts have an empty array. Strings that name special tokens
    are ordinary text. Repeated rows are encoded each, an empty table stays
    empty, and an input column named `ids_col` is replaced. The driver reads
    the rank file once and sends it to the executors.
    """
    # Tasks that follow each other in one Python process share the encoder and what it remembers.
    sent = docs.sparkSession.sparkContext.broadcast(ByteEncoder(read_ranks(ranks_path), split_patterns()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = sent.value
        for texts in batches:
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                ids.extend(encoder.encode(text.as_py()))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def with_decoded_text(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids",
                      into: str = "decoded") -> DataFrame:
    """`docs` with the bytes that the ids of `ids_col` stand for in `into` (binary).

    An empty array gives no bytes; a null array, and one with a null or an id
    outside the vocabulary, gives null. An input column named `into` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast({i: token for token, i in read_ranks(ranks_path).items()})

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = sent.value.get
        for texts in batches:
            ids, ends = texts.values.fill_null(-1).to_numpy(), texts.offsets.to_pylist()
            found = []
            for known, start, end in zip(texts.is_valid().to_pylist(), ends, ends[1:]):
                parts = list(map(token, ids[start:end].tolist()))
                found.append(b"".join(parts) if known and None not in parts else None)
            yield pa.array(found, pa.binary())

    return docs.withColumn(into, decode(F.col(ids_col)))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = with_token_ids(read_documents(spark, data_dir).select("doc_id", "text"), path)
    decoded = with_decoded_text(encoded.drop("text"), path)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
