"""Finding near duplicates by fingerprints of word shingles.

Every text gets a 64-bit fingerprint whose bits are majority votes over the
hashes of its shingles, so similar texts differ in few bits. Two fingerprints
that differ in at most 3 bits differ in at most 3 of their 8 bytes, so they
share at least 5 bytes at equal positions.

The inverted index lists fingerprints by the bytes at given positions. A list
for one byte would hold 1/256 of all fingerprints, so its keys are four bytes
each: whichever 5 positions two fingerprints share, one of the 14 chosen sets
of four lies within them. Pairs on a list that share 5 bytes are verified
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.components import connected_components, join_heavy_apart
from outfitry.llm.text import read_documents
from outfitry.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# The sets of four byte positions whose numbers cancel out under XOR. Any
# three of the 8 positions lie in exactly one of them, so for any 3 positions
# that differ, the rest of that set's complement is shared.
POSITION_SETS = tuple(s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0)
LIST_BLOCK = 4_096  # longer index lists are compared block by block


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Shingles are joined by one space, with A to Z in lower case; repeated
    shingles vote each time. A text with fewer words has them all as one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def links_in_list(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join all near fingerprints of a list: one less than each connected group has members.

    Memory stays in proportion to the list; no list of all pairs is made.
    """
    rest = prints.astype(np.uint64)
    ones, links = np.uint64(0x0101010101010101), []
    queue: list[np.uint64] = []
    while queue or len(rest) > 1:
        if queue:
            x = queue.pop()
        else:
            x, rest = rest[0], rest[1:]
        if not len(rest):
            break
        differ = rest ^ x
        spread = differ | (differ >> np.uint64(4))
        spread |= spread >> np.uint64(2)
        spread |= spread >> np.uint64(1)
        shared_bytes = 8 - np.bitwise_count(spread & ones)
        near = (shared_bytes >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)
        if near.any():
            found = rest[near]
            links += [(int(x.astype(np.int64)), int(y)) for y in found.astype(np.int64)]
            queue.extend(found)
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all that are near each other.

    `prints` has one column `print` without repeats. Following the links
    reaches whatever a chain of pairs within `max_bits` (3 at most) reaches.
    """
    if max_bits > 3:
        raise ValueError("the index finds pairs that differ in 3 bits at most")
    masks = [sum(0xFF << (8 * p) for p in s) for s in POSITION_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).cast("byte").alias("positions"),
                              F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("bytes"))
                     for i, m in enumerate(signed)))
    postings = prints.select("print", F.explode(keys).alias("key")).select("key.*", "print")
    shared = (postings.groupBy("positions", "bytes").count().where("count > 1")
              .select("positions", "bytes", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks")))
    # A long list is cut into blocks; each pair of blocks is compared on its own.
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    lists = (postings.join(shared, ["positions", "bytes"])
             .withColumn("block", block).withColumn("other", F.explode(others))
             .groupBy("positions", "bytes", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"a": a, "b": b} for a, b in links_in_list(np.asarray(x, dtype=np.int64), max_bits)]
                             for x in batch], dtype="object")

    return lists.select(F.explode(links("prints")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, `fingerprint` (long) and `component_id`.

    `component_id` is the smallest id among all documents that a chain of
    near fingerprints reaches, the document itself included. Null and empty
    texts have fingerprint 0 and link like any other. A repeated row appears as
    often as it does in `docs`; rows without an id take part but name no group,
    so `component_id` is null only where no document of the group has an id.
    Other columns are ignored; an empty table gives no rows.
    """
    @F.pandas_udf("long")
    def prints_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    printed = materialize(docs.select(F.col(id_col).alias("id"), prints_of(F.col(text_col)).alias("print")))
    # Exact copies share a fingerprint, so only one row of each goes on.
    firsts = printed.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Nodes sort by id, those without one last, so the smallest of a component has its smallest id.
    firsts = materialize(firsts.select(
        "print", "n", F.struct(F.col("first").isNull().alias("unnamed"), "first", "print").alias("own")))
    links = near_links(firsts.select("print"), max_bits)
    a, b = firsts.select("print", "own").toDF("a", "own_a"), firsts.select("print", "own").toDF("b", "own_b")
    edges = links.join(a, "a").join(b, "b").select("own_a", "own_b")
    groups = connected_components(edges).select(F.col("node.print").alias("print"), "component")
    named = (firsts.join(groups, "print", "left")
             .select("print", "n", F.coalesce("component", "own")["first"].alias("component_id")))
    return join_heavy_apart(printed, materialize(named), "print", printed.count()).select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
