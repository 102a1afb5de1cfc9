"""Ranking documents for queries by the terms they share.

The index is partitioned by term. Each owner holds a share of the terms: the
first one those in the fewest documents, the last one the most common. A bundle of
queries travels from owner to owner and carries the scores that a block of
documents has reached so far. Each owner adds what its terms contribute.

The rarest terms weigh most, so a query's best documents show early. Once no
document without a score can still reach them, owners only add to scores that
exist, and scores that are too low for the terms still to come are dropped. Neither
changes the result: all contributions are whole numbers of at least 0.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outfitry.llm.text import LOWER, UPPER, read_documents
from outfitry.session import materialize

# Terms are runs of ASCII letters and digits and of all other characters. In UTF-8, those are bytes from 0x80.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
SLOTS = 1 << 20  # of the table that tells which terms queries may hold
BLOCK = 4_096  # documents scored together
BUNDLE = 256  # queries that travel together
OWNERS = (0.004, 0.03, 0.15, 1.0)  # each holds the terms in at most this share of the documents
SCORED = "bundle int, block long, place int, slots array<int>, scores array<long>"


def invert(batches: Iterator[pa.RecordBatch], wanted: bytes, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Posting lists of each block of documents, and for a null term the block's ids and lengths."""
    schema = pa.schema([("block", pa.int64()), ("term", pa.string()), ("slots", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int64())), ("ids", pa.list_(id_type))])
    block = TaskContext.get().partitionId() << 32
    ids, lengths, lists = [], array("q"), {}

    def finished() -> pa.RecordBatch:
        rows = [{"block": block, "term": t.decode("utf-8", "replace"), "slots": slots, "counts": counts,
                 "lengths": [lengths[s] for s in slots], "ids": None} for t, (slots, counts) in lists.items()]
        rows.append({"block": block, "term": None, "slots": None, "counts": None, "lengths": lengths.tolist(), "ids": ids})
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = Counter(TERM_BYTES.findall((text.as_py() or b"").lower()))
            slot = len(ids)
            ids.append(i)
            lengths.append(counts.total())
            for term, n in counts.items():
                if wanted[zlib.crc32(term) % SLOTS]:
                    slots, times = lists.setdefault(term, ([], []))
                    slots.append(slot)
                    times.append(n)
            if len(ids) == BLOCK:
                yield finished()
                block += 1
                ids, lengths, lists = [], array("q"), {}
    if ids:
        yield finished()


def add_contributions(key: tuple, scored: pa.Table, postings: pa.Table) -> pa.Table:
    """The scores of one bundle and block after an owner has added those of its terms.

    `floor` is what a score must have by now to matter; where it is 0 or less,
    documents without a score may still get one.
    """
    places = [q["place"] for asked in postings["queries"].to_pylist() for q in asked] + scored["place"].to_pylist()
    slots = [np.asarray(s.values) for column in (postings["slots"], scored["slots"]) for s in column]
    shape = max(places) + 1, max(int(s.max()) for s in slots) + 1
    scores, live = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=bool)
    for place, floor, at, reached in zip(scored["place"].to_pylist(), scored["floor"].to_pylist(),
                                         slots[postings.num_rows:], scored["scores"]):
        reached = np.asarray(reached.values)
        keep = reached >= floor
        scores[place, at[keep]] = reached[keep]
        live[place, at[keep]] = True
    for asked, at, weight, parts in zip(postings["queries"].to_pylist(), slots, postings["weight"].to_pylist(),
                                        postings["parts"]):
        parts = weight * np.asarray(parts.values)
        for q in asked:
            scores[q["place"], at] += parts
            if q["floor"] <= 0:
                live[q["place"], at] = True
    live &= scores > 0
    found = np.flatnonzero(live.any(axis=1)).astype(np.int32)
    at = [np.flatnonzero(live[place]).astype(np.int32) for place in found]
    return pa.table({
        "bundle": pa.repeat(key[0], len(found)), "block": pa.repeat(key[1], len(found)), "place": found,
        "slots": pa.array(at, pa.list_(pa.int32())),
        "scores": pa.array([scores[place, a] for place, a in zip(found, at)], pa.list_(pa.int64()))})


def number_queries(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, terms, bundle, place): one row for each id whose texts hold a term."""
    terms = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(TERM), F.lit(0))
    asked = materialize(queries.select(F.col(id_col).alias("query"), F.explode(terms).alias("term"))
                        .groupBy("query").agg(F.collect_set("term").alias("terms")))
    bundles = max(1, math.ceil(asked.count() / BUNDLE))
    place = F.row_number().over(Window.partitionBy("bundle").orderBy("query")) - 1
    return materialize(asked.withColumn("bundle", F.pmod(F.xxhash64("query"), F.lit(bundles)).cast("int"))
                       .withColumn("place", place))


def search(docs: DataFrame, queries: DataFrame, best: int = 10, doc_id: str = "doc_id", query_id: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The `best` highest-scoring documents of each query: query id, `rank` from 1, document id, `score`.

    A term weighs more the fewer documents hold it, and counts more the more
    often it occurs and the shorter the document is. Only documents with a
    score above 0 are given, equal scores by document id, null last. Null and
    empty texts have no terms: such documents are never found, and such queries
    find nothing. Queries with the same id, null included, count as one with all
    their terms; repeated documents are ranked each. An empty table on either
    side gives no rows. Other columns are ignored.
    """
    asked = number_queries(queries, query_id, text_col)
    query_terms = asked.select("bundle", "place", F.explode("terms").alias("term"))
    postings, directory, n_docs = _index(docs, query_terms, doc_id, text_col)

    terms = (postings.groupBy("term").agg(F.sum(F.size("slots")).alias("df"), F.max(F.array_max("parts")).alias("peak"))
             .withColumn("weight", F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))))
             .withColumn("owner", sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS[:-1])))
    query_terms = materialize(query_terms.join(terms, "term"))
    # What the terms from an owner onward can add to a score at most.
    rest = [F.sum(F.when(F.col("owner") >= owner, F.col("weight") * F.col("peak")).otherwise(0)).alias(f"rest{owner}")
            for owner in range(len(OWNERS))]
    bounds = materialize(query_terms.groupBy("bundle", "place").agg(*rest))

    scored = docs.sparkSession.createDataFrame([], SCORED)
    least = docs.sparkSession.createDataFrame([], "bundle int, place int, least long")
    for owner in range(len(OWNERS)):
        floors = bounds.join(least, ["bundle", "place"], "left").select(
            "bundle", "place", (F.coalesce("least", F.lit(0)) - F.col(f"rest{owner}")).alias("floor"))
        own = (query_terms.where(F.col("owner") == owner).join(floors, ["bundle", "place"])
               .groupBy("term", "weight", "bundle").agg(F.collect_list(F.struct("place", "floor")).alias("queries")))
        lists = postings.join(own, "term").select("bundle", "block", "queries", "weight", "slots", "parts")
        scored = materialize(
            scored.join(floors, ["bundle", "place"]).groupBy("bundle", "block")
            .cogroup(lists.groupBy("bundle", "block")).applyInArrow(add_contributions, SCORED))
        least = materialize(_best_score(scored, best))

    found = (scored.join(least, ["bundle", "place"], "left")
             .select("bundle", "place", "block", "least", F.explode(F.arrays_zip("slots", "scores")).alias("doc"))
             .where("least is null or doc.scores >= least")
             .select("bundle", "place", "block", F.col("doc.slots").alias("slot"), F.col("doc.scores").alias("score")))
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = found.join(directory, ["block", "slot"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked, ["bundle", "place"]).select(
        F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def _index(docs: DataFrame, query_terms: DataFrame, doc_id: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    """Posting lists by block, the documents of each block, and the number of documents with a term."""
    # A table of fixed size tells which terms may be needed; joins tell those that share a slot apart.
    wanted = bytearray(SLOTS)
    for row in query_terms.select((F.crc32(F.col("term").cast("binary")) % SLOTS).alias("slot")).distinct().collect():
        wanted[row["slot"]] = 1
    sent = docs.sparkSession.sparkContext.broadcast(bytes(wanted))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.limit(0).toArrow().schema.field("id").type
    blocks = materialize(texts.mapInArrow(
        lambda batches: invert(batches, sent.value, id_type),
        "block long, term string, slots array<int>, counts array<int>, lengths array<long>, "
        f"ids array<{texts.schema['id'].dataType.simpleString()}>"))

    directory = (blocks.where("term is null").select("block", F.posexplode(F.arrays_zip("ids", "lengths")).alias("slot", "doc"))
                 .select("block", "slot", F.col("doc.ids").alias("id"), F.col("doc.lengths").alias("length")))
    n_docs, n_terms = directory.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    # What a weight of 1 contributes, in whole numbers: more for frequent terms and short documents.
    parts = F.expr(f"""transform(arrays_zip(counts, lengths), p -> 1000000000 * bigint(p.counts) div (
        1000 * bigint(p.counts) + 8 * (10 + 90 * p.lengths * {n_docs}L div {n_terms}L)))""")
    return (blocks.where("term is not null").select("block", "term", "slots", parts.alias("parts")),
            directory.select("block", "slot", "id"), n_docs)


def _best_score(scored: DataFrame, best: int) -> DataFrame:
    """(bundle, place, least): the score that `best` documents of a query have reached, if so many have one."""
    of_block = F.explode(F.slice(F.sort_array("scores", asc=False), 1, best)).alias("score")
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"))
    return (scored.select("bundle", "place", of_block).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).groupBy("bundle", "place")
            .agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == best).drop("n"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, data_dir), benchmark)
