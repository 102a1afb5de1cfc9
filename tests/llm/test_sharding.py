"""Shards are even, keep equal texts together and number their rows without gaps."""

from collections import Counter, defaultdict

from outfitry.llm.sharding import assign_shards, least_loaded_first
from tests.llm.tables import ODD_TEXTS, documents, prose


def test_schedule_goes_largest_first():
    assert least_loaded_first([1, 5, 4, 3, 3], 2) == [1, 0, 1, 1, 0]
    assert least_loaded_first([], 3) == []


def test_even_whole_and_gapless(spark):
    texts = [prose(20 + i % 60, i) for i in range(300)] + ["copy of one text"] * 40
    rows = assign_shards(documents(spark, texts), 4).collect()
    sizes, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += len(r["text"]) + 1
        slots[r["shard"]].append(r["slot"])
        shard_of[r["text"]].add(r["shard"])
    assert len(rows) == 340 and set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = assign_shards(docs.union(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert all(0 <= r["shard"] < 16 for r in rows)
    assert assign_shards(documents(spark, [])).count() == 0
