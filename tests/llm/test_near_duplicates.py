"""Fingerprints, links and groups against plain versions."""

import random
from itertools import combinations

import numpy as np
import xxhash

from outfitry.llm import near_duplicates
from outfitry.llm.components import connected_components
from outfitry.llm.near_duplicates import POSITION_SETS, fingerprint, near_duplicate_groups, near_links
from tests.llm.tables import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, links) -> dict:
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_fingerprints():
    for text in ("One", "one TWO", prose(3, 1), prose(40, 2), prose(41, 3)):
        assert fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_any_three_bytes_leave_a_set():
    assert all(any(not set(s) & set(gone) for s in POSITION_SETS) for gone in combinations(range(8), 3))


def test_links_reach_all_near_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 8)  # so that long lists are cut into blocks
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:12]:  # chains and clusters around some of them
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << b
            prints.add(p)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    near = [(a, b) for a, b in combinations(signed, 2) if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3]
    found = near_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert groups_of(signed, near) == groups_of(signed, [(r["a"], r["b"]) for r in found])


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 180), rng.randint(100, 180)) for _ in range(50)] + [(7, 7)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    want = groups_of({n for e in links for n in e}, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {n: want[n] for n in nodes} and len(rows) == len(nodes)


def test_rows_without_id_join_groups(spark):
    words = prose(300, 12)
    texts = [words + " " + prose(n, 13) for n in range(1, 40)]
    differ = lambda x, y: ((fingerprint(x) ^ fingerprint(y)) & (1 << 64) - 1).bit_count()
    ends, middle = next(((x, z), y) for x, z in combinations(texts, 2) if differ(x, z) > 3
                        for y in texts if differ(x, y) <= 3 and differ(y, z) <= 3)
    rows = [(5, ends[0]), (None, middle), (3, ends[1]), (None, prose(300, 14))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (5, 3)]


def test_groups_and_odd_rows(spark):
    text = prose(400, 9)
    texts = [*ODD_TEXTS, text, text.replace("a", "A"), text + " end", prose(400, 10)]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert [group[i] for i in range(len(texts))] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 8, 8, 11]
    assert near_duplicate_groups(documents(spark, [])).count() == 0
