"""Sources meet their targets."""

from collections import Counter

import numpy as np

from outfitry.llm.mixing import mix_sources, move_probabilities, source_targets
from tests.llm.tables import ODD_TEXTS, documents, prose


def shares(sizes: dict) -> dict:
    """Targets worked out round by round: full sources stop, the others share the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        part = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if part[s] > 3 * sizes[s]}
        if not over:
            return part | {s: 3 * sizes[s] for s in full}
        full |= over


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1_000, "c": 5, "d": 70, None: 900}, {"a": 7}, {"a": 1, "b": 1, "c": 1_000}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = shares(sizes)
        assert all(abs(r["target"] - want[r["source"]]) < 1e-6 for r in rows) and len(rows) == len(want)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    p, size = rng.random(500), rng.integers(1, 1_000, 500).astype(float)
    moved = move_probabilities(p, size, rng)
    undecided = (moved > 1e-9) & (moved < 1 - 1e-9)
    assert undecided.sum() <= 2
    assert abs(moved.sum() - p.sum()) < 1e-6 and abs((moved - p) @ size) < 1e-3


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [prose(5 + i * i % 90, i) for i in range(900)] + [prose(4_000, 1)]
    sources = ["abc"[i % 3] for i in range(901)]
    docs = documents(spark, texts, sources=sources)
    rows = mix_sources(docs).collect()
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert len(rows) == 901
    assert all(abs(taken[r["source"]] - r["target"]) < 30 for r in rows)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted((r["doc_id"], r["copies"]) for r in again)


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None, "a", "a", None, "b", "b", "b", ""])
    assert mix_sources(docs.union(docs)).count() == 2 * len(ODD_TEXTS)
    assert mix_sources(documents(spark, [])).count() == 0
