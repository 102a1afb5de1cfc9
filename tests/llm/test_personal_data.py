"""Exact spans against Python's patterns, and what the labelers add. All data is made up for the test."""

import random
import re

from outfitry.llm.personal_data import KINDS, personal_data
from tests.llm.tables import ODD_TEXTS, documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def exact_spans(text: str | None) -> list[tuple]:
    return [(KINDS.index(k), m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if is_valid(k, m[0])]


def test_exact_spans(spark):
    rng = random.Random(6)
    some = ["4111111111111111", "4111 1111-1111 1111", "4111111111111112", "5", "12.3.4.255", "1.2.3.256", "1.2.3.4.5.6.7.8",
            "000001.02.3.4", "a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "+1 (555) 010-9999", "+12", "+", " ", " ", "-", ".", "é\U0001f600", "word\n"]
    texts = ["".join(rng.choices(some, k=rng.randint(1, 12))) for _ in range(1_500)]
    texts += [*ODD_TEXTS, "a" * 60_000 + " b@c.de", "7" * 40_000, "1 2-" * 20_000]
    rows = personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["exact"]] == exact_spans(texts[r["doc_id"]])


def test_labelers_add_what_looks_and_reads_like_personal_data(spark):
    texts = [f"{prose(5, i)} call me by phone: +1 (555) 23{i % 10}-98{i:02d} {prose(5, i)}" for i in range(60)]
    texts += [f"order serial {i:03d}-{i:03d}-{i:04d} {prose(9, i)}" for i in range(60)]
    texts.append("my phone is (555) 234-9876, call me")
    rows = {r["doc_id"]: r["spans"] for r in personal_data(documents(spark, texts)).collect()}
    added = [(s["kind"], s["start"], s["end"]) for s in rows[120] if not s["exact"]]
    assert added == [(3, 12, 26)]
    assert not any(rows[i] for i in range(60, 120))


def test_empty(spark):
    assert personal_data(documents(spark, [])).count() == 0
