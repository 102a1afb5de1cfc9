"""Phrases in free text and garments in replies, against a plain search."""

from __future__ import annotations

import random
import re

from outfitry.operators.mentions import find_phrases, plain
from outfitry.plans import assistant, logs, styling, wardrobe

WORDS = ["navy", "Dress", "shirt", "t-shirt", "cap", "caps", "é", "off", "-", "(red)", "7", "sun"]


def plain_search(text: str, phrases: list[str]) -> list[str]:
    text = " ".join((text or "").lower().split())
    places = []
    for p in filter(None, phrases):
        at = text.find(p)
        while at >= 0:
            end = at + len(p)
            if not text[at - 1:at].isalnum() and not text[end:end + 1].isalnum():
                places.append((at, end, p))
            at = text.find(p, at + 1)
    inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and b[1] - b[0] > a[1] - a[0]
    return sorted(a[2] for a in places if not any(inside(a, b) for b in places))


def test_equal_to_plain_search(spark):
    rng = random.Random(1)
    phrases = sorted({" ".join(rng.choices(WORDS, k=rng.randint(1, 3))).lower() for _ in range(60)} | {"", "navy dress", "navy dress shirt"})
    texts = ["".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "", ", ", "."]) for _ in range(rng.randint(0, 25)))
             for _ in range(200)] + [None, "", "Navy  DRESS\tshirt, navy dress"]
    found = find_phrases(spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
                         spark.createDataFrame([(p,) for p in phrases], "p string"), ["id"]).collect()
    got = {i: [] for i in range(len(texts))}
    for r in found:
        got[r["id"]].append(r["phrase"])
    assert {i: sorted(p) for i, p in got.items()} == {i: plain_search(t, phrases) for i, t in enumerate(texts)}
    assert got[len(texts) - 1].count("navy dress") == 1


def test_no_phrases(spark):
    texts = spark.createDataFrame([(1, "navy cap")], "id int, text string")
    assert find_phrases(texts, spark.createDataFrame([], "p string"), ["id"]).count() == 0


def test_reply_garments(spark, small_dir):
    space = " \t\n\r\f\x0b"
    owned = {(r.user_id, " ".join(f"{r.subcolor.strip(space)} {r.subcategory.strip(space)}".lower().split()))
             for r in wardrobe.prepared_items(spark, small_dir).collect() if r.subcolor.strip(space) and r.subcategory.strip(space)}
    names = sorted({n for _, n in owned})
    users = {r.request_id: r.user_id for r in styling.route_requests(spark, small_dir).collect()}
    want: dict = {}
    for r in logs.extract_replies(spark, small_dir).where("reply is not null").collect():
        for name in set(plain_search(r.reply, names)):
            want[r.conv_id, name] = want.get((r.conv_id, name), 0) + 1
    got = {(r.conv_id, r.item): (r.user_id, r.n_replies, r.owned) for r in assistant.check_reply_garments(spark, small_dir).collect()}
    assert want and got == {k: (users.get(k[0]), n, (users.get(k[0]), k[1]) in owned) for k, n in want.items()}


def test_plain_text(spark):
    df = spark.createDataFrame([("  Navy  \n CAP ",)], "t string")
    assert df.select(plain("t")).first()[0] == "navy cap" and re.fullmatch(r"\S.*\S", df.select(plain("t")).first()[0])
