"""What the corpus jobs report for every document, against plain Python over the same table."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from outfitry.llm.language import document_languages
from outfitry.llm.mixing import document_mix
from outfitry.llm.near_duplicates import document_near_duplicates
from outfitry.llm.personal_data import document_personal_data
from outfitry.llm.quality import document_quality
from outfitry.llm.repeated_passages import document_repeats
from outfitry.llm.scoring import document_scores
from outfitry.llm.sharding import document_shards
from tests.llm.tables import ODD_TEXTS, prose
from tests.llm.test_near_duplicates import groups_of


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table(spark, small_dir, tmp_path_factory):
    """The small documents table with odd, repeated and very long texts added; returns (folder, {id: row})."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    first = docs.first()
    # Made-up personal data, some of it not quite well formed.
    data = ("Mail a.b+c@ex-ample.co.uk or x@y, ring +49 (170) 123-4567 or +1 2; card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "host 10.0.0.255, not 10.0.0.256 or 1.2.3.4.5")
    more = [*ODD_TEXTS, data, data + " é " + data, prose(12, 1), prose(13, 1), prose(60_000, 2), prose(30, 3) + " " + prose(40, 1)]
    extra = [(1_000_000 + i, t, None, first["source"] if i % 2 else None, 0) for i, t in enumerate(more)]
    whole = docs.union(spark.createDataFrame(extra, docs.schema))
    folder = str(tmp_path_factory.mktemp("run-documents"))
    whole.write.parquet(f"{folder}/documents.parquet")
    return folder, {r["doc_id"]: r for r in whole.collect()}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> dict:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    return {kind: [m.span() for m in re.finditer(p, text) if right(m[0])] for kind, (p, right) in kinds.items()}


def test_personal_data(spark, table):
    folder, docs = table
    rows = document_personal_data(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    for r in rows:
        found = plain_spans(docs[r["doc_id"]]["text"] or "")
        base = [f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans]
        assert [r[f"n_{kind}"] for kind in found] == [len(s) for s in found.values()]
        assert r["base_sha256"] == sha(",".join(base)) and set(base) <= set(filter(None, r["spans"].split(",")))


def test_shards(spark, table):
    folder, docs = table
    rows = document_shards(spark, folder).collect()
    slots, loads, shard_of = defaultdict(list), Counter(), {}
    for r in rows:
        text = docs[r["doc_id"]]["text"] or ""
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (
            len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        assert shard_of.setdefault(docs[r["doc_id"]]["text"], r["shard"]) == r["shard"]
    assert len(rows) == len(docs) and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Largest first leaves no shard further above an even share than its smallest group.
    largest = max(r["size"] for r in rows)
    assert max(loads.values()) <= max(largest, sum(loads.values()) / 16 * 4 / 3)


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        open_ = [s for s in order if s not in full]
        share = (sum(sizes.values()) - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
        if not over:
            return full | {s: share * weight[s] for s in open_}
        full |= {s: 3 * sizes[s] for s in over}


def test_mix(spark, table):
    folder, docs = table
    rows = document_mix(spark, folder).collect()
    sizes, taken = Counter(), Counter()
    for r in docs.values():
        sizes[r["source"]] += len(words_of(r["text"]))
    targets = plain_targets(sizes)
    for r in rows:
        source, size = docs[r["doc_id"]]["source"], len(words_of(docs[r["doc_id"]]["text"]))
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and math.isclose(r["target"], targets[source])
        assert r["taken"] in (0, size, 2 * size, 3 * size)
        taken[source] += r["taken"]
    assert len(rows) == len(docs)
    for source, size in sizes.items():
        largest = max(len(words_of(r["text"])) for r in docs.values() if r["source"] == source)
        assert abs(taken[source] - targets[source]) <= largest / 2 + 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, document_mix(spark, folder).collect()))


def test_scores(spark, table):
    folder, docs = table
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    tokens = {i: [*words_of(ascii_lower(r["text"] or "")), None] for i, r in docs.items()}
    counts = Counter(t for i, ts in tokens.items() if not held(i) for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    rows = document_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held(r["doc_id"]), len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_quality(spark, table):
    folder, docs = table
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r["doc_id"]]["text"] or ""
        words = words_of(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_languages(spark, table):
    folder, docs = table
    rows = document_languages(spark, folder).collect()
    learned = {r["lang"] for i, r in docs.items() if zlib.crc32(str(i).encode()) % 3 != 1} - {None}
    right = []
    for r in rows:
        d = docs[r["doc_id"]]
        letters = any(c.isalpha() for c in d["text"] or "")
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in learned if letters else r["lang_pred"] == "und"
        if r["held_out"] and letters and d["lang"] in learned - {"und"} and len(words_of(d["text"])) > 20:
            right.append(r["lang_pred"] == d["lang"])
    assert len(rows) == len(docs) and len(right) > 20 and sum(right) / len(right) > 0.95


def test_repeats(spark, table):
    folder, docs = table
    first: dict = {}
    words = {i: words_of(docs[i]["text"]) for i in sorted(docs)}
    for i, w in words.items():
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at:at + 13]), i)
    rows = document_repeats(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        w = words[r["doc_id"]]
        gone = {at + k for at in range(len(w) - 12) if first[tuple(w[at:at + 13])] < r["doc_id"] for k in range(13)}
        kept = [x for at, x in enumerate(w) if at not in gone]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(w), len(gone), sha(" ".join(kept)))


def plain_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, table):
    folder, docs = table
    prints = {i: plain_fingerprint(r["text"]) for i, r in docs.items()}
    links = [(a, b) for a, b in combinations(docs, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    component = groups_of(docs, links)
    rows = document_near_duplicates(spark, folder).collect()
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows) == sorted(
        (i, f"{prints[i]:016x}", component[i]) for i in docs)
