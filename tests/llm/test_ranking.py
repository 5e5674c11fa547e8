"""Ranked search, against scoring every document by the definition."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from tessera.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, k):
    terms = {d: Counter(TERM.findall((t or "").translate(LOWER))) for d, t in docs}
    total = sum(c.total() for c in terms.values())
    n_docs = sum(bool(c) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc, own in terms.items():
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if t in own:
                    weight = floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    m = 100 - 25 + 25 * own.total() * n_docs // total
                    score += weight * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            scores.append((-score, doc))
        rows += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]) if s]
    return sorted(rows)


def test_terms_are_cut_as_defined():
    for char in map(chr, [*range(128), 0xA0, 0xC9, 0x212A, 0x1F600]):
        text = f"Ab{char}Cd"
        assert [t.decode() for t in ranking.terms(text.encode())] == TERM.findall(text.translate(LOWER))


def test_search_equals_brute_force(spark, monkeypatch):
    chance = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "A1", "a1", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    write = lambda n: " ".join(chance.choices(words, weights, k=n)).replace(" w7", "\nW7-")
    docs = {i: write(chance.randint(0, 60)) for i in range(-5, 1500)}
    docs |= {i: docs[3] for i in range(100, 900, 7)} | {8: None, 9: "", 10: "w1 " * 20_000}
    queries = {i: write(chance.randint(1, 40)) for i in range(25)} | {30: None, 31: "absent", 32: docs[3], 33: "w0 w0 w0"}
    frame = spark.createDataFrame([(*d, "x") for d in docs.items()], "doc_id long, text string, score string")
    asked = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    want = brute_force(docs.items(), queries.items(), 20)
    assert sorted(map(tuple, ranking.search(frame.repartition(3), asked).collect())) == want
    monkeypatch.setattr(ranking, "QUERY_BYTES", 1000)
    assert sorted(map(tuple, ranking.search(frame.repartition(2), asked).collect())) == want


def test_bounds_rule_out_most_documents(monkeypatch):
    monkeypatch.setattr(ranking, "AT_ONCE", 1)  # strictly the best interval first
    chance = np.random.default_rng(3)
    docs = np.repeat(np.arange(16_000), 3)
    impacts = chance.integers(1, 1000, len(docs))
    impacts[3 * 7000:3 * 7020] = 5000
    postings = ranking.Postings(np.arange(16_000), docs, np.tile(np.arange(3), 16_000), impacts)
    scored, whole = [], postings.scores
    postings.scores = lambda query, times, low, high: scored.append((high - low).sum()) or whole(query, times, low, high)
    none = np.empty(0, np.int64)
    scores, ids = postings.improve((none, none), np.arange(3), np.ones(3, np.int64), 20)
    assert ids.tolist() == list(range(7000, 7020)) and set(scores) == {15_000}
    assert sum(scored) < 1000


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one"), (2, "one"), (2, "one")], "doc_id long, text string")
    asked = spark.createDataFrame([(5, "two"), (None, "one"), (6, "one")], "item_id long, text string")
    rows = ranking.search(docs, asked).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in rows) == [(5, 1, 1), (6, 1, 2), (6, 2, 2), (6, 3, 1)]
    assert ranking.search(docs.limit(0), asked).count() == ranking.search(docs, asked.limit(0)).count() == 0
