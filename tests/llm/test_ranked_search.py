"""Ranked lexical search against scoring every document for every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from milemarts.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _by_scoring_all(items, documents, k):
    counted = [(i, Counter(_terms(text))) for i, text in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    total, held = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    out = []
    for item in {i for i, _ in items}:
        scored = []
        for doc_id, c in counted:
            length = 10 + 90 * sum(c.values()) * len(counted) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1)))
            own = {t for i, text in items if i == item for t in _terms(text)}
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if t in c)
            scored += [(-score, doc_id)] if score else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def _found(spark, items, documents, k):
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, doc_id string")
    documents = spark.createDataFrame([(t, i, 0) for i, t in documents], "text string, doc_id long, score int").repartition(3)
    found = ranked_search.best_documents(items, documents, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


def _rows(seed, n):
    """Texts of words from very common to rare, with copies, odd texts and one that is very long."""
    rng = random.Random(seed)
    words = ["the", "The", "été", "x1", *(f"w{i}" for i in range(300))]
    text = lambda: rng.choice(" -_").join(words[min(int(rng.expovariate(0.03)), 303)] for _ in range(rng.randint(1, 60)))
    rows = [(i, text()) for i in range(n)]
    rows += [(n + i, rows[i % 7][1]) for i in range(40)] + [(n + 50, None), (n + 51, ""), (n + 52, " .,!"), (3, "w1 w2"), (None, "w5 w6 w7")]
    return [*rows, (n + 60, "w9 the " * 200_000)]


def test_best_documents_against_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE", 8)  # several bundles
    documents = _rows(1, 400)
    items = _rows(2, 20)[:30] + [(7, "w3 again"), (None, "w8"), (99, "word-that-no-text has9")]
    assert _found(spark, items, documents, 5) == _by_scoring_all(items, documents, 5)


def test_more_results_than_documents(spark):
    documents, items = _rows(3, 100), [(1, "the w1 w2 w3 w40"), (2, "the")]
    assert _found(spark, items, documents, 1000) == _by_scoring_all(items, documents, 1000)


def test_nothing_to_find(spark):
    assert _found(spark, [], [(1, "a")], 3) == [] and _found(spark, [(1, "a")], [], 3) == [] and _found(spark, [(1, None)], [(1, None)], 3) == []
