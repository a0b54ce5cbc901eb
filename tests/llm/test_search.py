"""Ranked search on small rows, against scores computed for every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_pair(docs, items, best):
    counts = [(i, Counter(terms(x))) for i, x in docs if terms(x)]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(terms(text)))
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best])]
    return found


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Straße", "日本", "É", "é", "X1"]
    text = lambda n: rnd.choice([" ", "-", "\n"]).join(rnd.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(None, docs[8][1]), (400, None), (401, ""), (402, " .-\n"), docs[9]]
    items = [(i, text(rnd.randint(1, 12))) for i in range(25)] + [(25, docs[7][1]), (26, None), (27, "..."), (28, "nowhere"), (None, "w1 É")]
    return docs, items + items[:2]


def frames(spark, docs, items, kind="bigint"):
    return (spark.createDataFrame(docs, f"doc_id {kind}, text string, id string, score map<string,int>") if docs and len(docs[0]) > 2
            else spark.createDataFrame(docs, f"doc_id {kind}, text string").repartition(4),
            spark.createDataFrame(items, f"item_id {kind}, text string"))


def key(row):
    return repr(row)


@pytest.mark.parametrize("block, first", [(500_000, 20_000), (40, 50)])
def test_equals_a_comparison_of_every_pair(spark, rows, monkeypatch, block, first):
    """Also with several blocks of items, limits learned from a part of the documents, and small batches."""
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "FIRST_DOCUMENTS", first)
    if block == 40:
        monkeypatch.setattr(search, "BATCH_VALUES", 1)
    docs, items = rows
    got = [tuple(r) for r in search.rank_documents(*frames(spark, docs, items), best=7).collect()]
    assert sorted(got, key=key) == sorted(every_pair(docs, items, 7), key=key)


def test_text_ids_extra_columns_and_empty_tables(spark):
    docs, items = frames(spark, [("b", "red fox", "x", {"a": 1}), ("a", "red fox", None, None), ("c", "blue", None, None)],
                         [("q", "RED")], "string")
    got = search.rank_documents(docs, items)
    assert [(r.item_id, r["rank"], r.doc_id) for r in got.orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
