"""The prefix tree of small conversations, against a tree of Python dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import trie


def plain_tree(conversations):
    """conversations: id -> list of (role, text)."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in members.items()}
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, some in members.items():
        gain = (len(some) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += gain
    return sorted(((least[k], len(k), least[k[:-1]] if k else None, len(v), children[k], leaves[k], saved[k],
                    tuple(sorted((i for i in v if len(conversations[i]) == len(k)), key=repr))) for k, v in members.items()), key=repr)


def spark_tree(spark, conversations, kind="bigint"):
    rows = [(i, d, *turn, "more") for i, turns in conversations.items() for d, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, f"conv_id {kind}, turn int, role string, text string, words string").repartition(3)
    tree = trie.prefix_tree(turns, spark.createDataFrame([(i,) for i in conversations], f"conv_id {kind}"))
    ends = defaultdict(list)
    for r in tree.ends.collect():
        ends[r.node].append(r.conv_id)
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    tuple(sorted(ends[r.node], key=repr))) for r in tree.nodes.collect()), key=repr)


@pytest.mark.parametrize("band, shard", [(4096, 200_000), (4, 30), (3, 1000)])
def test_equals_a_plain_tree(spark, monkeypatch, band, shard):
    """Also with long conversations cut into bands, and with several shards."""
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    rnd = random.Random(2)
    said = [(r, t) for r in ("user", "", "assistant") for t in ("yes", "no  it is", "", " \t", "what then\nis it")]
    conversations = {i: [rnd.choice(said[:3] if d < 2 else said) for d in range(rnd.randint(0, 7))] for i in range(-20, 60)}
    conversations |= {100 + i: conversations[5] + said[:i] for i in range(12)} | {200 + i: said * 4 for i in range(3)} | {300: said * 9, None: said[:4]}
    assert spark_tree(spark, conversations) == plain_tree(conversations)


def test_text_ids_and_empty_tables(spark):
    conversations = {"b": [("user", "hi"), ("", "ho")], "a": [("user", "hi")], "": []}
    assert spark_tree(spark, conversations, "string") == plain_tree(conversations)
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert trie.prefix_tree(empty).nodes.count() == 0


def test_null_turns_come_first_and_repeated_turns_count(spark):
    rows = [(1, None, "user", None), (1, 2, None, "b"), (1, 2, None, "b"), (2, 0, "user", ""), (2, 1, "", "b")]
    tree = trie.prefix_tree(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in tree.nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1)]


def test_slots_are_without_gaps_and_know_strangers():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(0, 50, 3000, dtype=np.uint64), np.arange(3000, dtype=np.uint64)
    table = trie.SlotTable(a, b)
    assert sorted(table.find(a, b)) == list(range(3000))
    assert (table.find(a, b + np.uint64(3000)) == -1).all()
