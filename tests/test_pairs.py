"""Pairs of items in baskets, counted block by block."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from line_tables import lines_df, write_table
from quarry.operators import pairs
from quarry.plans.orders import order_basket_pairs


def test_pairs_of_many_blocks_and_slices_count_each_user_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", 40)
    dice = random.Random(5)
    names = [f"p{i}" for i in range(40)] + ["", "é", "ｚ", "😀"]
    rows = [(f"u{u}", m, item) for u in range(12) for m in range(3) for item in dice.sample(names, dice.choice([1, 2, 5, 25]))]
    baskets, users = defaultdict(set), defaultdict(set)
    for user, month, item in rows:
        baskets[user, month].add(item)
    for (user, _), items in baskets.items():
        for pair in combinations(sorted(items), 2):
            users[pair].add(user)
    df = spark.createDataFrame(rows + rows[:50] + [("u1", 1, None), (None, 1, "p1")], "user string, month int, item string")
    found = pairs.count_pairs(df, "user", "month", "item", pairs_per_task=300).collect()
    assert len(found) == len(users) and {(r.a, r.b): r.users for r in found} == {k: len(v) for k, v in users.items()}


def test_no_pairs(spark):
    df = spark.createDataFrame([("u", 1, "a"), ("u", 2, "b"), ("v", 1, "b")], "user string, month int, item string")
    assert pairs.count_pairs(df, "user", "month", "item").collect() == []
    assert pairs.count_pairs(df.limit(0), "user", "month", "item").collect() == []


def test_pairs_of_a_large_basket_are_not_shuffled(spark, tmp_path):
    lines = [f"u\t2014-09-01 10:00:00.000\tt\t1\t1\tp{i:04}" for i in range(400)]
    write_table(spark, lines_df(spark, lines, "orders/201409/a.csv"), tmp_path, "order_log")
    found = order_basket_pairs(spark, str(tmp_path))
    assert found.count() == 400 * 399 // 2
    assert "hashpartitioning(product_a" not in found._jdf.queryExecution().executedPlan().toString()
