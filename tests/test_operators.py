"""Operators checked against brute-force Python versions and against their plan shape."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from line_tables import lines_df, write_table
from quarry.operators.cleaning import clean_by_field_count
from quarry.operators.ranking import top_n_per_group
from quarry.operators.sketches import frequent_items
from quarry.operators.sorting import number_rows, prefix_sums
from quarry.plans import cells, search_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_number_rows_with_hot_group_and_copies(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(400)]
    rows += [(f"g{rnd.randint(0, 9)}", rnd.randint(0, 50)) for _ in range(800)]
    rows += [("hot", 7)] * 50  # copies of one row
    df = spark.createDataFrame(rows, "g string, v int")
    got = number_rows(df, [F.desc("v")], groups=["g"], partitions=6).collect()
    by_group: dict[str, list] = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.position, r.v))
    assert sum(len(v) for v in by_group.values()) == len(rows)
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted((v for gg, v in rows if gg == g), reverse=True)


def test_number_rows_without_groups(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    got = sorted((r.position, r.v) for r in number_rows(df, [F.asc("v")], partitions=5).collect())
    assert got == [(i + 1, i) for i in range(1000)]


def test_prefix_sums(spark):
    keys = [(f"k{i:03d}", (i * 37) % 11 + 1) for i in range(300)]
    df = spark.createDataFrame(keys, "k string, n bigint")
    got = {r.k: r.cum_before for r in prefix_sums(df, "k", "n", partitions=4).collect()}
    running = 0
    for k, n in sorted(keys):
        assert got[k] == running
        running += n


def _split_regions(counts: dict[str, int], parts: int):
    """Brute force: split regions one at a time by the stated rule."""
    keys = sorted(counts)
    limit = math.ceil(sum(counts.values()) / parts)
    regions = [keys]
    changed = True
    while changed:
        changed = False
        out = []
        for reg in regions:
            total = sum(counts[k] for k in reg)
            if total > limit and len(reg) >= 2:
                best, below = None, 0
                for j in range(1, len(reg)):
                    below += counts[reg[j - 1]]
                    d = abs(2 * below - total)
                    if best is None or d < best[0]:
                        best = (d, j)
                j = best[1]
                out += [reg[:j], reg[j:]]
                changed = True
            else:
                out.append(reg)
        regions = out
    return [(r[0], regions[i + 1][0] if i + 1 < len(regions) else None, sum(counts[k] for k in r), len(r))
            for i, r in enumerate(regions)]


def test_region_split_planning_matches_brute_force(spark, tmp_path):
    rnd = random.Random(5)
    keys = [f"rk{rnd.randint(0, 400):08d}" for _ in range(3000)] + ["rk00000001"] * 700
    counts = Counter(keys)
    df = spark.createDataFrame([(k, "col1", "oid", None, i, "v") for i, k in enumerate(keys)],
                               "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string")
    write_table(spark, df, tmp_path / "d", "cell_puts")
    got = cells.region_split_planning(spark, str(tmp_path / "d"), location=str(tmp_path / "k")).collect()
    assert sorted(tuple(r) for r in got) == sorted(_split_regions(dict(counts), 16))
    limit = math.ceil(len(keys) / 16)
    assert all(r.puts <= limit or r.row_keys == 1 for r in got)


def test_frequent_items_bounds(spark):
    rnd = random.Random(11)
    items = [f"q{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(i,) for i in items], "q string").repartition(4)
    exact = Counter(items)
    n = len(items)
    got = {r.item: r.estimate for r in frequent_items(df, "q", 0.001).collect()}
    for item, c in exact.items():
        if c >= 0.001 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.0009 * n
        assert abs(est - exact[item]) <= 0.0001 * n


def test_sample_reproducible_and_bounded(spark, tmp_path):
    lines = [f"2014-09-01 00:00:00\tu{i % 50}\tq\t1\t1\tx" for i in range(20000)] + ["bad"] * 100
    write_table(spark, lines_df(spark, lines, "searchlog/20140901/n.log"), tmp_path / "d", "search_log")
    data = str(tmp_path / "d")
    a = search_log.search_log_sample(spark, data, seed=3).collect()
    b = search_log.search_log_sample(spark, data, seed=3).collect()
    assert sorted(a) == sorted(b)
    c = 20000
    assert abs(len(a) - 0.01 * c) <= 4 * math.sqrt(0.01 * 0.99 * c)
    assert all(r.line != "bad" for r in a) and len({r.byte_offset for r in a}) == len(a)


def test_approx_distinct_within_tolerance(spark, tmp_path):
    lines = [f"2014-09-0{1 + i % 3} 00:00:00\tu{i % 4000}\tq\t1\t1\tx" for i in range(30000)]
    df = spark.createDataFrame([(f"searchlog/2014090{1 + i % 3}/n.log", i, l) for i, l in enumerate(lines)],
                               "src_file string, byte_offset bigint, line string")
    write_table(spark, df, tmp_path / "d", "search_log")
    got = search_log.approx_distinct_users_per_day(spark, str(tmp_path / "d")).collect()
    exact = {f"2014090{d}": len({i % 4000 for i in range(30000) if 1 + i % 3 == d}) for d in (1, 2, 3)}
    for r in got:
        assert abs(r.approx_users - exact[r.day]) <= 0.05 * exact[r.day]


def test_cleaning_is_map_only_and_top_n_trims_before_shuffle(spark):
    df = lines_df(spark, ["a\tb", "a\tb\tc"])
    assert "Exchange" not in _plan(clean_by_field_count(df, n=2))
    ranked = top_n_per_group(spark.range(100).select((F.col("id") % 3).alias("g"), "id"), ["g"], [F.desc("id")], 2)
    plan = ranked._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sharded_output_sorted_across_part_files(spark, tmp_path):
    import glob

    from quarry.sinks.text import write_sharded_lines
    rnd = random.Random(4)
    words = [f"w{rnd.randint(0, 99999):05d}" for _ in range(5000)]
    df = spark.createDataFrame([(w, 0 if i % 10 else 1) for i, w in enumerate(words)], "word string, shard int")
    out = str(tmp_path / "sharded")
    write_sharded_lines(df, out, "shard", [F.col("word")], F.col("word"), partitions=8)
    parts = sorted(glob.glob(f"{out}/shard=0/part-*"))
    assert len(parts) > 1
    lines = []
    for p in parts:
        lines += open(p, encoding="utf-8").read().splitlines()
    assert lines == sorted(lines) and len(lines) == sum(1 for i in range(5000) if i % 10)


def test_filters_reach_the_scans(spark, sf001):
    from quarry.plans import scores
    got = cells.cell_versions_get_job(spark, sf001)
    assert "EqualTo(row_key,rk00000001)" in _plan(got)
    month = scores.score_month_partition_read(spark, sf001)
    plan = _plan(month)
    assert "month=201901" in plan and "month=201809" not in plan
