"""Approximate and sampling jobs against exact answers from DuckDB on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest

from oracle import duck
from quarry.plans import orders, search_log, words


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_users_per_day(spark, sf001, con):
    exact = dict(con.execute(search_log.SEARCH_CLEAN_CTE +
                             "SELECT day, count(DISTINCT user_id) FROM clean GROUP BY day").fetchall())
    got = search_log.approx_distinct_users_per_day(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_users - exact[r.day]) <= 0.05 * exact[r.day]


def test_distinct_words(spark, sf001, con):
    exact = con.execute(words.WORD_TOKENS_CTE + "SELECT count(DISTINCT word) FROM tokens").fetchall()[0][0]
    got = words.approx_distinct_words(spark, sf001).first().approx_words
    assert abs(got - exact) <= 0.02 * exact


def test_order_total_quantiles(spark, sf001, con):
    totals: dict[str, list[float]] = {}
    for ym, total in con.execute(orders.ORDER_VALID_CTE +
                                 "SELECT year_month, unit_price * quantity FROM orders").fetchall():
        totals.setdefault(ym, []).append(total)
    got = orders.approx_order_total_quantiles(spark, sf001).collect()
    assert {r.year_month for r in got} == set(totals)
    for r in got:
        values = sorted(totals[r.year_month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_query_frequency(spark, sf001, con):
    exact = dict(con.execute(search_log.SEARCH_CLEAN_CTE +
                             "SELECT query, count(*) FROM clean WHERE query <> '' GROUP BY query").fetchall())
    n = sum(exact.values())
    got = {r.query: r.approx_searches for r in search_log.approx_query_frequency(spark, sf001).collect()}
    for q, c in exact.items():
        if c >= 0.001 * n:
            assert q in got
    for q, est in got.items():
        assert exact[q] >= 0.0005 * n
        assert abs(est - exact[q]) <= 0.0005 * n


def test_sample(spark, sf001, con):
    c = con.execute(search_log.SEARCH_CLEAN_CTE + "SELECT count(*) FROM clean").fetchall()[0][0]
    clean = set(con.execute(search_log.SEARCH_CLEAN_CTE + "SELECT src_file, byte_offset, line FROM clean").fetchall())
    got = [tuple(r) for r in search_log.search_log_sample(spark, sf001).collect()]
    assert abs(len(got) - 0.01 * c) <= 4 * math.sqrt(0.01 * 0.99 * c)
    assert set(got) <= clean and len(set(got)) == len(got)
    assert sorted(got) == sorted(tuple(r) for r in search_log.search_log_sample(spark, sf001).collect())
