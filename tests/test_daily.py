"""Reports from daily summaries, against exact answers."""

from __future__ import annotations

import datetime as dt

import pytest

from line_tables import lines_df, write_table
from oracle import duck
from quarry.operators.summaries import common_items, distinct_sets
from quarry.plans import daily
from quarry.plans.orders import ORDER_VALID_CTE
from quarry.plans.search_log import SEARCH_CLEAN_CTE


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_returning_users(spark, folder):
    users: dict[str, set] = {}
    for day, user in duck(folder).execute(SEARCH_CLEAN_CTE + "SELECT DISTINCT day, user_id FROM clean").fetchall():
        users.setdefault(day, set()).add(user)
    got = {(r.day, r.later_day): r.approx_users for r in daily.returning_users_between_days(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in users for b in users if a < b}
    for (a, b), n in got.items():
        exact = len(users[a] & users[b])
        assert abs(n - exact) <= max(0.05 * exact, 0.005 * len(users[a] | users[b]))


def test_common_items_of_large_sets(spark):
    """Far more items than a sketch holds; groups g0 to g19 share 100,000 of 300,000 items each."""
    rows = spark.range(20 * 300_000).selectExpr("concat('g', id % 20) AS g", "if(id div 20 < 100000, id div 20, id) AS item")
    got = common_items(distinct_sets(rows, "g", "item"), "g").collect()
    assert len(got) == 190
    assert all(abs(r["items"] - 100_000) <= 0.05 * 100_000 for r in got)


def test_a_stored_day_is_not_read_again(spark, tmp_path):
    line = "2014-09-0{0} 10:00:00\tuser{1}\tq\t1\t1\tu"
    for day in (1, 2):
        write_table(spark, lines_df(spark, [line.format(day, i) for i in range(day, 5)], f"searchlog/2014090{day}/a.log"), tmp_path, "search_log")
        found = daily.returning_users_between_days(spark, str(tmp_path), location=str(tmp_path / "days")).collect()
    assert [tuple(r) for r in found] == [("20140901", "20140902", 3.0)]


def test_rolling_quantiles(spark, folder):
    totals: dict[dt.date, list[float]] = {}
    for day, total in duck(folder).execute(ORDER_VALID_CTE + "SELECT CAST(order_time AS DATE), unit_price * quantity FROM orders").fetchall():
        totals.setdefault(day, []).append(total)
    got = {r.day: r for r in daily.rolling_order_quantiles(spark, folder).collect()}
    assert got.keys() == totals.keys()
    for day, r in got.items():
        window = [x for i in range(30) for x in totals.get(day - dt.timedelta(days=i), [])]
        assert r.orders == len(window)
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            assert value in window
            assert sum(x < value for x in window) <= (q + 0.01) * len(window) and sum(x <= value for x in window) >= (q - 0.01) * len(window)
