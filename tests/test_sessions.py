"""Sessions and query steps that cross midnight, and lines without a query."""

from __future__ import annotations

from line_tables import lines_df, write_table
from quarry.plans import search_log


def test_steps_across_midnight_and_lines_without_a_query(spark, tmp_path):
    events = [("2014-09-01 23:20:00", "a"), ("2014-09-01 23:49:59", ""), ("2014-09-02 00:10:00", ""), ("2014-09-02 00:39:00", "b"),
              ("2014-09-02 01:08:00", "b"), ("2014-09-02 01:38:00", "a"), ("2014-09-02 01:39:00", "b")]
    write_table(spark, lines_df(spark, [f"{time}\tu\t{query}\t1\t1\tx" for time, query in events], "searchlog/20140901/n.log"), tmp_path, "search_log")
    found = search_log.search_query_refinements(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("a", "b", 2, 1, 1.0)]
    sessions = search_log.search_sessions_per_user(spark, str(tmp_path)).orderBy("session").collect()
    assert [(r.session, r.searches, r.first_query, r.last_query) for r in sessions] == [(1, 5, "a", "b"), (2, 2, "a", "b")]
