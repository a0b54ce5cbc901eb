"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["search_log", "order_log", "word_lines", "payroll_lines", "rating_json", "score_files",
          "cell_puts", "family_specs", "word_routes", "search_feed", "order_feed", "payroll_feed",
          "routed_lines", "cell_feed", "cell_deletes"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
                             f"only in DuckDB: {list(sb - sa)[:3]}")
