"""Merge laws: batches in any order equal the one-shot result; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import glob
import random

from line_tables import write_table
from quarry.operators.cells import CELL_COLUMNS, compact
from quarry.plans import cells
from quarry.sinks.tables import partitioned_bucketed_table

SCHEMA = "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string"


def _puts(n: int = 300):
    rnd = random.Random(9)
    t0 = dt.datetime(2014, 9, 1)
    rows = []
    for seq in range(1, n + 1):
        ts = t0 + dt.timedelta(days=rnd.randint(0, 5), seconds=rnd.randint(0, 3) * 60)
        fam = rnd.choice(["col1", "col1", "col2", "col3"])
        rows.append((f"rk{rnd.randint(0, 4)}", fam, rnd.choice(["oid", "qty"]), ts, seq, f"v{seq}"))
    return rows


def _key(rows):
    return sorted(tuple(r[c] for c in CELL_COLUMNS) for r in rows)


SPECS = [("col1", 3), ("col2", 1)]


def _cell_data(spark, folder, rows):
    write_table(spark, spark.createDataFrame(rows, SCHEMA), folder, "cell_puts")
    write_table(spark, spark.createDataFrame(SPECS, "family string, max_versions int"), folder, "family_specs")
    return str(folder)


def _merge(spark, folder, location):
    return _key(cells.cells_incremental_merge(spark, folder, location=location).collect())


def test_late_puts_count_whatever_their_number(spark, tmp_path):
    """Puts arrive in reverse order of seq, so every later one is below what its day has applied."""
    rows, loc = _puts(), str(tmp_path / "m")
    specs = spark.createDataFrame(SPECS, "family string, max_versions int")
    for n in (250, 100, 0):
        data = _cell_data(spark, tmp_path / str(n), rows[n:])
        assert _merge(spark, data, loc) == _key(compact(spark.createDataFrame(rows[n:], SCHEMA), specs).collect())


def test_one_file_per_bucket_and_year(spark, tmp_path):
    rows = spark.range(400).selectExpr("cast(id % 40 as string) uid", "cast(2000 + id % 2 as string) year").repartition(8)
    partitioned_bucketed_table(rows, "bucket_files_test", ["year"], "uid", 3, str(tmp_path / "b"))
    for year in ("2000", "2001"):
        assert len(glob.glob(str(tmp_path / "b" / f"year={year}" / "*.parquet"))) == 3
