"""Jobs over stored cell tables: fetching row keys for a backup and keeping a copy up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cells import VERSION, compact
from quarry.operators.keyed import key_splits, rows_of_keys, write_by_key
from quarry.operators.releases import ReleasedTable, bring_up_to_date
from quarry.plans.cells import CELLS_CTE
from quarry.session import new_location
from quarry.sources.tables import read_table

STORED = [*VERSION, "value"]
COPIED_BEFORE = "2015-02-22 00:00:00"


def _kept(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    """The versions that the cell table keeps, of all puts or of those before a time."""
    puts = read_table(spark, data_dir, "cell_puts")
    if before:
        puts = puts.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    return compact(puts, read_table(spark, data_dir, "family_specs")).select(*STORED)


def cell_delete_backup_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """All kept versions of the row keys that delete markers name, saved before any marker is applied.

    The cell table is stored for lookups by row key, so a backup of few keys reads little of it.
    """
    loc = location or new_location(spark, "cell-backup")
    write_by_key(_kept(spark, data_dir), f"{loc}/cells", "row_key", ["family", "qualifier", "ts"])
    named = read_table(spark, data_dir, "cell_deletes").select("row_key")
    rows_of_keys(spark, f"{loc}/cells", "row_key", named).write.mode("errorifexists").parquet(f"{loc}/backup")
    return spark.read.parquet(f"{loc}/backup")


CELL_DELETE_BACKUP_SQL = CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value FROM kept
WHERE version <= cap AND row_key IN (SELECT row_key FROM cell_deletes)
"""


def cell_table_sync_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Bring a copy made some days ago up to date and return what had to change in it.

    Source and copy are stored by the same ranges of row keys with a digest each; ranges that agree
    are neither compared nor rewritten, and the source stays as it is.
    """
    loc = location or new_location(spark, "cell-sync")
    source, copy = ReleasedTable(spark, f"{loc}/source"), ReleasedTable(spark, f"{loc}/copy")
    cells = _kept(spark, data_dir)
    splits = key_splits(cells, "row_key", 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    source.replace_ranges(cells, "row_key", splits)
    copy.replace_ranges(_kept(spark, data_dir, COPIED_BEFORE), "row_key", splits)
    return bring_up_to_date(source, copy, "row_key", VERSION, f"{loc}/changes").select(*VERSION, "action", "value")


CELL_TABLE_SYNC_SQL = """
WITH puts AS (SELECT p.*, max_versions FROM cell_puts p JOIN family_specs s ON p.family = s.family),
v AS (SELECT row_key, family, qualifier, ts, arg_max(value, seq) AS value, any_value(max_versions) AS cap
      FROM puts GROUP BY row_key, family, qualifier, ts),
source AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= cap),
copy AS (SELECT * FROM v WHERE ts < TIMESTAMP '2015-02-22' QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= cap)
SELECT row_key, family, qualifier, ts, CASE WHEN c.cap IS NULL THEN 'put' ELSE 'delete' END AS action, s.value
FROM source s FULL JOIN copy c USING (row_key, family, qualifier, ts) WHERE s.cap IS NULL OR c.cap IS NULL
"""
