"""Jobs over the versioned cell store: compaction, wide views, exports, copies, merges and
layout reports.  Inputs are the put log ``cell_puts`` and the family declarations
``family_specs`` (``col1`` keeps 3 versions, ``col2`` 1)."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import share_of_total
from quarry.operators.cells import (CELL_COLUMNS, VERSION, accepted_puts, compact, get_versions,
                                    key_range_id, latest_values, mark_deleted, max_cap,
                                    rejected_puts, retain_versions, version_winners)
from quarry.operators.layout import key_range_layout as key_range_layout_op
from quarry.operators.layout import range_load
from quarry.operators.lookup import bounded_broadcast
from quarry.operators.parsing import typed_ratings
from quarry.operators.ranking import top_k
from quarry.operators.sorting import prefix_sums
from quarry.operators.upsert import DeltaTable
from quarry.plans.ratings import RATING_TYPED_CTE
from quarry.session import new_location
from quarry.sinks.text import write_single_sorted_file
from quarry.sources.tables import read_table

WIDE_COLUMNS = {"oid": ("col1", "oid"), "status": ("col1", "status"),
                "proid": ("col2", "proid"), "qty": ("col2", "qty")}

CELLS_CTE = """
WITH acc AS (
  SELECT p.* , s.max_versions FROM cell_puts p JOIN family_specs s ON p.family = s.family
), win AS (
  SELECT row_key, family, qualifier, ts, max(seq) AS seq,
         (max(struct_pack(s := seq, v := value))).v AS value, any_value(max_versions) AS cap
  FROM acc GROUP BY row_key, family, qualifier, ts
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version
  FROM win
)
"""


def _puts(spark: SparkSession, data_dir: str, table: str = "cell_puts") -> DataFrame:
    return read_table(spark, data_dir, table)


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "family_specs")


def _write_counter(spark: SparkSession, path: str, name: str, value: DataFrame) -> None:
    value.select(F.lit(name).alias("counter"), F.col("n").cast("bigint").alias("value")) \
        .coalesce(1).write.mode("errorifexists").json(path)


def cells_retain_compaction(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compact the put log into the retained versions, written to a new location (never over
    the input), with the rejected-put count stored beside it."""
    out = output or new_location(spark, "cells-compacted")
    puts, specs = _puts(spark, data_dir), _specs(spark, data_dir)
    compact(puts, specs).write.mode("errorifexists").parquet(f"{out}/cells")
    _write_counter(spark, f"{out}/_rejected", "rejected_puts",
                   rejected_puts(puts, specs).agg(F.count(F.lit(1)).alias("n")))
    return spark.read.parquet(f"{out}/cells")


CELLS_RETAIN_COMPACTION_SQL = CELLS_CTE + """
SELECT row_key, family, qualifier, ts, seq, value, CAST(version AS INTEGER) AS version
FROM kept WHERE version <= cap
"""


def cells_latest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row key with an accepted put and the newest value of each declared column."""
    accepted = accepted_puts(_puts(spark, data_dir), _specs(spark, data_dir))
    return latest_values(accepted, WIDE_COLUMNS)


CELLS_LATEST_WIDE_SQL = """
WITH acc AS (SELECT p.* FROM cell_puts p JOIN family_specs s ON p.family = s.family)
SELECT row_key,
  (max(CASE WHEN family = 'col1' AND qualifier = 'oid' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS oid,
  (max(CASE WHEN family = 'col1' AND qualifier = 'status' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS status,
  (max(CASE WHEN family = 'col2' AND qualifier = 'proid' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS proid,
  (max(CASE WHEN family = 'col2' AND qualifier = 'qty' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS qty
FROM acc GROUP BY row_key
"""


def cell_put_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts refused for an undeclared family, per family name."""
    rejected = rejected_puts(_puts(spark, data_dir), _specs(spark, data_dir))
    return rejected.groupBy("family").agg(
        F.count(F.lit(1)).alias("puts"), F.count_distinct("row_key").alias("row_keys"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


CELL_PUT_REJECTIONS_SQL = """
SELECT family, CAST(count(*) AS BIGINT) AS puts, CAST(count(DISTINCT row_key) AS BIGINT) AS row_keys,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM cell_puts WHERE family NOT IN (SELECT family FROM family_specs) GROUP BY family
"""


def cell_row_key_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` row keys with the most puts and their share of all puts."""
    puts = _puts(spark, data_dir)
    per_key = puts.groupBy("row_key").agg(F.count(F.lit(1)).alias("puts"))
    best = top_k(per_key, [F.desc("puts"), F.asc("row_key")], k)
    total = puts.agg(F.count(F.lit(1)).alias("puts"))
    return share_of_total(best, "puts", total=total).select(
        F.col("rank").cast("int"), "row_key", "puts", "share")


CELL_ROW_KEY_HOTSPOTS_SQL = """
WITH c AS (SELECT row_key, count(*) AS puts FROM cell_puts GROUP BY row_key)
SELECT CAST(row_number() OVER (ORDER BY puts DESC, row_key) AS INTEGER) AS rank, row_key,
       CAST(puts AS BIGINT) AS puts, puts / (SELECT count(*) FROM cell_puts) AS share
FROM c ORDER BY puts DESC, row_key LIMIT 10
"""


def _export_rows(spark: SparkSession, data_dir: str, table: str = "cell_puts") -> DataFrame:
    accepted = accepted_puts(_puts(spark, data_dir, table), _specs(spark, data_dir))
    return latest_values(accepted, {"oid": ("col1", "oid"), "proid": ("col2", "proid")})


def cell_table_export_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Newest ``col1:oid`` and ``col2:proid`` per row key as one distinct, sorted text file of
    ``row_key<TAB>oid<TAB>proid``.  A row key lacking either column fails the job."""
    out = output or new_location(spark, "cell-export")
    rows = _export_rows(spark, data_dir, "cell_feed")
    missing = F.raise_error(F.concat(F.lit("row key without oid or proid: "), F.col("row_key")))
    line = F.when(F.col("oid").isNull() | F.col("proid").isNull(), missing.cast("string")) \
        .otherwise(F.concat_ws("\t", "row_key", "oid", "proid"))
    write_single_sorted_file(rows.select(line.alias("line")), out)
    # Values may hold tabs, so the result is the exported rows themselves, not a re-split file.
    return rows.select("row_key", "oid", "proid").distinct()


def cell_table_export_skip_missing(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Like :func:`cell_table_export_job`, skipping (and counting) row keys that lack a column."""
    out = output or new_location(spark, "cell-export-skip")
    rows = _export_rows(spark, data_dir)
    complete = F.col("oid").isNotNull() & F.col("proid").isNotNull()
    _write_counter(spark, f"{out}/_skipped", "skipped_row_keys",
                   rows.agg(F.count_if(~complete).alias("n")))
    lines = rows.where(complete).select(F.concat_ws("\t", "row_key", "oid", "proid").alias("line"))
    write_single_sorted_file(lines, f"{out}/export")
    return rows.where(complete).select("row_key", "oid", "proid").distinct()


CELL_TABLE_EXPORT_SKIP_MISSING_SQL = """
WITH acc AS (SELECT p.* FROM cell_puts p JOIN family_specs s ON p.family = s.family),
w AS (
  SELECT row_key,
    (max(CASE WHEN family = 'col1' AND qualifier = 'oid' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS oid,
    (max(CASE WHEN family = 'col2' AND qualifier = 'proid' THEN struct_pack(t := ts, s := seq, v := value) END)).v AS proid
  FROM acc GROUP BY row_key)
SELECT DISTINCT row_key, oid, proid FROM w WHERE oid IS NOT NULL AND proid IS NOT NULL
"""


def cell_versions_get_job(spark: SparkSession, data_dir: str, row_key: str = "rk00000001",
                          family: str = "col1", qualifier: str = "oid", n: int = 2,
                          output: str | None = None) -> DataFrame:
    """Declare the families, apply all puts, then get the newest ``n`` versions of one column
    for one row key.  Rejected puts are counted beside the result."""
    out = output or new_location(spark, "cell-get")
    puts, specs = _puts(spark, data_dir), _specs(spark, data_dir)
    _write_counter(spark, f"{out}/_rejected", "rejected_puts",
                   rejected_puts(puts, specs).agg(F.count(F.lit(1)).alias("n")))
    wanted = puts.where((F.col("row_key") == row_key) & (F.col("family") == family)
                        & (F.col("qualifier") == qualifier))
    cells = compact(wanted, specs)
    got = get_versions(cells, [row_key], family, qualifier, n)
    return got.select("row_key", "family", "qualifier", "ts", "value", "version")


CELL_VERSIONS_GET_JOB_SQL = CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value, CAST(version AS INTEGER) AS version FROM kept
WHERE version <= least(cap, 2) AND row_key = 'rk00000001' AND family = 'col1' AND qualifier = 'oid'
"""


def cells_copy_family(spark: SparkSession, data_dir: str, family: str = "col2", versions: int = 1,
                      output: str | None = None) -> DataFrame:
    """Copy one family's kept versions into a new cell table declaring only that family with
    ``versions`` versions.  The source is read, never rewritten."""
    out = output or new_location(spark, "cells-copy")
    puts, specs = _puts(spark, data_dir), _specs(spark, data_dir)
    source = compact(puts, specs).where(F.col("family") == family)
    target = retain_versions(source.drop("version"), versions, versions)
    target.select(*CELL_COLUMNS).write.mode("errorifexists").parquet(out)
    copied = spark.read.parquet(out)
    return copied.select("row_key", "qualifier", "ts", "value")


CELLS_COPY_FAMILY_SQL = CELLS_CTE + """
SELECT row_key, qualifier, ts, value FROM kept WHERE family = 'col2' AND version = 1
"""


def cells_incremental_merge(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Apply the put log in daily batches (calendar date of ``ts``) to a stored cell table.

    The table remembers how many puts each day had and a digest of their ``seq`` numbers.  A run
    merges the days for which these differ, so a late put counts whatever its ``seq``, and a rerun
    writes nothing.  A day replaces its own batch.  Compaction is associative, so reading the table
    equals compacting all puts at once.
    """
    loc = location or new_location(spark, "cells-merge")
    specs = _specs(spark, data_dir)
    table, applied = DeltaTable(spark, f"{loc}/cells"), DeltaTable(spark, f"{loc}/days")
    bound, small_specs = max_cap(specs), bounded_broadcast(specs)

    def combine(rows: DataFrame) -> DataFrame:
        return compact(rows.select(*CELL_COLUMNS), small_specs, bound).select(*CELL_COLUMNS)

    puts, day = _puts(spark, data_dir), F.to_date("ts")
    digest = F.sum(F.xxhash64("seq").cast("decimal(38,0)")).alias("digest")
    days, known = puts.groupBy(day.alias("day")).agg(F.count("*").alias("n"), digest), applied.read()
    # One row per day: a few thousand for a decade of puts.
    changed = (days if known is None else days.join(known, ["day", "n", "digest"], "left_anti")).collect()
    if changed:
        dates = [r.day for r in changed]
        # The range of times reaches the scan and keeps it from the files of other days.
        new = puts.where((F.col("ts") >= F.lit(min(dates)).cast("timestamp_ntz")) & (F.col("ts") < F.date_add(F.lit(max(dates)), 1).cast("timestamp_ntz")) & day.isin(dates))
        table.compact_if_many(combine, most=10_000)
        table.write(combine(new).repartition(day), day.cast("string"))
        applied.write(spark.createDataFrame(changed, days.schema).coalesce(1), uuid.uuid4().hex)
    stored = table.read()
    return combine(puts if stored is None else stored)


CELLS_INCREMENTAL_MERGE_SQL = CELLS_CTE + """
SELECT row_key, family, qualifier, ts, seq, value FROM kept WHERE version <= cap
"""


def key_range_layout(spark: SparkSession, data_dir: str, splits: tuple[str, ...] = ("rk2", "rk4", "rk6", "rk8"),
                     output: str | None = None) -> DataFrame:
    """Lay the puts out by pre-split row-key ranges (one output directory per range) and
    report rows, distinct row keys and share per range, empty ranges included."""
    out = output or new_location(spark, "key-ranges")
    puts = key_range_layout_op(_puts(spark, data_dir), "row_key", splits)
    # Range-partitioning on (range, key, seq) lets a hot range be written by many tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    puts.repartitionByRange(n, "range_id", "row_key", "seq") \
        .write.mode("errorifexists").partitionBy("range_id").parquet(out)
    laid = spark.read.schema(puts.schema).parquet(out)
    return range_load(laid.drop("range_id"), "row_key", splits)


KEY_RANGE_LAYOUT_SQL = """
WITH r AS (SELECT range(0, 5) AS ids), spine AS (SELECT unnest(ids) AS range_id FROM r),
p AS (
  SELECT CAST((row_key >= 'rk2')::INT + (row_key >= 'rk4')::INT + (row_key >= 'rk6')::INT
              + (row_key >= 'rk8')::INT AS INTEGER) AS range_id, row_key FROM cell_puts),
c AS (SELECT range_id, count(*) AS puts, count(DISTINCT row_key) AS row_keys FROM p GROUP BY range_id)
SELECT CAST(s.range_id AS INTEGER) AS range_id, CAST(coalesce(c.puts, 0) AS BIGINT) AS puts,
       CAST(coalesce(c.row_keys, 0) AS BIGINT) AS row_keys,
       coalesce(c.puts, 0) / (SELECT count(*) FROM cell_puts) AS share
FROM spine s LEFT JOIN c ON s.range_id = c.range_id
"""


def region_split_planning(spark: SparkSession, data_dir: str, parts: int = 16,
                          location: str | None = None) -> DataFrame:
    """Split the row-key space until no region holds more than ``ceil(rows / parts)`` puts,
    unless it holds a single row key.

    A region is split at the key (not its first) that puts the count of puts below it closest
    to half the region (ties: the smaller key).  Per-key counts with prefix sums are computed
    once and stored; each pass splits every oversized region at once and only the region
    boundaries (a few per pass) travel to the driver.
    """
    loc = location or new_location(spark, "region-keys")
    puts = _puts(spark, data_dir)
    per_key = puts.groupBy("row_key").agg(F.count(F.lit(1)).alias("n"))
    prefix_sums(per_key, "row_key", "n").write.mode("errorifexists").parquet(loc)
    keys = spark.read.parquet(loc)
    stats = keys.agg(F.sum("n").alias("rows"), F.min("row_key").alias("first")).first()
    if stats["rows"] is None:
        return spark.createDataFrame([], "start_key string, end_key string, puts bigint, row_keys bigint")
    limit = math.ceil(stats["rows"] / parts)
    starts = [stats["first"]]
    while True:
        regions = _assign_regions(keys, starts)
        summary = regions.groupBy("region").agg(
            F.sum("n").alias("puts"), F.count(F.lit(1)).alias("row_keys"),
            F.min("cum_before").alias("base"), F.min("row_key").alias("start"))
        oversized = summary.where((F.col("puts") > limit) & (F.col("row_keys") >= 2))
        # At most ``parts`` regions can hold more than ``limit`` puts, so this side is tiny.
        cand = regions.join(F.broadcast(oversized), "region").where(F.col("row_key") > F.col("start"))
        dist = F.abs(2 * (F.col("cum_before") - F.col("base")) - F.col("puts"))
        new_keys = [r["k"] for r in cand.groupBy("region").agg(
            F.min(F.struct(dist.alias("d"), F.col("row_key").alias("k")))["k"].alias("k")).collect()]
        if not new_keys:
            break
        starts = sorted(starts + new_keys)
    final = _assign_regions(keys, starts).groupBy("region").agg(
        F.min("row_key").alias("start_key"), F.sum("n").cast("bigint").alias("puts"),
        F.count(F.lit(1)).cast("bigint").alias("row_keys"))
    bounds = spark.createDataFrame(
        [(i, starts[i + 1] if i + 1 < len(starts) else None) for i in range(len(starts))],
        "region int, end_key string")
    # One row per region; the region list is already on the driver.
    return final.join(F.broadcast(bounds), "region").select("start_key", "end_key", "puts", "row_keys")


def _assign_regions(keys: DataFrame, starts: list[str]) -> DataFrame:
    return keys.withColumn("region", (key_range_id(F.col("row_key"), starts) - 1).cast("int"))


def cells_bulk_load_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed ratings as cells keyed by uid (family ``col1``, one qualifier per movie, value the
    rate), keeping the 3 newest timestamps per cell; written in the cell table format."""
    out = output or new_location(spark, "rating-cells")
    typed = typed_ratings(read_table(spark, data_dir, "rating_json")).where(
        F.col("uid").isNotNull() & F.col("movie").isNotNull() & F.col("rate").isNotNull()
        & F.col("timestamp").isNotNull())
    cells = typed.select(F.col("uid").alias("row_key"), F.lit("col1").alias("family"),
                         F.col("movie").cast("string").alias("qualifier"), F.col("timestamp").alias("ts"),
                         F.col("rate").cast("string").alias("value"), "src_file", "byte_offset")
    win = F.max(F.struct("src_file", "byte_offset", "value")).alias("__w")
    versions = cells.groupBy("row_key", "family", "qualifier", "ts").agg(win).select(
        "row_key", "family", "qualifier", "ts", F.col("__w.value").alias("value"))
    kept = retain_versions(versions, 3, 3).drop("version")
    kept.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)




CELLS_BULK_LOAD_RATINGS_SQL = RATING_TYPED_CTE + """
, c AS (
  SELECT uid AS row_key, 'col1' AS family, CAST(movie AS VARCHAR) AS qualifier, timestamp AS ts,
         (max(struct_pack(f := src_file, o := byte_offset, v := CAST(rate AS VARCHAR)))).v AS value
  FROM typed WHERE uid IS NOT NULL AND movie IS NOT NULL AND rate IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL
)
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS v FROM c)
WHERE v <= 3
"""


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared cell, the versions written and how many the family's cap discards."""
    written = _puts(spark, data_dir).groupBy("row_key", "family", "qualifier").agg(F.count_distinct("ts").alias("written"))
    return written.join(bounded_broadcast(_specs(spark, data_dir)), "family").select(
        "row_key", "family", "qualifier", "written",
        F.greatest(F.col("written") - F.col("max_versions"), F.lit(0)).cast("bigint").alias("discarded"))


CELL_VERSION_HISTORY_SQL = """
SELECT row_key, p.family, qualifier, CAST(count(DISTINCT ts) AS BIGINT) AS written,
       CAST(greatest(count(DISTINCT ts) - any_value(max_versions), 0) AS BIGINT) AS discarded
FROM cell_puts p JOIN family_specs s ON s.family = p.family GROUP BY row_key, p.family, qualifier
"""


def cell_raw_read_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every stored version and delete marker, and whether an ordinary read shows it.

    Puts and markers of undeclared families are left out and counted beside the output.
    """
    out = output or new_location(spark, "cells-raw")
    puts, markers, specs = _puts(spark, data_dir), read_table(spark, data_dir, "cell_deletes"), _specs(spark, data_dir)
    for name, rows in (("puts", puts), ("markers", markers)):
        _write_counter(spark, f"{out}/_rejected_{name}", f"rejected_{name}", rejected_puts(rows, specs).agg(F.count(F.lit(1)).alias("n")))
    known = markers.join(bounded_broadcast(specs.select("family")), "family").select(*VERSION).distinct()
    versions = version_winners(accepted_puts(puts, specs), extra=["max_versions"])
    shown = mark_deleted(versions, known, max_cap(specs)).select(*VERSION, F.lit("put").alias("kind"), "value", "visible")
    deleted = known.select(*VERSION, F.lit("delete").alias("kind"), F.lit(None).cast("string").alias("value"), F.lit(False).alias("visible"))
    shown.unionByName(deleted).write.mode("errorifexists").parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


CELL_RAW_READ_JOB_SQL = CELLS_CTE + """
, d AS (SELECT DISTINCT row_key, family, qualifier, ts FROM cell_deletes WHERE family IN (SELECT family FROM family_specs)),
w AS (SELECT win.*, EXISTS (SELECT 1 FROM d WHERE d.row_key = win.row_key AND d.family = win.family
                              AND d.qualifier = win.qualifier AND d.ts >= win.ts) AS gone FROM win)
SELECT row_key, family, qualifier, ts, 'put' AS kind, value,
       NOT gone AND row_number() OVER (PARTITION BY row_key, family, qualifier, gone ORDER BY ts DESC) <= cap AS visible FROM w
UNION ALL SELECT row_key, family, qualifier, ts, 'delete', NULL, false FROM d
"""
