"""Raw-layer jobs: land every raw line unchanged, and number lines inside their files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import bounded_broadcast
from quarry.operators.sorting import number_rows
from quarry.session import new_location
from quarry.sources.tables import LINE_TABLES, read_lines
from quarry.sources.text import scan_text_files

RAW_SCHEMA = "src_file string, byte_offset bigint, line string, dataset string"
MANIFEST_SCHEMA = "dataset string, src_file string, load string"


def _landed_files(spark: SparkSession, raw_layer: str) -> DataFrame:
    """The manifest of the raw layer: each landed file with the load that brought it."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{raw_layer}/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def land_raw_files(spark: SparkSession, data_dir: str, raw_layer: str,
                   datasets: Sequence[str] = LINE_TABLES) -> int:
    """Add the lines of every source file not yet in the raw layer; returns files landed.

    Each run writes its lines into a ``load`` folder of their own, partitioned by dataset, and then
    names its files in the manifest, one small file that appears whole or not at all.  Lines of a
    load that is not in the manifest do not count: a run that stops half-way leaves nothing behind
    that readers see, and the next run lands its files again.
    """
    landed = _landed_files(spark, raw_layer).select("dataset", "src_file")
    frames = [read_lines(spark, data_dir, name).withColumn("dataset", F.lit(name)) for name in datasets]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    # The landed list has one row per file; broadcasting it (while provably small) keeps a
    # source file that holds a large share of the rows from landing in one join task.
    new_rows = rows.join(bounded_broadcast(landed, max_rows=1_000_000), ["dataset", "src_file"], "left_anti")
    load = uuid.uuid4().hex
    place = f"{raw_layer}/lines/load={load}"
    new_rows.select("src_file", "byte_offset", "line", "dataset") \
        .write.mode("errorifexists").partitionBy("dataset").parquet(place)
    files = spark.read.schema(RAW_SCHEMA).parquet(place).select("dataset", "src_file").distinct()
    new_files = files.count()
    if new_files:
        files.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{raw_layer}/manifest")
    return new_files


def read_raw_layer(spark: SparkSession, raw_layer: str) -> DataFrame:
    """The landed lines with their dataset, file and offset."""
    loads = _landed_files(spark, raw_layer).select("load").distinct()
    lines = spark.read.schema(f"{RAW_SCHEMA}, load string").parquet(f"{raw_layer}/lines")
    return lines.join(bounded_broadcast(loads), "load", "left_semi").select("dataset", "src_file", "byte_offset", "line")


def raw_file_landing_job(spark: SparkSession, data_dir: str, raw_layer: str | None = None) -> DataFrame:
    """Land all six line tables into the raw layer (a rerun adds nothing) and read it back."""
    out = raw_layer or new_location(spark, "raw-layer")
    land_raw_files(spark, data_dir, out)
    land_raw_files(spark, data_dir, out)
    return read_raw_layer(spark, out)


RAW_FILE_LANDING_JOB_SQL = """
SELECT 'search_log' AS dataset, src_file, byte_offset, line FROM search_log
UNION ALL SELECT 'order_log', src_file, byte_offset, line FROM order_log
UNION ALL SELECT 'word_lines', src_file, byte_offset, line FROM word_lines
UNION ALL SELECT 'payroll_lines', src_file, byte_offset, line FROM payroll_lines
UNION ALL SELECT 'rating_json', src_file, byte_offset, data FROM rating_json
UNION ALL SELECT 'score_files', src_file, byte_offset, line FROM score_files
"""


def text_lines_with_offsets(spark: SparkSession, data_dir: str,
                            datasets: Sequence[str] = ("search_log", "order_log")) -> DataFrame:
    """Every line with its byte offset, 1-based line number in its file and UTF-8 length.

    Line numbers come from a range-partitioned numbering, so one huge file is still numbered
    by many tasks.
    """
    frames = [read_lines(spark, data_dir, n).withColumn("dataset", F.lit(n)) for n in datasets]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    numbered = number_rows(rows, [F.asc("byte_offset")], groups=["dataset", "src_file"],
                           position_col="line_number")
    return numbered.select("dataset", "src_file", "byte_offset", "line_number",
                           F.octet_length("line").cast("int").alias("line_bytes"), "line")


TEXT_LINES_WITH_OFFSETS_SQL = """
WITH u AS (
  SELECT 'search_log' AS dataset, src_file, byte_offset, line FROM search_log
  UNION ALL SELECT 'order_log', src_file, byte_offset, line FROM order_log)
SELECT dataset, src_file, byte_offset,
       CAST(row_number() OVER (PARTITION BY dataset, src_file ORDER BY byte_offset) AS BIGINT) AS line_number,
       CAST(octet_length(encode(line)) AS INTEGER) AS line_bytes, line
FROM u
"""


def text_file_inventory(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Lines, empty lines and code points of the longest line per text file, for a folder of files per dataset."""
    frames = [scan_text_files(spark, path, lone_cr=True).withColumn("dataset", F.lit(name)) for name, path in folders.items()]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    return lines.groupBy("dataset", "src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("line") == "", 1)).alias("empty_lines"),
        F.max(F.length("line")).alias("longest_line"))
