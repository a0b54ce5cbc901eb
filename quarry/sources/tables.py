"""Readers for the input tables of a dataset directory.

Each line table holds one row per line of a raw text file: ``src_file``, ``byte_offset`` and the
line without its terminator.  Schemas are declared, never inferred, so a scan reads only the
columns a job selects and the types do not drift with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table_path

LINE_SCHEMA = "src_file string, byte_offset bigint, line string"
JSON_LINE_SCHEMA = "src_file string, byte_offset bigint, data string"
CELL_PUT_SCHEMA = ("row_key string, family string, qualifier string, ts timestamp_ntz, "
                   "seq bigint, value string")
CELL_DELETE_SCHEMA = "row_key string, family string, qualifier string, ts timestamp_ntz, marker_id bigint"
FAMILY_SPEC_SCHEMA = "family string, max_versions int"
WORD_ROUTE_SCHEMA = "word string, shard int"

LINE_TABLES = ("search_log", "order_log", "word_lines", "payroll_lines", "rating_json", "score_files")

_SCHEMAS = {
    "search_log": LINE_SCHEMA,
    "order_log": LINE_SCHEMA,
    "word_lines": LINE_SCHEMA,
    "payroll_lines": LINE_SCHEMA,
    "score_files": LINE_SCHEMA,
    "rating_json": JSON_LINE_SCHEMA,
    "cell_puts": CELL_PUT_SCHEMA,
    "cell_deletes": CELL_DELETE_SCHEMA,
    "search_feed": LINE_SCHEMA,
    "order_feed": LINE_SCHEMA,
    "payroll_feed": LINE_SCHEMA,
    "routed_lines": LINE_SCHEMA,
    "cell_feed": CELL_PUT_SCHEMA,
    "family_specs": FAMILY_SPEC_SCHEMA,
    "word_routes": WORD_ROUTE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table as ``(src_file, byte_offset, line)``; JSON lines expose ``data`` as ``line``."""
    df = read_table(spark, data_dir, name)
    if "data" in df.columns:
        df = df.withColumnRenamed("data", "line")
    return df
