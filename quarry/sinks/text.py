"""Text sinks: delimited lines, whole-output replacement and hash-sharded outputs.

A sharded output is one directory per shard (``shard=N``).  Rows are range-partitioned on
``(shard, sort key)`` before writing, so a large shard is written by many tasks in parallel and
its part files, read in name order, are already in sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", col: str = "line") -> None:
    """Write one text line per row.  ``mode='overwrite'`` replaces an earlier output;
    the default fails when the output already exists."""
    lines.select(F.col(col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_single_sorted_file(lines: DataFrame, path: str, mode: str = "errorifexists",
                             col: str = "line") -> None:
    """Write distinct lines as one text file, sorted by the line's bytes.

    One file means one writing task.  It sorts the key ranges one after another, so it never holds
    more than one of them; the lines are made distinct by many tasks before.
    """
    ordered = lines.select(F.col(col).alias("value")).distinct().orderBy("value")
    ordered.coalesce(1).write.mode(mode).option("lineSep", "\n").text(path)


def write_sharded_lines(df: DataFrame, path: str, shard: str, sort_cols: Sequence[Column],
                        line: Column, mode: str = "errorifexists", partitions: int | None = None) -> None:
    """Write ``line`` for each row into ``path/shard=N``, sorted by ``sort_cols`` in each shard."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(shard)] + list(sort_cols)
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .select(shard, line.alias("value")))
    laid.write.mode(mode).partitionBy(shard).option("lineSep", "\n").text(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines written by these sinks (``value``), LF-separated only."""
    return spark.read.option("lineSep", "\n").schema("value string").text(path)


def read_sharded_lines(spark: SparkSession, path: str, shard: str = "shard") -> DataFrame:
    """Read a sharded output back as ``(value, shard)`` with the shard column typed as int."""
    return (spark.read.option("lineSep", "\n").schema(f"value string, {shard} int")
            .text(path))
