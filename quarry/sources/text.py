"""Raw text file sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import bounded_broadcast
from quarry.operators.sorting import prefix_sums


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of a file, or of every file of a directory, as ``line``.

    Lines end at LF; a CR before the LF is removed, a lone CR stays inside the line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.regexp_replace("value", "\r\\z", "").alias("line"))


def scan_text_files(spark: SparkSession, paths: str | Sequence[str], lone_cr: bool = False) -> DataFrame:
    """Like :func:`scan_text_lines`, plus the path of the file each line came from.

    With ``lone_cr``, a CR without LF ends a line as well.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if lone_cr:
        return spark.read.text(paths).select(F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line"))
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.col("_metadata.file_path").alias("src_file"),
                     F.regexp_replace("value", "\r\\z", "").alias("line"))


def scan_text_offsets(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of raw text files with its file and the byte offset where it starts.

    Lines are read with LF as the only separator, so a CR before it stays in the value and
    ``octet_length + 1`` is each line's exact size on disk.  Lines keep their order inside each
    file split, and splits are ordered by their start, so a line's offset is the sum of the
    sizes before it in its file: a global prefix sum over (file, split start, position)
    minus the file's first value.  The prefix sum is range-partitioned, so a huge file is
    still handled by many tasks.  A trailing CR is removed from the returned line.  A UTF-8 byte
    order mark, which the reader drops from the first line, shows in the file's size and counts.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("_metadata.file_size").alias("__file_size"),
        F.col("value"))
    sized = raw.select(
        F.struct("src_file", "__start", "__pos").alias("__order"), "src_file", "__file_size",
        (F.octet_length("value") + 1).cast("bigint").alias("__size"),
        F.regexp_replace("value", "\r\\z", "").alias("line"))
    summed = prefix_sums(sized, "__order", "__size", out_col="__cum")
    # The last line may lack its LF, so only a difference of two bytes or more is a mark.
    mark = F.when(F.first("__file_size") - F.sum("__size") >= 2, 3).otherwise(0)
    first = summed.groupBy("src_file").agg(F.min("__cum").alias("__base"), mark.alias("__mark"))
    after_first = F.when(F.col("__cum") > F.col("__base"), F.col("__mark")).otherwise(0)
    return summed.join(bounded_broadcast(first), "src_file").select(
        "src_file", (F.col("__cum") - F.col("__base") + after_first).alias("byte_offset"), "line")
