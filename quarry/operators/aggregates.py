"""Aggregations: token counts, distinct rows, mergeable partials and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import java_split


def tokenize(lines: DataFrame, sep: str, col: str = "line", token_col: str = "word") -> DataFrame:
    """One row per Java-split token of each line (no case folding or trimming)."""
    return lines.select(F.explode(java_split(col, sep)).alias(token_col))


def word_count(lines: DataFrame, sep: str = "#", col: str = "line") -> DataFrame:
    """``(word, count)`` per distinct token; map-side partial counts absorb hot words."""
    return tokenize(lines, sep, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return df.distinct()


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the single row of ``total`` to every row of ``df``.

    ``total`` is a one-row aggregate; it is joined on a constant key and broadcast, so no
    pairs are generated and ``df`` is not shuffled.
    """
    key = "__one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(total.withColumn(key, F.lit(1))), key).drop(key))


def share_of_total(df: DataFrame, value: str, share_col: str = "share",
                   total: DataFrame | None = None) -> DataFrame:
    """``value / sum(value)`` for each row, the sum taken over ``total`` (default: ``df``)."""
    tot = (total if total is not None else df).agg(F.sum(value).alias("__total"))
    return with_total(df, tot).withColumn(share_col, F.col(value) / F.col("__total")).drop("__total")


def merge_partial_aggregates(partials: DataFrame, keys: Sequence[str],
                             sums: Sequence[str], ratio: tuple[str, str, str] | None = None) -> DataFrame:
    """Merge stored partial sums and counts by ``keys``; a ratio is derived after merging."""
    merged = partials.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums])
    if ratio:
        name, num, den = ratio
        merged = merged.withColumn(name, F.col(num) / F.col(den))
    return merged

