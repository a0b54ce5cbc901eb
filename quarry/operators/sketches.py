"""Frequent items from one pass of bounded memory.

Distinct counts and quantiles have Spark aggregates of their own (``approx_count_distinct``,
``percentile_approx``); this adds a share threshold to ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 100_000


def frequent_items(df: DataFrame, col: str, support: float, tracked: int = TRACKED) -> DataFrame:
    """Items whose share of ``df`` is at least ``support``, with estimated counts.

    With ``tracked`` counters an estimate is off by at most ``3.5 / tracked`` of all rows, so items
    that come this near to the threshold are reported too.
    """
    error = 3.5 / tracked
    most = math.ceil(1 / (support - 2 * error))
    found = df.agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(col).alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") >= (support - error) * F.col("n")).select(
        "item", F.col("count").cast("double").alias("estimate"))
