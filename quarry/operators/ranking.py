"""Top-k and top-n-per-group.

Per-group limits use ``row_number() <= n`` so Spark plans a ``WindowGroupLimit``: each map task
keeps only its ``n`` best rows per group before the shuffle, so a hot group shrinks to
``n * tasks`` rows however large it is.  Global top-k uses ``orderBy().limit()``, which Spark
runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 2,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group under ``order``; ties each take their own rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of ``df`` under ``order`` with ranks 1..k.

    ``order`` must break all ties, so the ranks are deterministic.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))
