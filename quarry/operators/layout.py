"""Output layout: which shard or key range each row belongs to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import with_total, word_count
from quarry.operators.cells import key_range_id
from quarry.operators.lookup import bounded_broadcast


def routed_word_count(lines: DataFrame, routes: DataFrame, sep: str = " ",
                      unrouted: str = "fail", col: str = "line") -> DataFrame:
    """``(word, count, shard)`` with the shard taken from the ``routes`` dictionary.

    The counts are aggregated first, so the lookup joins one row per distinct word against the
    size-checked dictionary.  ``unrouted='fail'`` raises on a word without a route;
    ``unrouted='spill'`` sends it to one extra shard, the largest route shard plus one.
    """
    counts = word_count(lines, sep, col)
    small = bounded_broadcast(routes.select("word", "shard"))
    joined = counts.join(small, "word", "left")
    if unrouted == "fail":
        shard = F.coalesce(F.col("shard"), F.raise_error(
            F.concat(F.lit("word without a route: "), F.col("word"))).cast("int"))
        return joined.select("word", "count", shard.cast("int").alias("shard"))
    spill = routes.agg((F.max("shard") + 1).alias("__spill"))
    joined = with_total(joined, spill)
    return joined.select("word", "count", F.coalesce("shard", "__spill").cast("int").alias("shard"))


def key_range_layout(df: DataFrame, key: str, splits: Sequence[str],
                     range_col: str = "range_id") -> DataFrame:
    """Tag each row with its pre-split key range: the number of split keys <= its key."""
    return df.withColumn(range_col, key_range_id(F.col(key), splits))


def range_load(df: DataFrame, key: str, splits: Sequence[str], range_col: str = "range_id") -> DataFrame:
    """Rows, distinct keys and share of rows per key range, empty ranges included."""
    spark = df.sparkSession
    tagged = key_range_layout(df, key, splits, range_col)
    per_range = tagged.groupBy(range_col).agg(
        F.count(F.lit(1)).alias("puts"), F.count_distinct(key).alias("row_keys"))
    spine = spark.range(len(splits) + 1).select(F.col("id").cast("int").alias(range_col))
    filled = spine.join(per_range, range_col, "left").select(
        range_col, F.coalesce("puts", F.lit(0)).cast("bigint").alias("puts"),
        F.coalesce("row_keys", F.lit(0)).cast("bigint").alias("row_keys"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return with_total(filled, total).withColumn("share", F.col("puts") / F.col("__total")).drop("__total")
