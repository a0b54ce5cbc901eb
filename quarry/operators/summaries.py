"""Daily summaries that are stored once and merged later, for figures that are no sums.

Distinct users of a day are kept as a theta sketch, which can be united and intersected with others;
amounts of a day as a quantile sketch.  Both have a bounded size, whatever the day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**16 hashes of a set: a common part is off by about 0.4 % of what the sets' geometric mean suggests.
SET_SIZE = 16
#: Items kept per level: ranks are off by about 0.3 %.
QUANTILE_SIZE = 1024
#: Sets that meet all others of their own and of another block in one task.
BLOCK = 16


def distinct_sets(rows: DataFrame, group: str, item: str) -> DataFrame:
    """(group, sketch): the distinct items of each group as text, null left out."""
    # The sketch leaves out empty texts, which are items like any other here.
    return rows.groupBy(group).agg(F.theta_sketch_agg(F.concat(F.lit("="), F.col(item).cast("string")), SET_SIZE).alias("sketch"))


def common_items(sets: DataFrame, group: str) -> DataFrame:
    """(first, second, items): about how many items any two groups of :func:`distinct_sets` share, first < second.

    Groups are numbered in blocks, and each block goes to one task per other block, so a sketch moves
    once for every BLOCK groups and not for each pair.
    """
    names = [r[0] for r in sets.select(group).distinct().collect()]
    blocks = range((len(names) + BLOCK - 1) // BLOCK)
    numbers = sets.sparkSession.createDataFrame([(x, i // BLOCK) for i, x in enumerate(sorted(names))], f"`{group}` {sets.schema[group].dataType.simpleString()}, block int")
    placed = sets.join(F.broadcast(numbers), group).groupBy("block").agg(F.sort_array(F.collect_list(F.struct(F.col(group).alias("name"), "sketch"))).alias("sets"))
    meets = sets.sparkSession.createDataFrame([(i, j) for i in blocks for j in blocks if i <= j] or [(0, 0)], "low int, high int")
    both = (placed.select(F.col("block").alias("low"), F.col("sets").alias("a")).join(meets, "low")
            .join(placed.select(F.col("block").alias("high"), F.col("sets").alias("b")), "high"))
    pairs = both.repartition("low", "high").select(F.explode("a").alias("a"), "b").select("a", F.explode(F.filter("b", lambda x: x["name"] > F.col("a.name"))).alias("b"))
    return pairs.select(F.col("a.name").alias("first"), F.col("b.name").alias("second"),
                        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).cast("double").alias("items"))


def daily_quantiles(rows: DataFrame, day: str, value: str) -> DataFrame:
    """(day, n, sketch): how many values each day has, and a sketch of their distribution."""
    return rows.groupBy(day).agg(F.count(value).alias("n"), F.kll_sketch_agg_double(value, F.lit(QUANTILE_SIZE)).alias("sketch"))


def rolling_quantiles(summaries: DataFrame, day: str, days: int, quantiles: dict[str, float]) -> DataFrame:
    """For each day of :func:`daily_quantiles`, n and the named quantiles of the `days` days that end with it."""
    known = summaries.select(F.col(day).alias("__known"))
    spread = summaries.select(F.explode(F.sequence(F.col(day), F.date_add(day, days - 1))).alias(day), "n", "sketch")
    merged = (spread.join(known, F.col(day) == F.col("__known"), "left_semi").groupBy(day)
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SIZE)).alias("sketch")))
    return merged.select(day, "n", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()))
