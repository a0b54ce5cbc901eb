"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for each node of edges (a, b); component is the smallest node that it reaches.

    Large and small star steps alternate until every node points at its component's smallest.  Each
    round is written to the shared folder, so a lost executor costs one round at most.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = stored(edges.where("a <> b").select(high.alias("u"), low.alias("v")).distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.union(least.select("u", "m")).distinct(), "edges")
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
