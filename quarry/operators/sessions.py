"""Sessions of users: runs of events without a long gap.

Events are first cut into sessions within each calendar day, so the busiest user's events are sorted day
by day in different tasks.  What is left then, a row per such session, is small enough to be joined
across midnight in one place per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _begins(before: Column, time: Column, minutes: int) -> Column:
    return before.isNull() | (time >= before + F.expr(f"INTERVAL {int(minutes)} MINUTES"))


def sessions_by_day(events: DataFrame, user: str, time: str, order: list[str], minutes: int) -> DataFrame:
    """events with `day` and `part`, the number of the session within the user's day."""
    dated = events.withColumn("day", F.to_date(time))
    window = Window.partitionBy(user, "day").orderBy(time, *order)
    begins = _begins(F.lag(time).over(window), F.col(time), minutes).cast("bigint")
    return dated.withColumn("__new", begins).withColumn("part", F.sum("__new").over(window)).drop("__new")


def join_days(parts: DataFrame, user: str, start: str, end: str, minutes: int) -> DataFrame:
    """parts (a row for each session of a day) with `session`: 1 for the user's first, the same across midnight without a gap."""
    window = Window.partitionBy(user).orderBy("day", "part")
    begins = _begins(F.lag(end).over(window), F.col(start), minutes).cast("bigint")
    return parts.withColumn("__new", begins).withColumn("session", F.sum("__new").over(window)).drop("__new")


def steps(events: DataFrame, user: str, time: str, order: list[str], item: str, minutes: int) -> DataFrame:
    """(user, item, next_item): events of a session that follow one another with different items.

    Events without an item (null or empty) hold a session together and are then left out.
    """
    cut = sessions_by_day(events, user, time, order, minutes)
    named = F.when(F.col(item) != "", F.struct(time, *order, item))
    parts = join_days(cut.groupBy(user, "day", "part").agg(F.min(time).alias("start"), F.max(time).alias("end"), F.min(named).alias("first"), F.max(named).alias("last")),
                      user, "start", "end", minutes)
    # Within a day by neighbours, across midnight from each session's last item to the next one's first.
    inside = cut.where(F.col(item) != "").withColumn("next_item", F.lead(item).over(Window.partitionBy(user, "day", "part").orderBy(time, *order)))
    across = parts.where("first IS NOT NULL").withColumn("next_item", F.lead(f"first.{item}").over(Window.partitionBy(user, "session").orderBy("day", "part")))
    both = inside.select(user, F.col(item).alias("item"), "next_item").union(across.select(user, F.col(f"last.{item}"), "next_item"))
    return both.where("item <> next_item")
