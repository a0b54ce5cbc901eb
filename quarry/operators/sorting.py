"""Sorting on composite keys and numbering rows in sort order without a single-task window.

An unpartitioned ``row_number()`` window pulls every row into one task.  :func:`number_rows`
instead range-partitions the rows (a hot group is spread over many partitions), numbers them
inside each partition with ``monotonically_increasing_id`` after a local sort, and adds the
count of the group's rows in earlier partitions, computed from a small per-partition summary.

The range partitioner samples its bounds afresh each time its input is computed, so the laid
out rows (with their partition id and in-partition index) are written once to the shared
folder and both the summary and the final join read that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lookup import bounded_broadcast
from quarry.session import new_location


def freeze(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    This pins values that depend on how the rows were laid out (partition ids, positions)
    and cuts the lineage, so later branches and retried tasks all see the same rows.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def secondary_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order on a mixed-direction composite key (e.g. salary desc, age asc)."""
    return df.orderBy(*order)


def secondary_sort_distinct(df: DataFrame, keys: Sequence[str], pick: str,
                            order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``, keeping the smallest ``pick`` value, in ``order``."""
    return df.groupBy(*keys).agg(F.min(pick).alias(pick)).orderBy(*order)


def grouped_sort(df: DataFrame, shard: Column, n: int, order: Sequence[Column]) -> DataFrame:
    """Rows laid out in ``n`` partitions by ``shard`` and sorted inside each partition.

    This is the layout itself (each shard's rows in one partition), so a large shard means a
    large partition; use :func:`number_rows` with ``groups=['shard']`` to number rows per shard
    without that constraint.
    """
    return df.withColumn("shard", shard).repartition(n, "shard").sortWithinPartitions(*order)


def number_rows(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Add 1-based consecutive positions in ``order`` within each group of ``groups``.

    Rows tied on every sort key take consecutive positions in an arbitrary order.  The work is
    one range shuffle of the data plus a summary of (partition, group) counts, so neither a
    hot group nor the absence of groups puts all rows into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "__tie"
    pid, mono = "__pid", "__mono"
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    full_order = group_order + list(order) + [F.col(tie)]
    # The tie-break spreads rows equal on every key over several range partitions.
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    laid = freeze(keyed.repartitionByRange(n, *full_order)
                  .sortWithinPartitions(*full_order)
                  .withColumn(pid, F.spark_partition_id())
                  .withColumn(mono, F.monotonically_increasing_id()), "numbering")
    summary = laid.groupBy(pid, *groups).agg(F.count(F.lit(1)).alias("__n"),
                                             F.min(mono).alias("__first"))
    before = Window.partitionBy(*groups).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    small = offsets.select(F.col(pid).alias("__opid"),
                           *[F.col(g).alias(f"__o{i}") for i, g in enumerate(groups)],
                           "__first", "__before")
    cond = [F.col(pid) == F.col("__opid")]
    cond += [F.col(g).eqNullSafe(F.col(f"__o{i}")) for i, g in enumerate(groups)]
    # About one row per group plus one per partition: stored once (the size check and the join
    # then read the same small table), and broadcast while that is provably small so the
    # laid-out rows are not shuffled again; beyond the bound Spark joins by shuffle.
    small = bounded_broadcast(freeze(small, "numbering-offsets"), max_rows=2_000_000)
    joined = laid.join(small, on=cond, how="inner").drop(
        "__opid", *[f"__o{i}" for i in range(len(groups))])
    pos = (F.col("__before") + (F.col(mono) - F.col("__first")) + 1).cast("bigint")
    return joined.withColumn(position_col, pos).drop(tie, pid, mono, "__first", "__before")


def prefix_sums(df: DataFrame, order: str, value: str, out_col: str = "cum_before",
                partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows sorting before each row by ``order``.

    ``order`` must be unique.  Rows are range-partitioned, summed locally, and each partition
    is shifted by the totals of the partitions before it (a table of one row per partition).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__pid"
    laid = freeze(df.repartitionByRange(n, F.col(order)).withColumn(pid, F.spark_partition_id()),
                  "prefix-sums")
    running = Window.partitionBy(pid).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = laid.withColumn("__local", F.coalesce(F.sum(value).over(running), F.lit(0)))
    totals = laid.groupBy(pid).agg(F.sum(value).alias("__t"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0)))
    # One row per partition.
    joined = local.join(F.broadcast(offsets.select(pid, "__off")), pid)
    return joined.withColumn(out_col, (F.col("__off") + F.col("__local")).cast("bigint")) \
        .drop(pid, "__local", "__off")
