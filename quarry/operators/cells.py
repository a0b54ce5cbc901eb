"""Versioned cell tables as batch operators on a long table of cells.

A cell table stores one row per cell version: ``(row_key, family, qualifier, ts, seq, value)``.
Families are declared with a version cap; a cell is ``(row_key, family, qualifier)`` and a
version is a cell plus ``ts``.  Among puts of one version the greatest ``seq`` (the later write)
wins, and each cell keeps its newest versions by ``ts`` up to its family's cap.

Every step is an aggregate or a per-group limit, so a hot row key or cell is reduced map-side
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lookup import bounded_broadcast

CELL = ["row_key", "family", "qualifier"]
VERSION = CELL + ["ts"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "value"]


def accepted_puts(puts: DataFrame, specs: DataFrame) -> DataFrame:
    """Puts whose family is declared in ``specs`` (exact, case-sensitive), with its cap."""
    return puts.join(bounded_broadcast(specs.select("family", "max_versions")), "family", "inner") \
        .select(*CELL_COLUMNS, "max_versions")


def rejected_puts(puts: DataFrame, specs: DataFrame) -> DataFrame:
    """Puts to a family that ``specs`` does not declare."""
    return puts.join(bounded_broadcast(specs.select("family")), "family", "left_anti")


def version_winners(puts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per version: the put with the greatest ``seq`` (retries collapse into one)."""
    win = F.max(F.struct("seq", "value", *extra)).alias("__w")
    return puts.groupBy(*VERSION).agg(win).select(
        *VERSION, F.col("__w.seq").alias("seq"), F.col("__w.value").alias("value"),
        *[F.col(f"__w.{c}").alias(c) for c in extra])


def retain_versions(versions: DataFrame, cap: Column | int, max_cap: int) -> DataFrame:
    """Each cell's newest versions by ``ts`` up to ``cap``, numbered from 1 (newest).

    ``max_cap`` is the largest cap; filtering on it first lets Spark plan a partial
    ``WindowGroupLimit`` so a hot cell is trimmed before the shuffle.
    """
    w = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    cap_col = F.lit(cap) if isinstance(cap, int) else cap
    return (versions.withColumn("version", F.row_number().over(w))
            .where(F.col("version") <= max_cap)
            .where(F.col("version") <= cap_col)
            .withColumn("version", F.col("version").cast("int")))


def max_cap(specs: DataFrame) -> int:
    """The largest declared version cap (the spec table is a small configuration table)."""
    row = specs.agg(F.max("max_versions").alias("m")).first()
    return int(row["m"] or 0)


def compact(puts: DataFrame, specs: DataFrame, cap_bound: int | None = None) -> DataFrame:
    """The retained versions of the accepted puts: ``CELL_COLUMNS`` plus ``version``.

    ``cap_bound`` is the largest cap in ``specs`` when the caller already knows it.
    """
    accepted = accepted_puts(puts, specs)
    winners = version_winners(accepted, extra=["max_versions"])
    bound = max_cap(specs) if cap_bound is None else cap_bound
    kept = retain_versions(winners, F.col("max_versions"), bound)
    return kept.select(*CELL_COLUMNS, "version")


def latest_values(puts: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One wide row per row key: for each ``name -> (family, qualifier)`` the newest value by
    ``(ts, seq)``, NULL when the cell has no put."""
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.struct("ts", "seq", "value"))).alias(f"__{name}"))
    wide = puts.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[F.col(f"__{n}.value").alias(n) for n in columns])


def get_versions(cells: DataFrame, row_keys: Sequence[str], family: str, qualifier: str,
                 n: int) -> DataFrame:
    """The newest ``n`` retained versions of one column for a set of row keys."""
    picked = cells.where(F.col("row_key").isin(list(row_keys)) & (F.col("family") == family)
                         & (F.col("qualifier") == qualifier))
    return picked.where(F.col("version") <= n)


def bulk_load_cells(df: DataFrame, key: str, mapping: dict[str, tuple[str, str]],
                    ts: str, seq: Column) -> DataFrame:
    """Turn wide rows into cell puts: one per non-NULL mapped column (``col -> family, qualifier``)."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                 F.col(c).cast("string").alias("value")) for c, (fam, q) in mapping.items()]))
    cells = df.select(F.col(key).alias("row_key"), F.col(ts).alias("ts"), seq.alias("seq"), stack.alias("c"))
    return cells.select("row_key", "c.family", "c.qualifier", "ts", "seq", "c.value") \
        .where(F.col("value").isNotNull())


def key_range_id(row_key: Column, splits: Sequence[str]) -> Column:
    """Number of split keys less than or equal to ``row_key`` (byte order), 0..len(splits)."""
    arr = F.array(*[F.lit(s) for s in splits])
    return F.size(F.filter(arr, lambda s: s <= row_key)).cast("int")


def cells_put(cells: DataFrame, puts: DataFrame, specs: DataFrame) -> DataFrame:
    """Apply a batch of puts to a cell table: a rewrite adds a version, caps then apply.

    Puts to undeclared families are dropped (see :func:`rejected_puts` to report them).  The
    result is a new table; write it to a new location rather than over ``cells``.
    """
    both = cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))
    return compact(both, specs)


def mark_deleted(versions: DataFrame, markers: DataFrame, max_cap: int) -> DataFrame:
    """``versions`` (with ``max_versions``) with ``visible``: whether an ordinary read shows them.

    A marker deletes the versions of its cell at or before its ``ts``; of the others, the newest up
    to the cap are visible.  Only one row per cell is joined back, so a hot cell stays spread out.
    """
    last = markers.groupBy(*CELL).agg(F.max("ts").alias("__deleted"))
    live = versions.join(last, CELL, "left").where(F.col("__deleted").isNull() | (F.col("ts") > F.col("__deleted")))
    oldest = retain_versions(live, F.col("max_versions"), max_cap).groupBy(*CELL).agg(F.min("ts").alias("__oldest"))
    return (versions.join(oldest, CELL, "left")
            .withColumn("visible", F.coalesce(F.col("ts") >= F.col("__oldest"), F.lit(False))).drop("__oldest"))
