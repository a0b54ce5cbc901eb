"""Tables stored for lookups by key.

Rows are sorted by key over all files, and every row group carries a Bloom filter of its keys.  A
lookup of few keys therefore reads the pages that may hold one of them, and nothing for keys that the
table lacks.  A table for lookups by either of two keys is laid out along a curve that keeps rows
together which are near in both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that are looked up through the filters; for more of them the whole table is joined.
FEW_KEYS = 2_000
#: Chance that a row group's filter takes a missing key for one of its own.  A lookup asks every group
#: for all its keys, so it has to be far below one in FEW_KEYS.
FALSE_HITS = 1e-5
#: Rows of a page, the least that is read for a key.
PAGE_ROWS = 2_000
#: Spark hands lists of values to the file reader one by one up to this length, longer ones as a range.
_LISTED = 10


def write_by_key(rows: DataFrame, path: str, key: str, order: Sequence[str] = (), partitions: int | None = None) -> None:
    """Store rows at a new path for lookups by `key`, a text or whole-number column.

    `order` sorts the rows of one key.  It also lets a key with very many rows spread over several files.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    _write_filtered(laid, path, {key: 2 * _distinct(rows, key) // n})


def _distinct(rows: DataFrame, key: str) -> int:
    return rows.agg(F.approx_count_distinct(key)).first()[0]


def _write_filtered(laid: DataFrame, path: str, keys: dict[str, int]) -> None:
    """Write rows as they lie, with Bloom filters for keys that have so many different values in a file."""
    writer = laid.write.option("parquet.bloom.filter.max.bytes", str(16 << 20)).option("parquet.page.row.count.limit", str(PAGE_ROWS))
    for key, distinct in keys.items():
        writer = (writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option(f"parquet.bloom.filter.fpp#{key}", str(FALSE_HITS))
                  .option(f"parquet.bloom.filter.expected.ndv#{key}", str(distinct + 1000)))
    writer.parquet(path)


def key_splits(rows: DataFrame, key: str, ranges: int) -> list[str]:
    """First keys of about `ranges` ranges with equally many rows, without the lowest range."""
    starts = rows.select(key).repartitionByRange(ranges, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("key")).collect()
    return sorted(r.key for r in starts if r.key is not None)[1:]


def range_of(key: str, splits: Sequence[str]):
    """The number of splits that are not above the key, found by halving; 0 for null."""
    known = np.array(list(splits), object)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(known, keys.fillna("").to_numpy(object), "right").astype("int32"))

    return place(F.col(key))


def interleaved(a: Column, b: Column, bits: int) -> Column:
    """The bits of two numbers by turns: close values mean that both numbers are close."""
    parts = [F.shiftleft(F.shiftright(x, i).bitwiseAND(F.lit(1)), 2 * i + odd) for i in range(bits) for x, odd in ((a, 1), (b, 0))]
    return reduce(Column.bitwiseOR, parts)


def write_by_two_keys(rows: DataFrame, path: str, a: str, b: str, partitions: int | None = None) -> None:
    """Store rows once for lookups by either of two text keys.

    Each key's values form ranges with equally many rows.  The ranges of both are numbered along one
    curve, so a file holds few ranges of either key, and a lookup by one of them skips most files.
    """
    n = partitions or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(12, math.ceil(math.log2(n) / 2) + 2)
    near = interleaved(*(range_of(x, key_splits(rows, x, 1 << bits)) for x in (a, b)), bits)
    laid = rows.withColumn("__near", near).repartitionByRange(n, "__near", a, b).sortWithinPartitions("__near", a, b).drop("__near")
    _write_filtered(laid, path, {x: _distinct(rows, x) >> (bits - 2) for x in (a, b)})


def any_of(column: str, values: Sequence) -> Column:
    """Whether the column has one of many values, in a form that the file reader can check against its filters.

    The whole list comes first: it is looked up at once for every row that is read.
    """
    terms = [F.col(column).isin(list(values[i : i + _LISTED])) for i in range(0, len(values), _LISTED)]
    while len(terms) > 1:
        terms = [reduce(Column.__or__, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return F.col(column).isin(list(values)) & terms[0] if terms else F.lit(False)


def rows_of_keys(spark: SparkSession, path: str, key: str, keys: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """The rows of a table written by :func:`write_by_key` whose key is in the first column of `keys`; null is none."""
    table, wanted = spark.read.parquet(path), keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    some = [r[0] for r in wanted.limit(few + 1).collect()]
    return table.where(any_of(key, sorted(some))) if len(some) <= few else table.join(wanted, key, "left_semi")
