"""Counting the pairs of items that stand together in baskets.

A basket of n items holds n * (n - 1) / 2 pairs, so the pairs outgrow the input by far.  They are
never shuffled: items are dealt into blocks, and what the baskets hold of two blocks meets in one
task, which counts the pairs between them to the end.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sorting import freeze

# Ship this module's functions inside the task closures, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs that a task counts, on average, and about how many of them it holds at a time.
PAIRS_PER_TASK, PAIRS_AT_ONCE = 2_000_000, 500_000


def count_pairs(rows: DataFrame, user: str, period: str, item: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Pairs ``a`` < ``b`` of items (strings) that a user has in the same period, by how many ``users``.

    A user counts once for a pair, in however many periods.  Repeated rows change nothing.
    """
    items = rows.select(F.col(user).alias("user"), F.col(period).alias("period"), F.col(item).alias("item")).dropna().distinct()
    items = freeze(items, "baskets")
    size = F.count(F.lit(1)).cast("double")
    pairs = items.groupBy("user", "period").agg((size * (size - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    blocks = max(1, math.ceil(math.sqrt(2 * pairs / pairs_per_task)))

    parts = items.groupBy("user", "period", F.pmod(F.hash("item"), F.lit(blocks)).alias("i")).agg(F.collect_list("item").alias("xs"))
    others = parts.select("user", "period", F.col("i").alias("j"), F.col("xs").alias("ys"))
    met = parts.join(others, ["user", "period"]).where("i < j or (i = j and size(xs) > 1)")
    # The block pairs i <= j are numbered from 0.
    met = met.select(F.expr("int(j * (j + 1) div 2 + i)").alias("cell"), "user", "xs", "ys", F.expr("i = j").alias("same"))
    return (met.repartitionById(blocks * (blocks + 1) // 2, "cell").groupBy("cell")
            .applyInArrow(_count_between, "a string, b string, users bigint"))


def _count_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of an item of ``xs`` and one of ``ys`` over all rows, each user once."""
    table = pa.Table.from_batches(batches).combine_chunks()
    xs, ys, users = (table[c].chunk(0) for c in ("xs", "ys", "user"))
    # Items become their places in sorted order.
    coded = pa.concat_arrays([xs.flatten(), ys.flatten()]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    names = coded.dictionary.take(order)
    x, y = np.split(np.argsort(order)[coded.indices], [len(xs.flatten())])
    user = users.dictionary_encode().indices.to_numpy().astype(np.int64)
    n, n_users = len(names), int(user.max()) + 1

    length = ys.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(xs)), xs.value_lengths())
    by_item = np.argsort(x, kind="stable")
    x, row = x[by_item], row[by_item]
    # All pairs of an item are counted together; a slice also ends before its keys outgrow 64 bits.
    held = np.cumsum(length[row])
    full = x[np.searchsorted(held, np.arange(0, held[-1], PAIRS_AT_ONCE), side="right")]
    cuts = np.searchsorted(x, np.union1d(full, np.arange(0, n, max(1, 2**62 // (n * n_users)))))
    for low, high in pairwise(np.unique([0, *cuts, len(x)])):
        rows, first = row[low:high], x[low]
        many = length[rows]
        a = np.repeat(x[low:high], many)
        b = y[np.arange(len(a)) + np.repeat(start[rows] - np.cumsum(many) + many, many)]
        keys = ((a - first) * n + b) * n_users + np.repeat(user[rows], many)
        keys = keys[a < b] if table["same"][0].as_py() else keys
        keys.sort()
        pair = keys[np.diff(keys, prepend=-1) > 0] // n_users
        begins = np.flatnonzero(np.diff(pair, prepend=-1))
        a, b = pair[begins] // n + first, pair[begins] % n
        yield pa.RecordBatch.from_arrays([names.take(pa.array(np.minimum(a, b))), names.take(pa.array(np.maximum(a, b))),
                                          pa.array(np.diff(begins, append=len(pair)))], names=["a", "b", "users"])
