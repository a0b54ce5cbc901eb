"""Looking up words or windows of a whole corpus without a row for each of them.

Documents are dealt into chunks of a few megabytes.  A chunk packs its distinct keys (64-bit hashes)
into one row per bucket, a range of hashes; the rows of a bucket meet in one task, which answers each
chunk with one row.  A key that is frequent comes once from each chunk, so no bucket is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_location

CHUNK_BYTES = 4 << 20


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of frame, written to the shared folder and read from there: what follows never repeats the work."""
    place = new_location(frame.sparkSession, name)
    frame.write.parquet(place)
    return frame.sparkSession.read.schema(frame.schema).parquet(place)


def in_chunks(docs: DataFrame, column: str) -> tuple[DataFrame, int]:
    """docs with __chunk, and how many chunks there are: one for each few megabytes of text."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    return docs.withColumn("__chunk", F.pmod(F.xxhash64(*docs.columns), F.lit(chunks)).cast("int")), chunks


def texts_of(table: pa.Table, column: str) -> list[bytes]:
    """A column's texts as bytes, empty for null."""
    return [x or b"" for x in pc.cast(table.column(column), pa.binary()).to_pylist()]


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted keys fall into, and which keys those are."""
    edges = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
    edges = np.concatenate([[0], edges, [len(keys)]]).astype(np.int64)
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), slice(edges[i], edges[i + 1])
