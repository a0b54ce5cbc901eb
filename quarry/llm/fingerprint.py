"""Short fingerprints of texts: the smallest hashes of their word shingles.

The fingerprint of a union is the smallest hashes of both fingerprints, so those of parts merge into
that of the whole without reading a text again.  Two fingerprints estimate how much of their texts
is shared, and one estimates how many different shingles its text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.columns import slices
from quarry.llm.wordhash import mix, words_of

SHINGLE = 5
#: Hashes kept; resemblance is then off by about 0.04.
KEPT = 128


def pack(hashes: np.ndarray) -> str:
    """Sorted hashes as text."""
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    """The sorted hashes of a fingerprint; null has none."""
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def smallest(hashes: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The smallest distinct hashes, in order."""
    if len(hashes) > 8 * kept:
        # Far more hashes than needed: those under a limit that leaves enough of them, repeats aside.
        few = hashes[hashes <= np.partition(hashes, 4 * kept)[4 * kept]]
        few = np.unique(few)
        if len(few) >= kept:
            return few[:kept]
    return np.unique(hashes)[:kept]


def fingerprints(texts: list[bytes], size: int = SHINGLE, kept: int = KEPT) -> list[str]:
    """The fingerprint of each text's runs of `size` words in lower case.

    A text with fewer words has them all as its one shingle; one without words has an empty fingerprint.
    """
    words = words_of(texts, lower=True)
    hashes, at = words.windows(size)
    edges = np.searchsorted(at, words.offsets)
    found = []
    for a, b, i, j in zip(edges[:-1], edges[1:], words.offsets[:-1], words.offsets[1:], strict=True):
        whole = mix((words.hashes[i:j] * mix(np.arange(1, j - i + 1, dtype=np.uint64))).sum(keepdims=True, dtype=np.uint64))
        found.append(pack(smallest(hashes[a:b], kept) if b > a else whole[: j - i]))
    return found


def merge(some: Iterable[str | None], kept: int = KEPT) -> str:
    """The fingerprint of all texts together."""
    return pack(smallest(np.concatenate([np.zeros(0, np.uint64), *map(unpack, some)]), kept))


def distinct_shingles(fingerprint: str | None, kept: int = KEPT) -> float:
    """About how many different shingles there are; exact below `kept`."""
    hashes = unpack(fingerprint)
    return float(len(hashes)) if len(hashes) < kept else (kept - 1) / (float(hashes[kept - 1]) / 2.0**64)


def resemblance(a: str | None, b: str | None, kept: int = KEPT) -> float:
    """About what share of the shingles of either text both have; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = unpack(a), unpack(b)
    union = np.union1d(x, y)[:kept]
    both = np.intersect1d(x, y, assume_unique=True)
    return float(np.count_nonzero(both <= union[-1]) / len(union)) if len(union) else 1.0


def containment(a: str | None, b: str | None, kept: int = KEPT) -> float:
    """About what share of a's shingles b has as well; 1 if a has none."""
    own = distinct_shingles(a, kept)
    return min(1.0, resemblance(a, b, kept) * distinct_shingles(merge([a, b], kept), kept) / own) if own else 1.0


def with_fingerprints(docs: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None,
                      drop: Sequence[str] = (), size: int = SHINGLE, kept: int = KEPT) -> DataFrame:
    """docs with the fingerprint of each text column: columns maps new names to the texts' names.

    alike adds the resemblance of two of these fingerprints under each of its names.  Null counts as
    empty.  Texts that recur in a batch, in whichever column, are read once.  A column of docs with a
    new name is replaced; those in `drop` are left out.
    """
    texts, alike = list(dict.fromkeys(columns.values())), alike or {}
    new = {x.lower() for x in [*columns, *alike]}
    others = [x for x in docs.columns if x not in drop and x.lower() not in new]
    # Texts come under names of their own, so that a fingerprint may replace its text.
    rows = docs.select(*(docs[x] for x in others if x not in texts), *(docs[x].alias(f"__{i}") for i, x in enumerate(texts)))
    plain = [x for x in others if x not in texts]
    back = [x for x in others if x in texts]
    added = [StructField(x, StringType()) for x in columns] + [StructField(x, DoubleType()) for x in alike]
    schema = StructType([*docs.select(*(docs[x] for x in [*plain, *back])).schema.fields, *added])

    def run(batches):
        for batch in batches:
            for part, _ in slices(batch, "__0"):
                known: dict[bytes, str] = {}
                values = [[x or b"" for x in part.column(f"__{i}").cast(pa.binary()).to_pylist()] for i in range(len(texts))]
                fresh = list(dict.fromkeys(x for column in values for x in column))
                known.update(zip(fresh, fingerprints(fresh, size, kept), strict=True))
                own = {name: [known[x] for x in values[texts.index(source)]] for name, source in columns.items()}
                found = [pa.array(x, pa.string()) for x in own.values()]
                found += [pa.array([resemblance(x, y, kept) for x, y in zip(own[a], own[b], strict=True)], pa.float64()) for a, b in alike.values()]
                kept_columns = [part.column(x) for x in plain] + [part.column(f"__{texts.index(x)}") for x in back]
                yield pa.RecordBatch.from_arrays([*kept_columns, *found], names=schema.names)

    return rows.mapInArrow(run, schema)


def likeness(a: str, b: str, kept: int = KEPT) -> Column:
    """The resemblance of two columns of fingerprints."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([resemblance(i, j, kept) for i, j in zip(x, y, strict=True)], dtype="float64")

    return compare(F.col(a), F.col(b))


def merged_fingerprints(parts: DataFrame, key: str, column: str = "fingerprint", kept: int = KEPT) -> DataFrame:
    """(key, fingerprint): the fingerprint of all parts of each key.

    Every task merges what it has of a key before anything is shuffled, so a key that holds most rows
    sends one fingerprint from each task.  Null is a key like others.
    """
    schema = parts.select(key, F.col(column).cast("string").alias(column)).schema

    def within(batches):
        for batch in batches:
            groups: dict = {}
            keys = batch.column(0).dictionary_encode(null_encoding="encode")
            for at, x in zip(keys.indices.to_pylist(), batch.column(1).to_pylist(), strict=True):
                groups.setdefault(at, []).append(x)
            yield pa.RecordBatch.from_arrays([keys.dictionary.take(pa.array(list(groups), pa.int32())),
                                              pa.array([merge(x, kept) for x in groups.values()], pa.string())], names=schema.names)

    def across(table: pa.Table) -> pa.Table:
        return pa.Table.from_arrays([table.column(0).slice(0, 1), pa.array([merge(table.column(1).to_pylist(), kept)], pa.string())],
                                    names=schema.names)

    return parts.select(key, column).mapInArrow(within, schema).groupBy(key).applyInArrow(across, schema)
