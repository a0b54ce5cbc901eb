"""Removing passages that occur more than once, in the same document or in others.

A repeat of 35 words holds at least one whole block of 18 words of a fixed grid, wherever the grid
begins.  So the non-overlapping blocks of every document are indexed, and every rolling window of 18
words probes the index.  Around the hits, the 35-word windows themselves are compared; runs of
windows that occur elsewhere are the maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.columns import record_batch, with_text_columns
from quarry.llm.exchange import by_bucket, in_chunks, texts_of
from quarry.llm.wordhash import Words, covered, words_of
from quarry.session import table_path

WINDOW = 35


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, which of them each hash is, and which occur more than once."""
    keys, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return keys, inverse, counts > 1


def probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rolling windows: their starts, distinct hashes, which one each is, which recur, and which are grid blocks."""
    hashes, at = words.windows(block)
    keys, inverse, twice = distinct(hashes)
    grid = np.zeros(len(keys), bool)
    grid[inverse[(at - words.offsets[words.owner()[at]]) % block == 0]] = True
    return at, keys, inverse, twice, grid


def remove_words(words: Words, gone: np.ndarray) -> list[bytes]:
    """Each text without the words that are gone and the white space after them."""
    lost = np.zeros(len(words.data) + 1, np.int8)
    after = np.minimum(np.append(words.start[1:], len(words.data)), words.begins[1:][words.owner()] - 1)
    lost[words.start[gone]] += 1
    np.add.at(lost, after[gone], -1)
    kept = np.cumsum(lost[:-1]) == 0
    begins, count = words.begins, np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
    return [(words.data[a : b - 1][kept[a : b - 1]] if n else words.data[a : b - 1]).tobytes()
            for a, b, n in zip(begins[:-1], begins[1:], count, strict=True)]


def remove_repeats(docs: DataFrame, column: str = "text", window: int = WINDOW) -> DataFrame:
    """docs with all words cut that lie in a window of `window` words which also starts anywhere else.

    Every occurrence goes, the first included; what is left keeps its white space.  The new columns
    n_words and n_removed replace any of those names.  Rows keep all else; a null text stays null
    and has no words.  Windows are compared by 64-bit hashes.
    """
    block = (window + 1) // 2
    rows, buckets = in_chunks(docs.drop("n_words", "n_removed"), column)

    def ask(table: pa.Table) -> pa.Table:
        chunk = table.column("__chunk")[0].as_py()
        _, keys, _, twice, grid = probes(words_of(texts_of(table, column)), block)
        parts = list(by_bucket(keys, buckets))
        return pa.Table.from_batches([record_batch(
            "bucket int,chunk int,n int,keys binary,twice binary,grid binary",
            [[b for b, _ in parts], [chunk] * len(parts), [s.stop - s.start for _, s in parts],
             [keys[s].astype(np.uint32).tobytes() for _, s in parts],
             *([np.packbits(x[s]).tobytes() for _, s in parts] for x in (twice, grid))])])

    def answer(table: pa.Table) -> pa.Table:
        n = table.column("n").to_numpy()
        keys = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()])
        twice, grid = (np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=k)
                                       for x, k in zip(table.column(c).to_pylist(), n, strict=True)]) for c in ("twice", "grid"))
        _, inverse = np.unique(keys, return_inverse=True)
        hit = ((np.bincount(inverse, 1 + twice) > 1) & (np.bincount(inverse, grid) > 0))[inverse]
        ends = np.cumsum(n)
        return pa.Table.from_batches([record_batch(
            "bucket int,chunk int,n int,hits binary",
            [table.column("bucket").combine_chunks(), table.column("chunk").combine_chunks(), n,
             [np.packbits(hit[e - k : e]).tobytes() for e, k in zip(ends, n, strict=True)]])])

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        parts = []
        if table.num_rows and hits.num_rows:
            words = words_of(texts_of(table, column))
            at, _, inverse, *_ = probes(words, block)
            hits = hits.sort_by("bucket")
            hit = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=k)
                                  for x, k in zip(hits.column("hits").to_pylist(), hits.column("n").to_pylist(), strict=True)])
            before = np.zeros(len(words.hashes) + 1, np.int64)
            before[at + 1] = hit[inverse]
            np.cumsum(before, out=before)
            hashes, at = words.windows(window)
            keys, _, twice = distinct(hashes[before[at + window - block + 1] > before[at]])
            parts = [(b, keys[s], twice[s]) for b, s in by_bucket(keys, buckets)]
        chunk = table.column("__chunk")[0].as_py() if table.num_rows else 0
        return pa.Table.from_batches([record_batch(
            "bucket int,chunk int,n int,keys binary,twice binary",
            [[b for b, *_ in parts], [chunk] * len(parts), [len(k) for _, k, _ in parts],
             [k.tobytes() for _, k, _ in parts], [np.packbits(t).tobytes() for *_, t in parts]])])

    def compare(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
        again = [k[np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)).astype(bool)]
                 for k, x in zip(own, table.column("twice").to_pylist(), strict=True)]
        keys, counts = np.unique(np.concatenate(own + again), return_counts=True)
        repeated = keys[counts > 1]
        return pa.Table.from_batches([record_batch(
            "chunk int,repeated binary",
            [table.column("chunk").combine_chunks(), [np.intersect1d(k, repeated, assume_unique=True).tobytes() for k in own]])])

    schema = StructType([*(f for f in rows.schema.fields if f.name != "__chunk"),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        words = words_of(texts_of(table, column))
        gone = np.zeros(len(words.hashes), bool)
        if found.num_rows:
            repeated = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in found.column("repeated").to_pylist()]))
            hashes, at = words.windows(window)
            if len(repeated) and len(at):
                place = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                gone = covered(at[repeated[place] == hashes], window, len(gone))
        missing = table.column(column).is_null().to_pylist()
        texts = pa.array([None if m else x for m, x in zip(missing, remove_words(words, gone), strict=True)], pa.binary())
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
        values = {column: texts.cast(pa.string()), "n_words": pa.array(words.lengths()), "n_removed": pa.array(removed)}
        return pa.table([values.get(f.name, table.column(f.name) if f.name in table.column_names else None) for f in schema],
                        names=schema.names)

    chunks = rows.groupBy("__chunk")
    hits = (chunks.applyInArrow(ask, "bucket int, chunk int, n int, keys binary, twice binary, grid binary")
            .groupBy("bucket").applyInArrow(answer, "bucket int, chunk int, n int, hits binary"))
    windows = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(extend, "bucket int, chunk int, n int, keys binary, twice binary")
    found = windows.groupBy("bucket").applyInArrow(compare, "chunk int, repeated binary")
    return chunks.cogroup(found.groupBy("chunk")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many repeated passages took, and a digest of those left."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    digest = lambda texts: [[hashlib.sha256(b" ".join(x.split())).hexdigest() for x in texts]]
    return (with_text_columns(remove_repeats(docs), "text", "kept_sha256 string", lambda: digest)
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))
