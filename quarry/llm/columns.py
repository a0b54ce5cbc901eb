"""Computing columns from whole texts, a few megabytes at a time, with rows left where they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}

Columns = Sequence[Sequence]
Compute = Callable[..., Columns]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about SLICE_BYTES of text each, and their texts as bytes (empty for null)."""
    texts = [x or b"" for x in pc.cast(batch.column(column), pa.binary()).to_pylist()]
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield batch.slice(low, i + 1 - low), texts[low : i + 1]
            low, size = i + 1, 0


def record_batch(fields: str, columns: Columns) -> pa.RecordBatch:
    """A batch with the columns of a schema string."""
    names, kinds = zip(*(x.split() for x in fields.split(",")), strict=True)
    arrays = [x if isinstance(x, pa.Array) else pa.array(x, _ARROW[kind]) for kind, x in zip(kinds, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def with_text_columns(docs: DataFrame, column: str, fields: str, prepare: Callable[[], Compute],
                      beside: str | None = None) -> DataFrame:
    """docs with the columns `fields` (a schema string), computed from the whole texts in `column`.

    prepare runs once per task and returns the function from texts to columns; with `beside`, it
    also gets that column's values.  A column of docs that has the name of a computed one is
    replaced, unless it is `column` itself: then the new values take its place.
    """
    added = StructType.fromDDL(fields)
    names = {x.lower() for x in added.names}
    kept = [x for x in docs.columns if x.lower() not in names]
    source = "__text" if column.lower() in names else column
    rows = docs.select(*kept, docs[column].alias(source)) if source != column else docs.select(*kept)
    schema = StructType([f for f in rows.schema.fields if f.name != "__text"] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part, texts in slices(batch, source):
                new = record_batch(fields, compute(texts, part.column(beside).to_pylist()) if beside else compute(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in kept), *new.columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def map_texts(docs: DataFrame, column: str, fields: str,
              run: Callable[[Iterator[tuple[pa.RecordBatch, list[bytes]]]], Iterator[Columns]]) -> DataFrame:
    """Rows of their own shape: run gets the slices of a task and yields the columns of `fields`."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(part for batch in batches for part in slices(batch, column)):
            yield record_batch(fields, columns)

    return docs.mapInArrow(whole, fields)
