"""User-function surface: row mappers, group reducers and a SQL-callable JSON parser.

These are the extension points for user code.  They run Python on Arrow batches
(``mapInPandas``, ``applyInPandas``, ``pandas_udf``); the built-in operators never need them.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions inside the task closures, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT = re.compile(r"[+-]?[0-9]+")
_INT32 = (-(2 ** 31), 2 ** 31 - 1)
_INT64 = (-(2 ** 63), 2 ** 63 - 1)

RATING_STRUCT = T.StructType([
    T.StructField("movie", T.IntegerType()),
    T.StructField("rate", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("uid", T.StringType()),
])


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a one-to-many row function to every Arrow batch of ``df``, as a mapper does."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a reducer to each group of ``keys``, its rows sorted by ``order``.

    A group must fit in one task's memory; prefer built-in aggregates for large groups.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(list(order), kind="stable").reset_index(drop=True))
    return df.groupBy(*keys).applyInPandas(run, schema)


def _json_text(v: object) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _bounded_int(text: str | None, bounds: tuple[int, int]) -> int | None:
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if bounds[0] <= value <= bounds[1] else None


def parse_rating_record(data: str | None) -> tuple[int | None, int | None, int | None, str | None]:
    """``(movie, rate, millis, uid)`` from one JSON rating line; NULLs where unparseable."""
    if data is None:
        return None, None, None, None
    try:
        doc = json.loads(data, parse_int=str, parse_float=str)
    except ValueError:
        return None, None, None, None
    if not isinstance(doc, dict):
        return None, None, None, None
    if any(isinstance(x, (dict, list)) for x in doc.values()):
        # Within nested values, a number kept as text would get quotes.
        plain = json.loads(data)
        doc = {k: plain[k] if isinstance(x, (dict, list)) else x for k, x in doc.items()}
    movie = _bounded_int(_json_text(doc.get("movie")), _INT32)
    rate = _bounded_int(_json_text(doc.get("rate")), _INT32)
    millis = _bounded_int(_json_text(doc.get("timeStamp")), _INT64)
    return movie, rate, millis, _json_text(doc.get("uid"))


def _parse_ratings(data: pd.Series) -> pd.DataFrame:
    rows = [parse_rating_record(d) for d in data]
    out = pd.DataFrame(rows, columns=["movie", "rate", "millis", "uid"])
    millis = pd.array(out["millis"], dtype="Int64")
    return pd.DataFrame({
        "movie": pd.array(out["movie"], dtype="Int32"),
        "rate": pd.array(out["rate"], dtype="Int32"),
        "timestamp": pd.to_datetime(millis, unit="ms", utc=True),
        "uid": out["uid"].astype(object),
    })


rating_parser = F.pandas_udf(_parse_ratings, RATING_STRUCT)


def register_rating_parser(spark: SparkSession, name: str = "parse_rating") -> str:
    """Register the JSON rating parser as a SQL function ``name(data) -> struct``."""
    spark.udf.register(name, rating_parser)
    return name
