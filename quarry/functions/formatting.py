"""Record formatting: delimited text lines as the warehouse and the Java jobs print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIVE_NULL = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimited_line(cols: list[Column | str], sep: str = "\t", null_text: str | None = None) -> Column:
    """Unquoted ``sep``-joined text of ``cols``.

    With ``null_text`` a NULL prints as that text (the warehouse uses ``\\N``); without it a
    NULL field is printed as an empty field, never skipped.
    """
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("" if null_text is None else null_text)))
    return F.concat_ws(sep, *parts)
