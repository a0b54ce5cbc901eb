"""Text column expressions: Java-compatible field splitting and strict number parsing.

Java's ``String.split(sep)`` drops trailing empty fields, returns the whole line when the
separator never occurs (so an empty line is one empty field) and returns no field at all for a
line made only of separators.  Spark's ``split`` keeps trailing empty fields, so the helpers here
rebuild the Java behaviour from built-in expressions; everything stays inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def _split_pattern(sep: str) -> str:
    """``sep`` as a split pattern: a plain single character stays as is (Spark splits on it
    without a regex), anything else is quoted."""
    return sep if len(sep) == 1 and sep not in _REGEX_SPECIAL else _quote(sep)


def java_split(line: Column | str, sep: str) -> Column:
    """Fields of ``line`` split on the literal ``sep`` exactly as Java's ``String.split``.

    * empty line -> ``['']``
    * only separators -> ``[]``
    * otherwise trailing separators are removed and the rest is split, keeping leading
      and inner empty fields.
    """
    line = _col(line)
    if len(sep) == 1:
        stripped = F.rtrim(line, F.lit(sep))
    else:
        stripped = F.regexp_replace(line, f"(?:{_quote(sep)})+\\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _split_pattern(sep), -1))
    )


def field_count(line: Column | str, sep: str) -> Column:
    """Number of Java-split fields of ``line``."""
    return F.size(java_split(line, sep))


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or NULL when the line is shorter."""
    return F.get(fields, position - 1)


_INT_PATTERN = "^[+-]?[0-9]+\\z"
_UNSIGNED_PATTERN = "^[0-9]+\\z"
_DECIMAL_PATTERN = "^[\\x00-\\x20]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\x00-\\x20]*\\z"


def strict_int(text: Column | str) -> Column:
    """32-bit integer from an optional sign and ASCII digits only; NULL otherwise or on overflow."""
    text = _col(text)
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """64-bit integer from an optional sign and ASCII digits only; NULL otherwise or on overflow."""
    text = _col(text)
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("bigint"))


def digits_int(text: Column | str) -> Column:
    """32-bit integer from ASCII digits only (no sign); NULL otherwise or on overflow."""
    text = _col(text)
    return F.when(text.rlike(_UNSIGNED_PATTERN), text.try_cast("int"))


def _trim_ascii(text: Column) -> Column:
    """``text`` without leading and trailing characters up to U+0020, like Java's ``trim``."""
    return F.regexp_replace(text, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def is_decimal_text(text: Column | str) -> Column:
    """True when ``text`` is a plain decimal number, surrounding ASCII white space allowed."""
    return _col(text).rlike(_DECIMAL_PATTERN)


def decimal_value(text: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Exact decimal value of a decimal-number text (see :func:`is_decimal_text`), else NULL."""
    text = _col(text)
    return F.when(is_decimal_text(text), _trim_ascii(text).try_cast(f"decimal({precision},{scale})"))


def double_value(text: Column | str) -> Column:
    """Double value of a decimal-number text, as Java's ``Double.parseDouble`` reads it."""
    text = _col(text)
    return F.when(is_decimal_text(text), _trim_ascii(text).try_cast("double"))


def unicode_terms(text: Column | str) -> Column:
    """Pieces of ``text`` between runs of Unicode white space (incl. U+3000), empty pieces dropped."""
    text = _col(text)
    return F.filter(F.split(text, "[\\p{IsWhite_Space}]+", -1), lambda t: t != F.lit(""))


def code_points(text: Column | str) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.char_length(_col(text))

