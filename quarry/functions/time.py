"""Time column expressions: strict pattern parsing, calendar months and epoch conversions.

All results are computed from the text or the epoch number alone, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})\z"
SEARCH_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts(text: Column | str, pattern: str) -> Column:
    """The numeric parts of a time text as ``array<string>``, NULL unless it matches
    ``pattern`` (whose parts are digits separated by ``-``, ``:``, space or ``.``)."""
    text = _col(text)
    return F.when(text.rlike(pattern), F.split(text, "[-: .]"))


def _month_days(y: Column, m: Column) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))


def order_time_from_parts(p: Column) -> Column:
    """Resolve ``[y, M, d, H, m, s, ms]`` parts (see :func:`order_time`)."""
    y, mo, d, h, mi, s, ms = (p[i].cast("int") for i in range(7))
    midnight_24 = (h == 24) & (mi == 0) & (s == 0) & (ms == 0)
    valid = (
        p.isNotNull() & (y >= 1) & mo.between(1, 12) & d.between(1, 31)
        & (h.between(0, 23) | midnight_24) & mi.between(0, 59) & s.between(0, 59)
    )
    day = F.make_date(y, mo, F.least(d, _month_days(y, mo)))
    day = F.when(h == 24, F.date_add(day, 1)).otherwise(day)
    secs = (s * 1000 + ms).cast("decimal(8,3)") / F.lit(1000)
    ts = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), h % 24, mi,
                              secs.cast("decimal(8,6)"))
    return F.when(valid, ts)


def order_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` as ``timestamp_ntz``, resolved the lenient-calendar way.

    The text must have exactly that shape.  A day past the month's end (29-31) becomes the
    month's last day, ``24:00:00.000`` becomes midnight of the next day, and any other out of
    range part (month 13, day 0 or 32, minute 60, ...) gives NULL.
    """
    return order_time_from_parts(time_parts(text, ORDER_TIME_PATTERN))


def search_time_from_parts(p: Column) -> Column:
    """Resolve ``[y, M, d, H, m, s]`` parts strictly (see :func:`search_time`)."""
    y, mo, d, h, mi, s = (p[i].cast("int") for i in range(6))
    valid = (
        p.isNotNull() & (y >= 1) & mo.between(1, 12) & (d >= 1) & h.between(0, 23)
        & mi.between(0, 59) & s.between(0, 59)
    )
    valid = valid & F.when(valid, d <= _month_days(y, mo))
    ts = F.make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    return F.when(valid, ts)


def search_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz`` when it is a real date and time, else NULL."""
    return search_time_from_parts(time_parts(text, SEARCH_TIME_PATTERN))


def year_month(ts: Column | str, padded: bool = False) -> Column:
    """Year followed by the month: ``20151`` (unpadded, the default) or ``201501``."""
    ts = _col(ts)
    if padded:
        return F.date_format(ts, "yyyyMM")
    return F.concat(F.year(ts).cast("string"), F.month(ts).cast("string"))


def month_label(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def _calendar_millis(millis: Column | str) -> Column:
    """Epoch milliseconds that fall in the years 1 to 9999, else NULL."""
    millis = _col(millis)
    return F.when(millis.between(-62135596800000, 253402300799999), millis)


def epoch_millis_timestamp(millis: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC as a ``timestamp`` instant; NULL outside the years 1 to 9999."""
    return F.timestamp_millis(_calendar_millis(millis))


def epoch_millis_utc_wall(millis: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC as the UTC wall clock, a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _calendar_millis(millis), epoch)


def epoch_millis_year(millis: Column | str) -> Column:
    """Four-digit UTC year of an epoch-milliseconds value, as text; NULL for NULL."""
    millis = _calendar_millis(millis)
    return F.when(millis.isNotNull(), F.format_string("%04d", F.year(epoch_millis_utc_wall(millis))))


def hive_timestamp_text(millis: Column | str) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros when not zero.

    This is how the warehouse prints a timestamp in delimited text (``1970-01-12 07:45:00.76``).
    """
    wall = epoch_millis_utc_wall(millis)
    frac = F.regexp_replace(F.date_format(wall, "SSS"), "0+$", "")
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
