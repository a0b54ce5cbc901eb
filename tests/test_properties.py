"""Property tests: column expressions against small Python statements of the same rules,
over many generated inputs checked in one Spark job each."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import hashing, text, time


def java_split_reference(s: str, sep: str) -> list[str]:
    """Java's String.split: no match gives the whole string, trailing empty fields go."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def text_hash_reference(s: str) -> int:
    h = 1
    for b in s.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h


def string_hash_reference(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h


LINES = st.lists(st.text(alphabet=st.sampled_from(["a", "#", "\t", " ", "é", "寳", "\U0001F600"]),
                         max_size=12), min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(LINES)
def test_java_split_and_hashes(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    rows = df.select("s", text.java_split("s", "#").alias("h"), text.java_split("s", "\t").alias("t"),
                     hashing.text_hash("s").alias("th"), hashing.string_hash("s").alias("sh")).collect()
    for r in rows:
        assert r.h == java_split_reference(r.s, "#")
        assert r.t == java_split_reference(r.s, "\t")
        assert r.th == text_hash_reference(r.s)
        assert r.sh == string_hash_reference(r.s)


def order_time_reference(s: str):
    """Lenient resolution: day past month end clamps, 24:00:00.000 rolls over."""
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})", s)
    if not m:
        return None
    y, mo, d, h, mi, sec, ms = (int(g) for g in m.groups())
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= 31 or mi > 59 or sec > 59:
        return None
    if not (h <= 23 or (h == 24 and mi == 0 and sec == 0 and ms == 0)):
        return None
    nxt = dt.date(y + (mo == 12), mo % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    day = dt.datetime(y, mo, min(d, last))
    if h == 24:
        return day + dt.timedelta(days=1)
    return day + dt.timedelta(hours=h, minutes=mi, seconds=sec, milliseconds=ms)


TIMES = st.lists(st.builds(
    lambda y, mo, d, h, mi, s, ms: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}.{ms:03d}",
    st.integers(2013, 2016), st.integers(0, 13), st.integers(0, 32), st.sampled_from([0, 5, 23, 24, 25]),
    st.sampled_from([0, 30, 59, 60]), st.sampled_from([0, 59, 60]), st.sampled_from([0, 1, 999])),
    min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(TIMES)
def test_order_time_resolution(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", time.order_time("v").alias("t")).collect():
        assert r.t == order_time_reference(r.v), r.v
