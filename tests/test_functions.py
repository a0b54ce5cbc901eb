"""Column expressions against the Java behaviour they reproduce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import hashing, text, time


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_java_split_edge_cases(spark):
    cases = {"": [""], "###": [], "#a": ["", "a"], "a##b": ["a", "", "b"], "a#b##": ["a", "b"],
             "a": ["a"], " # ": [" ", " "]}
    for line, expected in cases.items():
        assert _one(spark, line, text.java_split(F.col("v"), "#")) == expected, line


def test_java_split_tab_fields(spark):
    assert _one(spark, "t\tu1\tq\t1\t1\tx\t\t", text.field_count(F.col("v"), "\t")) == 6
    assert _one(spark, "t\tu2\tq\t1\t1\t", text.field_count(F.col("v"), "\t")) == 5
    assert _one(spark, "\t\t", text.field_count(F.col("v"), "\t")) == 0


def test_java_split_multi_char_separator(spark):
    assert _one(spark, "a::b::::", text.java_split(F.col("v"), "::")) == ["a", "b"]


def test_strict_numbers(spark):
    assert _one(spark, "+42", text.strict_int(F.col("v"))) == 42
    assert _one(spark, " 4", text.strict_int(F.col("v"))) is None
    assert _one(spark, "2147483648", text.strict_int(F.col("v"))) is None
    assert _one(spark, "57000.50", text.strict_int(F.col("v"))) is None
    assert _one(spark, "-1", text.digits_int(F.col("v"))) is None
    assert _one(spark, " 19.8 ", text.double_value(F.col("v"))) == 19.8
    assert _one(spark, "1,5", text.double_value(F.col("v"))) is None
    assert _one(spark, "N/A", text.decimal_value(F.col("v"))) is None


def test_order_time_resolution(spark):
    expect = {
        "2014-02-30 10:00:00.000": dt.datetime(2014, 2, 28, 10, 0),
        "2014-12-31 24:00:00.000": dt.datetime(2015, 1, 1, 0, 0),
        "2014-01-05 23:59:59.999": dt.datetime(2014, 1, 5, 23, 59, 59, 999000),
        "2014-12-31 24:00:00.001": None,
        "2014-13-01 00:00:00.000": None,
        "2014-01-00 00:00:00.000": None,
        "2014-01-05 00:60:00.000": None,
        "2014-01-05 1:00:00.000": None,
        "2014-01-05 10:00:00.5": None,
        "2014-01-05T10:00:00.000": None,
        "2014-01-05": None,
    }
    for value, wanted in expect.items():
        assert _one(spark, value, time.order_time(F.col("v"))) == wanted, value


def test_search_time_is_strict(spark):
    assert _one(spark, "2014-02-28 10:00:00", time.search_time(F.col("v"))) == dt.datetime(2014, 2, 28, 10)
    assert _one(spark, "2014-02-29 10:00:00", time.search_time(F.col("v"))) is None
    assert _one(spark, "2014-02-28 24:00:00", time.search_time(F.col("v"))) is None


def test_year_month_unpadded(spark):
    ts = dt.datetime(2015, 1, 3)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    row = df.select(time.year_month("t").alias("a"), time.year_month("t", padded=True).alias("b")).first()
    assert (row.a, row.b) == ("20151", "201501")


def test_epoch_millis(spark):
    df = spark.createDataFrame([(978300760,), (978302109,), (None,)], "m bigint")
    rows = df.select(time.epoch_millis_year("m").alias("y"), time.hive_timestamp_text("m").alias("t")).collect()
    assert [(r.y, r.t) for r in rows] == [("1970", "1970-01-12 07:45:00.76"),
                                        ("1970", "1970-01-12 07:45:02.109"), (None, None)]


def _text_hash(s: str) -> int:
    h = 1
    for b in s.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h


def _string_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h


def test_hashes_match_java(spark):
    # Words include non-ASCII and a character outside the BMP (two UTF-16 units).
    words = ["Dear", "Bear", "River", "Car", "", "Ångström", "寳镞", "a\U0001F600b", "99990000001"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select("w", hashing.text_hash("w").alias("t"), hashing.string_hash("w").alias("s"),
                     hashing.text_shard("w", 3).alias("t3")).collect()
    for r in rows:
        assert r.t == _text_hash(r.w)
        assert r.s == _string_hash(r.w)
        assert r.t3 == (_text_hash(r.w) & 0x7FFFFFFF) % 3
    shards = {r.w: r.t3 for r in rows}
    assert [shards[w] for w in ["Dear", "Bear", "River", "Car"]] == [0, 1, 2, 0]


def test_unicode_terms(spark):
    got = _one(spark, "  a　b\t c  ", text.unicode_terms(F.col("v")))
    assert got == ["a", "b", "c"]
