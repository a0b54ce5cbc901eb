"""User-function surface and the generic delimited scan."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from line_tables import lines_df
from quarry.operators.parsing import scan_delimited
from quarry.operators.udfs import flat_map_rows, parse_rating_record, reduce_groups


def test_flat_map_rows(spark):
    df = lines_df(spark, ["a b", "", "c"])

    def words(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.assign(word=pdf["line"].str.split(" ")).explode("word")
        return out[out["word"] != ""][["byte_offset", "word"]]

    got = sorted(tuple(r) for r in flat_map_rows(df, words, "byte_offset bigint, word string").collect())
    assert got == [(0, "a"), (0, "b"), (5, "c")]


def test_reduce_groups_sees_sorted_group(spark):
    df = spark.createDataFrame([("u", 3.0), ("u", 9.0), ("u", 5.0), ("v", 1.0)], "k string, t double")

    def top_two(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[::-1].head(2)

    got = sorted(tuple(r) for r in reduce_groups(df, ["k"], ["t"], top_two, "k string, t double").collect())
    assert got == [("u", 5.0), ("u", 9.0), ("v", 1.0)]


def test_parse_rating_record():
    assert parse_rating_record('{"movie":"1","rate":"five","timeStamp":"12","uid":" 7"} ') == (1, None, 12, " 7")
    assert parse_rating_record('{"movie":"1"') == (None, None, None, None)
    assert parse_rating_record("") == (None, None, None, None)
    assert parse_rating_record('{"movie":12,"timestamp":"5"}') == (12, None, None, None)


def test_scan_delimited(spark):
    df = lines_df(spark, ["ann\t30\t100\textra", "bob\t41\t200"])
    got = [tuple(r[c] for c in ("name", "age", "salary"))
           for r in scan_delimited(df, [("name", "string"), ("age", "int"), ("salary", "int")]).collect()]
    assert sorted(got) == [("ann", 30, 100), ("bob", 41, 200)]
    bad = lines_df(spark, ["ann\t30\t100", "bob\t 41\t200", "cy\t1"])
    dropped = scan_delimited(bad, [("name", "string"), ("age", "int"), ("salary", "int")], on_error="drop")
    assert dropped.count() == 1
    with pytest.raises(PySparkException):
        scan_delimited(bad, [("name", "string"), ("age", "int"), ("salary", "int")]).collect()


def test_scan_text_lines_strips_crlf(spark, tmp_path):
    from quarry.sources.text import scan_text_files, scan_text_lines
    folder = tmp_path / "txt"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"one\r\ntwo\r\n\r\nthree")
    (folder / "b.txt").write_bytes("x\ty\nz\r\n".encode("utf-8"))
    assert sorted(r.line for r in scan_text_lines(spark, str(folder)).collect()) == \
        ["", "one", "three", "two", "x\ty", "z"]
    files = {r.src_file.rsplit("/", 1)[-1] for r in scan_text_files(spark, str(folder)).collect()}
    assert files == {"a.txt", "b.txt"}


def test_cell_put_and_bulk_load(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from quarry.operators.cells import bulk_load_cells, cells_put
    t = dt.datetime(2014, 9, 1)
    specs = spark.createDataFrame([("col1", 2)], "family string, max_versions int")
    schema = "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string"
    cells = spark.createDataFrame([("r", "col1", "oid", t, 1, "a")], schema)
    puts = spark.createDataFrame([("r", "col1", "oid", t + dt.timedelta(1), 2, "b"),
                                  ("r", "col1", "oid", t + dt.timedelta(2), 3, "c"),
                                  ("r", "colX", "oid", t, 4, "x")], schema)
    got = sorted((r.value, r.version) for r in cells_put(cells, puts, specs).collect())
    assert got == [("b", 2), ("c", 1)]
    wide = spark.createDataFrame([("k1", t, "o1", None), ("k2", t, "o2", "p2")],
                                 "key string, ts timestamp_ntz, oid string, proid string")
    loaded = bulk_load_cells(wide, "key", {"oid": ("col1", "oid"), "proid": ("col2", "proid")}, "ts",
                             F.lit(1).cast("bigint"))
    assert sorted((r.row_key, r.qualifier, r.value) for r in loaded.collect()) == [
        ("k1", "oid", "o1"), ("k2", "oid", "o2"), ("k2", "proid", "p2")]


def test_delimited_table_round_trip(spark, tmp_path):
    from quarry.sinks.tables import create_delimited_table, insert_overwrite
    create_delimited_table(spark, "typed_round_trip", "movie int, uid string", str(tmp_path / "t"))
    rows = [(1, " 7"), (2, 'a,"b"'), (3, ""), (None, None), (5, "\\")]
    insert_overwrite("typed_round_trip", spark.createDataFrame(rows, "movie int, uid string"))
    got = sorted((tuple(r) for r in spark.table("typed_round_trip").collect()), key=repr)
    assert got == sorted(rows, key=repr)


def test_scan_text_offsets_matches_file_bytes(spark, tmp_path):
    from quarry.sources.text import scan_text_offsets
    folder = tmp_path / "raw"
    folder.mkdir()
    files = {"a.txt": "one\r\ntwo\r\n\r\nthree".encode("utf-8"),
             "b.txt": "é#x\nlong line with words\n\nlast\n".encode("utf-8")}
    for name, data in files.items():
        (folder / name).write_bytes(data)
    expected = set()
    for name, data in files.items():
        offset = 0
        for piece in data.split(b"\n"):
            if offset >= len(data):
                break
            expected.add((name, offset, piece.decode("utf-8").removesuffix("\r")))
            offset += len(piece) + 1
    got = {(r.src_file.rsplit("/", 1)[-1], r.byte_offset, r.line)
           for r in scan_text_offsets(spark, str(folder)).collect()}
    assert got == expected


def test_scan_text_offsets_across_splits(spark, tmp_path):
    from quarry.sources.text import scan_text_offsets
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f"line {i} " + "x" * (i % 17) for i in range(400)]
    data = "\r\n".join(lines).encode("utf-8")
    (folder / "big.txt").write_bytes(data)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512")
    try:
        df = scan_text_offsets(spark, str(folder))
        got = sorted((r.byte_offset, r.line) for r in df.collect())
    finally:
        spark.conf.set(key, before)
    expected, offset = [], 0
    for line in lines:
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 2
    assert got == expected


def test_scan_text_offsets_round_trip_on_search_log(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from quarry.sources.tables import read_lines
    from quarry.sources.text import scan_text_offsets
    table = read_lines(spark, sf001, "search_log")
    out = str(tmp_path / "files")
    # Rebuild each source file: its lines in offset order, one task per file.
    (table.withColumn("f", F.regexp_replace("src_file", "[/.]", "_"))
     .repartition("f").sortWithinPartitions("f", "byte_offset")
     .select("f", F.col("line").alias("value")).write.partitionBy("f").text(out))
    back = scan_text_offsets(spark, out).select(
        F.regexp_extract("src_file", r"f=([^/]*)/", 1).alias("f"), "byte_offset", "line")
    expected = table.select(F.regexp_replace("src_file", "[/.]", "_").alias("f"), "byte_offset", "line")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_scan_text_offsets_count_a_byte_order_mark(spark, tmp_path):
    from quarry.sources.text import scan_text_offsets
    for name, data in {"marked": b"\xef\xbb\xbfab\ncd\n\ne", "marked_lf": b"\xef\xbb\xbfab\ncd\n", "plain": b"ab\ncd\n\ne"}.items():
        (tmp_path / name).write_bytes(data)
    got = {}
    for r in scan_text_offsets(spark, str(tmp_path)).collect():
        got.setdefault(r.src_file.rsplit("/", 1)[-1], []).append((r.byte_offset, r.line))
    assert {k: sorted(v) for k, v in got.items()} == {
        "marked": [(0, "ab"), (6, "cd"), (9, ""), (10, "e")], "marked_lf": [(0, "ab"), (6, "cd")],
        "plain": [(0, "ab"), (3, "cd"), (6, ""), (7, "e")]}


def test_both_json_parsers_refuse_what_stands_beside_the_object(spark):
    from quarry.operators.parsing import typed_ratings
    from quarry.operators.udfs import rating_parser
    good = '{"movie":"1","rate":"2","timeStamp":"3","uid":"4"}'
    texts = [good, f" {good} ", f"{good} x", f"{good},{good}", f"{good}] x", f"{good}}}", f"[{good}]", "5", "null", "", None,
             good.replace('"', "'")]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    built_in = {r.i: (r.movie, r.rate, r.uid) for r in typed_ratings(rows).collect()}
    own = {r.i: (r.p.movie, r.p.rate, r.p.uid) for r in rows.select("i", rating_parser("data").alias("p")).collect()}
    assert built_in == own == {i: (1, 2, "4") if i < 2 else (None, None, None) for i in range(len(texts))}
