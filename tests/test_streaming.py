"""Streaming jobs: results after all files equal the batch jobs, and a restart after new files
arrive neither loses nor doubles anything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from line_tables import lines_df
from quarry.plans import scores
from quarry.streaming import jobs


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


# Made-up lines for the test, some deliberately malformed.
SEARCH_A = ["t\tu1\tq\t1\t1\tx", "t\tu2\tq\t1\t1\tx", "bad", ""]
SEARCH_B = ["t\tu1\tq\t1\t1\tx", "t\tu1\tq\t1\t1\tx\t", "t\tu3\tq\t1\t1"]


def test_clean_stream_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, lines_df(spark, SEARCH_A, "searchlog/20140901/a.log"), src, "a")
    jobs.stream_clean_search_log(spark, src, out, ck)
    _land(spark, lines_df(spark, SEARCH_B, "searchlog/20140902/b.log"), src, "b")
    jobs.stream_clean_search_log(spark, src, out, ck)
    jobs.stream_clean_search_log(spark, src, out, ck)
    kept = sorted(r.line for r in spark.read.parquet(f"{out}/lines").collect())
    assert kept == sorted(SEARCH_A[:2] + SEARCH_B[:2])
    assert spark.read.parquet(f"{out}/rejected").agg(F.sum("rejected")).first()[0] == 3


def test_user_count_stream_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, lines_df(spark, SEARCH_A, "searchlog/20140901/a.log"), src, "a")
    jobs.stream_searches_per_user(spark, src, out, ck)
    _land(spark, lines_df(spark, SEARCH_B, "searchlog/20140902/b.log"), src, "b")
    jobs.stream_searches_per_user(spark, src, out, ck)
    got = dict(jobs.read_counts(spark, out, "user_id", "searches").collect())
    assert got == {"u1": 3, "u2": 1}


def test_word_count_stream(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, lines_df(spark, ["a#b", "#a##"], "w/1.txt"), src, "a")
    _land(spark, lines_df(spark, ["", "a"], "w/2.txt"), src, "b")
    jobs.stream_word_count(spark, src, out, ck)
    assert dict(jobs.read_counts(spark, out, "word", "count").collect()) == {"a": 3, "b": 1, "": 2}


def test_monthly_top_stream_late_lines(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    a = ["u1\t2014-12-01 10:00:00.000\tt\t10\t1\tp", "u1\t2014-12-02 10:00:00.000\tt\t5\t1\tp",
         "u1\t2014-12-02 10:00:00.000\tt\tN/A\t1\tp"]
    b = ["u1\t2014-12-28 10:00:00.000\tt\t7\t1\tp", "u1\t2015-01-02 10:00:00.000\tt\t1\t1\tp"]
    _land(spark, lines_df(spark, a, "orders/201412/a.csv"), src, "a")
    jobs.stream_monthly_top_orders(spark, src, out, ck)
    _land(spark, lines_df(spark, b, "orders/201501/b.csv"), src, "b")
    jobs.stream_monthly_top_orders(spark, src, out, ck)
    got = sorted(tuple(r) for r in jobs.read_monthly_top(spark, out).collect())
    assert got == sorted([("u1", "201412", 10.0, 1), ("u1", "201412", 7.0, 2), ("u1", "20151", 1.0, 1)])
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_cell_upsert_stream_any_order(spark, tmp_path):
    t = dt.datetime(2014, 9, 1)
    schema = "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string"
    newer = [("r1", "col1", "oid", t + dt.timedelta(hours=1), 2, "new"), ("r1", "col3", "oid", t, 3, "x")]
    older = [("r1", "col1", "oid", t, 1, "old"), ("r1", "col2", "qty", t, 4, "9")]
    specs = spark.createDataFrame([("col1", 3), ("col2", 1)], "family string, max_versions int")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, spark.createDataFrame(newer, schema), src, "a")
    jobs.stream_cell_upsert(spark, src, specs, out, ck)
    _land(spark, spark.createDataFrame(older, schema), src, "b")
    jobs.stream_cell_upsert(spark, src, specs, out, ck)
    assert [tuple(r) for r in jobs.read_cell_upsert(spark, out).collect()] == [("r1", "new", None, None, "9")]
    assert spark.read.parquet(f"{out}/rejected").agg(F.sum("rejected")).first()[0] == 1


def test_rating_stream_partitions(spark, tmp_path):
    rows = ['{"movie":"1","rate":"3","timeStamp":"978300760","uid":"1"}',
            '{"movie":"2","rate":"3","timeStamp":"1019536858815","uid":"7"}', "broken"]
    df = lines_df(spark, rows, "ratings_raw/u/r.json").withColumnRenamed("line", "data")
    src, loc = str(tmp_path / "src"), str(tmp_path / "t")
    _land(spark, df, src, "a")
    jobs.stream_rating_partitions(spark, src, "ratings_stream_test", loc, f"{loc}_ck")
    jobs.stream_rating_partitions(spark, src, "ratings_stream_test", loc, f"{loc}_ck")
    got = sorted(((r.movie, r.year) for r in spark.table("ratings_stream_test").collect()), key=repr)
    assert got == sorted([(1, "1970"), (2, "2002"), (None, None)], key=repr)


def test_score_partition_discovery(spark, tmp_path):
    lines = ["00000001\t01\t90", "00000002\t01\t", "00000003\t02\t101"]
    data = tmp_path / "d"
    lines_df(spark, lines, "score/month=201901/s.txt").write.parquet(str(data / "score_files.parquet"))
    src = str(tmp_path / "landing")
    scores.land_score_partitions(spark, str(data), src)
    got = jobs.stream_score_partitions(spark, src, "scores_stream_test", str(tmp_path / "ck"))
    assert sorted((r.student_id, r.score, r.month) for r in got.collect()) == [
        ("00000001", 90, "201901"), ("00000002", None, "201901"), ("00000003", 101, "201901")]


def test_score_discovery_picks_up_new_month_after_restart(spark, tmp_path):
    src, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    first = tmp_path / "d1"
    lines_df(spark, ["00000001\t01\t90"], "score/month=201901/s.txt").write.parquet(str(first / "score_files.parquet"))
    scores.land_score_partitions(spark, str(first), src)
    got = jobs.stream_score_partitions(spark, src, "scores_restart_test", ck)
    assert [r.month for r in got.collect()] == ["201901"]
    # A new month folder lands while the job is stopped.
    second = tmp_path / "d2"
    lines_df(spark, ["00000002\t02\t70", "00000003\t02\t-1"], "score/month=201902/s.txt") \
        .write.parquet(str(second / "score_files.parquet"))
    scores.land_score_partitions(spark, str(second), str(tmp_path / "landing2"))
    import shutil
    shutil.copytree(str(tmp_path / "landing2" / "month=201902"), f"{src}/month=201902")
    got = jobs.stream_score_partitions(spark, src, "scores_restart_test", ck)
    assert sorted((r.student_id, r.score, r.month) for r in got.collect()) == [
        ("00000001", 90, "201901"), ("00000002", 70, "201902"), ("00000003", -1, "201902")]
