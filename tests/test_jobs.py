"""End-to-end jobs on small inputs built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import PySparkException

from line_tables import lines_df, write_table
from quarry.plans import cells, orders, payroll, scores, search_log, words


# Tables that the jobs which fail on bad lines read.
FEEDS = {"order_log": "order_feed", "payroll_lines": "payroll_feed", "word_lines": "routed_lines", "cell_puts": "cell_feed",
         "search_log": "search_feed"}


def _dataset(spark, tmp_path, **tables):
    folder = tmp_path / "data"
    tables |= {FEEDS[name]: df for name, df in tables.items() if name in FEEDS}
    for name, df in tables.items():
        write_table(spark, df, folder, name)
    return str(folder)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# ------------------------------------------------------------------ words

WORD_LINES = ["River Dear", "Bear River Bear Dear", "Car", "Dear River River"]
ROUTES = [("Dear", 0), ("Bear", 1), ("River", 2), ("Car", 3)]


def _word_data(spark, tmp_path, lines=WORD_LINES, routes=ROUTES):
    return _dataset(spark, tmp_path,
                    word_lines=lines_df(spark, lines, "words/batch-000/chunk-00000.txt"),
                    word_routes=spark.createDataFrame(routes, "word string, shard int"))


def test_routed_word_count(spark, tmp_path):
    data = _word_data(spark, tmp_path)
    got = words.routed_word_count_job(spark, data, output=str(tmp_path / "routed"))
    assert _rows(got, "word", "count", "shard") == sorted(
        [("Dear", 3, 0), ("Bear", 2, 1), ("River", 4, 2), ("Car", 1, 3)])
    shards = sorted(n for n in os.listdir(tmp_path / "routed") if n.startswith("shard="))
    assert shards == ["shard=0", "shard=1", "shard=2", "shard=3"]


def test_routed_word_count_fails_on_unrouted_word(spark, tmp_path):
    data = _word_data(spark, tmp_path, lines=WORD_LINES + ["Dear Boat"])
    with pytest.raises(PySparkException):
        words.routed_word_count_job(spark, data, output=str(tmp_path / "routed"))
    assert not glob.glob(str(tmp_path / "routed" / "shard=*" / "part-*"))


def test_routed_word_count_spill(spark, tmp_path):
    data = _word_data(spark, tmp_path, lines=WORD_LINES + ["Dear  Boat", ""])
    got = {r.word: (r["count"], r.shard) for r in words.routed_word_count_spill(spark, data).collect()}
    assert got["Boat"] == (1, 4) and got[""] == (2, 4) and got["Dear"] == (4, 0)


def test_hash_word_count_shards_sorted(spark, tmp_path):
    data = _word_data(spark, tmp_path, lines=["Dear#Bear#River#Car", "#Car##", "###", ""])
    out = str(tmp_path / "wc")
    got = {r.word: (r["count"], r.shard) for r in words.word_count_job(spark, data, output=out).collect()}
    assert got == {"Dear": (1, 0), "Bear": (1, 1), "River": (1, 2), "Car": (2, 0), "": (2, 1)}
    # Rewriting replaces the earlier output.
    words.word_count_job(spark, data, output=out).collect()
    shard0 = []
    for part in sorted(glob.glob(f"{out}/shard=0/part-*")):
        shard0 += open(part, encoding="utf-8").read().splitlines()
    assert shard0 == ["Car\t2", "Dear\t1"]


def test_word_count_space_separated_and_top(spark, tmp_path):
    data = _word_data(spark, tmp_path, lines=["a  b ", "#x y", "   ", ""])
    got = {r.word: r["count"] for r in words.word_count_space_separated(spark, data).collect()}
    assert got == {"a": 1, "": 2, "b": 1, "#x": 1, "y": 1}
    data2 = _word_data(spark, tmp_path / "2", lines=["b#a#a", "c#b#a", "#"])
    top = [(r["rank"], r.word, r["count"]) for r in words.top_words(spark, data2, k=2).collect()]
    assert top == [(1, "a", 3), (2, "b", 2)]


def test_shard_balance_keeps_empty_shards(spark, tmp_path):
    data = _word_data(spark, tmp_path, lines=["Dear#Dear#Car"])
    got = {r.shard: (r.words, r.tokens, r.top_word, r.top_count)
           for r in words.word_count_shard_balance(spark, data).collect()}
    assert got == {0: (2, 3, "Dear", 2), 1: (0, 0, None, None), 2: (0, 0, None, None)}


# ------------------------------------------------------------------ salaries

# Salary falls, then age rises; people who share both count once, under the smallest name.
SALARIES = ["ines\t41\t5200", "omar\t33\t7100", "pia\t33\t7100", "lew\t58\t7100", "quin\t27\t5200", "abe\t41\t5200"]


def test_salary_sort_collapses_ties(spark, tmp_path):
    data = _dataset(spark, tmp_path, payroll_lines=lines_df(spark, SALARIES, "payroll/d/salary.txt"))
    got = payroll.salary_secondary_sort_job(spark, data, output=str(tmp_path / "s"))
    assert [tuple(r) for r in got.collect()] == [
        ("omar", 33, 7100), ("lew", 58, 7100), ("quin", 27, 5200), ("abe", 41, 5200)]


def test_salary_job_fails_and_quarantine_sets_aside(spark, tmp_path):
    # Made-up corrupted salary lines for the test.
    bad = SALARIES + ["x\t 4\t100", "y\t30\t57000.50", "z\t30", "", "w\t30\t3000000000"]
    data = _dataset(spark, tmp_path, payroll_lines=lines_df(spark, bad, "payroll/d/salary.txt"))
    with pytest.raises(PySparkException):
        payroll.salary_secondary_sort_job(spark, data, output=str(tmp_path / "s"))
    out = str(tmp_path / "q")
    got = payroll.salary_sort_quarantine(spark, data, output=out)
    assert got.count() == 4
    assert spark.read.parquet(f"{out}/quarantine").count() == 5


def test_salary_total_order_positions(spark, tmp_path):
    rows = SALARIES + ["omar\t33\t7100", "Zed\t27\t5200"]
    data = _dataset(spark, tmp_path, payroll_lines=lines_df(spark, rows, "payroll/d/salary.txt"))
    got = [(r.position, r.name) for r in payroll.salary_total_order(spark, data).orderBy("position").collect()]
    assert got == [(1, "omar"), (2, "omar"), (3, "pia"), (4, "lew"), (5, "Zed"), (6, "quin"), (7, "abe"), (8, "ines")]


# ------------------------------------------------------------------ orders

def _order_line(user, day, price, qty, title="标题 Selpajor", product="80000000001"):
    return f"{user}\t{day} 10:00:00.000\t{title}\t{price}\t{qty}\t{product}"


# Each user and month tests a rule: ties, a lone order, totals that differ by quantity only.
ORDER_CASES = {
    ("anna", "2015-02"): [("7.5", 4), ("30", 1), ("3", 10)],
    ("anna", "2014-10"): [("0.25", 3)],
    ("bert", "2014-11"): [("120.25", 1), ("60.5", 2), ("1.5", 7)],
    ("bert", "2014-12"): [("8", 1), ("9", 1)],
    ("cora", "2014-09"): [("5.5", 2), ("11", 1), ("4.4", 2)],
}


def _order_lines(extra=()):
    lines = []
    for (user, month), items in ORDER_CASES.items():
        for i, (price, qty) in enumerate(items):
            lines.append(_order_line(user, f"{month}-{i + 10:02d}", price, qty))
    return lines + list(extra)


def test_monthly_top_orders(spark, tmp_path):
    # Made-up corrupted order lines for the test.
    extra = [
        "dora\t2014-12-01 10:00:00.000\tt\t1\t1",  # 5 fields: dropped
        _order_line("dora", "2014-02-30", "5", 1),  # clamps to 28 February
        "dora\t2014-12-32 10:00:00.000\tt\t9\t1\tp",  # bad date: dropped
        "dora\t2014-12-40 10:00:00.000\tt\tN/A\t1\tp",  # bad date and bad price: dropped
    ]
    data = _dataset(spark, tmp_path, order_log=lines_df(spark, _order_lines(extra), "orders/201412/o.csv"))
    got = orders.monthly_top_orders_job(spark, data, output=str(tmp_path / "top"))
    top = {(r.user_id, r.year_month, r["rank"]): r.total for r in got.collect()}
    assert len(top) == 10
    assert top[("bert", "201411", 1)] == 121.0 and top[("bert", "201411", 2)] == 120.25
    assert top[("anna", "201410", 1)] == 0.75 and ("anna", "201410", 2) not in top
    # A tie for first gives two rows, both with the tied total.
    assert top[("anna", "20152", 1)] == top[("anna", "20152", 2)] == 30.0
    assert top[("dora", "20142", 1)] == 5.0
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(str(tmp_path / "top" / "part-*"))))
    assert text.splitlines()[:2] == ["anna 201410\t0.75", "anna 20152\t30.0"]


def test_monthly_top_orders_job_fails_on_bad_price(spark, tmp_path):
    data = _dataset(spark, tmp_path, order_log=lines_df(
        spark, _order_lines([_order_line("u7", "2014-12-01", "1,5", 1)]), "orders/201412/o.csv"))
    with pytest.raises(PySparkException):
        orders.monthly_top_orders_job(spark, data, output=str(tmp_path / "top"))
    out = str(tmp_path / "q")
    got = orders.monthly_top_orders_quarantine(spark, data, output=out)
    assert got.count() == 9
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_order_typed_quarantine_and_late(spark, tmp_path):
    lines = [_order_line("u1", "2014-11-30", "19.8", 2), _order_line("u1", "2014-12-02", "1,5", 1),
             "u1\t2014-12-01 10:00:00.000\tt\t1\t1", "u1\t2014-12-01 24:00:00.000\tt\t1\t1\tp\t",
             "u1\t2014-12-01T10:00:00.000\tt\t1\t1\tp", _order_line("u1", "2014-12-03", "1", "two")]
    data = _dataset(spark, tmp_path, order_log=lines_df(spark, lines, "orders/201412/o.csv"))
    typed = orders.order_log_typed(spark, data, output=str(tmp_path / "t"))
    quarantined = spark.read.parquet(str(tmp_path / "t" / "kind=quarantine"))
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_number", "bad_number", "bad_time", "field_count"]
    assert quarantined.where("line IS NULL").count() == 0
    got = _rows(typed, "user_id", "order_time", "late", "year_month")
    assert got == [("u1", dt.datetime(2014, 11, 30, 10), True, "201411"),
                   ("u1", dt.datetime(2014, 12, 2), False, "201412")]
    reasons = sorted(r.reason for r in orders.order_log_quarantine(spark, data).collect())
    assert reasons == ["bad_number", "bad_number", "bad_time", "field_count"]
    records = {r.byte_offset: r.record for r in orders.order_record_text(spark, data).collect()}
    assert records[0].split("\t")[3] == "19.80"


def test_grouped_sort_shards_positions(spark, tmp_path):
    data = _dataset(spark, tmp_path, order_log=lines_df(spark, _order_lines(), "orders/201412/o.csv"))
    got = orders.grouped_sort_shards(spark, data).collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    for shard, rows in by_shard.items():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r.user_id, r.year_month, -r.total) for r in rows]
        assert keys == sorted(keys)
    assert sum(len(v) for v in by_shard.values()) == len(_order_lines())


# ------------------------------------------------------------------ ratings

RATINGS = [  # the printed sample: values and expected instants
    ('{"movie":"1193","rate":"5","timeStamp":"978300760","uid":"1"} ', 1193, 5, "1970-01-12 07:45:00.76"),
    ('{"movie":"661","rate":"3","timeStamp":"978302109","uid":"1"}', 661, 3, "1970-01-12 07:45:02.109"),
    ('{"movie":"914","rate":"3","timeStamp":"978301968","uid":"1"}', 914, 3, "1970-01-12 07:45:01.968"),
    ('{"movie":"3408","rate":"4","timeStamp":"978300275","uid":"1"}', 3408, 4, "1970-01-12 07:45:00.275"),
    ('{"movie":"2355","rate":"5","timeStamp":"978824291","uid":"1"}', 2355, 5, "1970-01-12 07:53:44.291"),
    ('{"movie":"1197","rate":"3","timeStamp":"978302268","uid":"1"}', 1197, 3, "1970-01-12 07:45:02.268"),
    ('{"movie":"1287","rate":"5","timeStamp":"978302039","uid":"1"}', 1287, 5, "1970-01-12 07:45:02.039"),
]
# Made-up broken rating lines for the test: reordered keys, a bad rate, a truncated object.
ODD_RATINGS = ['{"rate":"4","uid":"2","movie":"7","timeStamp":"1019536858815"}',
               '{"movie":12,"rate":"five","timestamp":"978300760","uid":" 7"}',
               '{"movie":"1","rate":"3"', '']


def _rating_data(spark, tmp_path):
    rows = [r[0] for r in RATINGS] + ODD_RATINGS
    df = lines_df(spark, rows, "ratings_raw/upload-000/ratings-000.json").withColumnRenamed("line", "data")
    return _dataset(spark, tmp_path, rating_json=df)


# ------------------------------------------------------------------ search log

# Made-up search lines for the test, some deliberately malformed.
SEARCH = ["t\tu1\tq\t1\t1\tx", "t\tu1\t\t1\t1\tx", "t\tu2\tq\t1\t1\tx\t\t", "t\tu2\tq\t1\t1\t",
          "t\tu3\tq\t1\t1\tx\ty", ""]


def test_search_cleaning(spark, tmp_path):
    data = _dataset(spark, tmp_path, search_log=lines_df(spark, SEARCH, "searchlog/20140901/node-000.log"))
    out = str(tmp_path / "clean")
    kept = [r.line for r in search_log.search_log_cleaning_job(spark, data, output=out).collect()]
    assert sorted(kept) == sorted(SEARCH[:3])
    assert spark.read.json(f"{out}/_counters").first().rejected_lines == 3
    with pytest.raises(Exception):
        search_log.search_log_cleaning_job(spark, data, output=out)
    counts = search_log.search_log_malformed_count(spark, data).first()
    assert (counts.malformed, counts.clean) == (3, 3)
    users = dict(search_log.searches_per_user(spark, data).collect())
    assert users == {"u1": 2, "u2": 1}
    with pytest.raises(PySparkException):
        search_log.searches_per_user_raw(spark, data).collect()


# ------------------------------------------------------------------ scores

def test_score_partition_repair(spark, tmp_path):
    rows = [f"{s:08d}\t{c:02d}\t{(s * 7 + c * 13) % 80 + 20}" for s in range(1, 7) for c in range(1, 4)]
    df = lines_df(spark, rows, "score/month=201901/score-000.txt")
    data = _dataset(spark, tmp_path, score_files=df)
    loc = str(tmp_path / "scores")
    scores.land_score_partitions(spark, data, loc)
    before = scores.score_table(spark, "scores_before_repair", loc, repair=False)
    assert before.count() == 0
    after = scores.score_table(spark, "scores_before_repair", loc, repair=True)
    assert after.count() == 18 and after.where("student_id = '00000001'").count() == 3
    spark.sql("DROP TABLE scores_before_repair")
    assert glob.glob(f"{loc}/month=201901/part-*")


# ------------------------------------------------------------------ cells

def test_cells_sample(spark, tmp_path):
    t0 = dt.datetime(2014, 9, 1)
    puts = [("rk001", "col1", "oid", t0, 1, "first"),
            ("rk001", "col2", "proid", t0 + dt.timedelta(seconds=1), 2, "lamp"),
            ("rk001", "col1", "oid", t0 + dt.timedelta(seconds=2), 3, "second"),
            ("rk001", "col1", "oid", t0 + dt.timedelta(seconds=3), 4, "third"),
            ("rk001", "col1", "oid", t0 + dt.timedelta(seconds=4), 5, "fourth"),
            ("rk001", "col2", "proid", t0 + dt.timedelta(seconds=1), 6, "chair"),
            ("rk001", "col3", "oid", t0, 7, "x"), ("rk002", "col1", "oid", t0, 8, ""),
            ("rk002", "col1", "OID", t0, 9, "y")]
    df = spark.createDataFrame(puts, "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string")
    specs = spark.createDataFrame([("col1", 3), ("col2", 1)], "family string, max_versions int")
    data = _dataset(spark, tmp_path, cell_puts=df, family_specs=specs)
    kept = sorted(_rows(cells.cells_retain_compaction(spark, data, output=str(tmp_path / "c")),
                        "row_key", "qualifier", "seq", "version"))
    assert kept == [("rk001", "oid", 3, 3), ("rk001", "oid", 4, 2), ("rk001", "oid", 5, 1),
                    ("rk001", "proid", 6, 1), ("rk002", "OID", 9, 1), ("rk002", "oid", 8, 1)]
    got = cells.cell_versions_get_job(spark, data, row_key="rk001", output=str(tmp_path / "g"))
    assert [r.value for r in got.orderBy("version").collect()] == ["fourth", "third"]
    wide = {r.row_key: (r.oid, r.proid) for r in cells.cells_latest_wide(spark, data).collect()}
    assert wide == {"rk001": ("fourth", "chair"), "rk002": ("", None)}
    with pytest.raises(PySparkException):
        cells.cell_table_export_job(spark, data, output=str(tmp_path / "e"))
    out = str(tmp_path / "s")
    exported = [tuple(r) for r in cells.cell_table_export_skip_missing(spark, data, output=out).collect()]
    assert exported == [("rk001", "fourth", "chair")]
    files = glob.glob(f"{out}/export/part-*")
    assert len(files) == 1 and open(files[0], encoding="utf-8").read() == "rk001\tfourth\tchair\n"
    assert spark.read.json(f"{out}/_skipped").first().value == 1
    rejected = [tuple(r) for r in cells.cell_put_rejections(spark, data).collect()]
    assert rejected == [("col3", 1, 1, 7, 7)]
    merged = _rows(cells.cells_incremental_merge(spark, data, location=str(tmp_path / "m")),
                   "row_key", "qualifier", "seq")
    assert merged == sorted((k[0], k[1], k[2]) for k in kept)


def test_strict_jobs_on_good_lines(spark, tmp_path):
    lines = lines_df(spark, ["t\tu1\tq", "t\tu2", "t\tu1\tq\t1\t1\tx"], "searchlog/20140901/a.log")
    t0 = dt.datetime(2014, 9, 1)
    puts = [("k2", "col1", "oid", t0, 1, "a"), ("k2", "col2", "proid", t0, 2, "b"),
            ("k1", "col1", "oid", t0, 3, "c"), ("k1", "col2", "proid", t0, 4, "d")]
    data = _dataset(
        spark, tmp_path, search_log=lines,
        cell_puts=spark.createDataFrame(puts, "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string"),
        family_specs=spark.createDataFrame([("col1", 3), ("col2", 1)], "family string, max_versions int"))
    assert _rows(search_log.searches_per_user_raw(spark, data), "user_id", "lines") == [("u1", 2), ("u2", 1)]
    out = str(tmp_path / "e")
    assert cells.cell_table_export_job(spark, data, output=out).count() == 2
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*") + glob.glob(f"{out}/*/part-*")))
    assert text == "k1\tc\td\nk2\ta\tb\n"


def test_large_and_fine_prices_count(spark, tmp_path):
    lines = [_order_line("u1", "2014-12-01", "123456789012345678901234567890", 1), _order_line("u2", "2014-12-01", "0.00000012", 3)]
    data = _dataset(spark, tmp_path, order_log=lines_df(spark, lines, "orders/201412/o.csv"))
    spend = dict(_rows(orders.user_monthly_spend(spark, data), "user_id", "spend"))
    assert spend == {"u1": 123456789012345678901234567890.0, "u2": 0.00000036}


def test_sample_does_not_depend_on_partitions(spark, tmp_path):
    lines = lines_df(spark, [f"t\tu{i}\tq\t1\t1\tx" for i in range(3000)], "searchlog/20140901/a.log")
    samples = []
    for n in (4, 8):
        data = _dataset(spark, tmp_path / str(n), search_log=lines.repartition(n))
        samples.append(_rows(search_log.search_log_sample(spark, data, fraction=0.1), "byte_offset"))
    assert samples[0] == samples[1] and 200 < len(samples[0]) < 400


def test_sessions_end_after_half_an_hour(spark, tmp_path):
    times = ["10:00:00", "10:29:59", "10:59:59", "11:00:00"]
    lines = [f"2014-09-01 {t}\tu1\tq{i}\t1\t1\tx" for i, t in enumerate(times)]
    data = _dataset(spark, tmp_path, search_log=lines_df(spark, lines, "searchlog/20140901/a.log"))
    assert _rows(search_log.search_sessions_per_user(spark, data), "session", "searches", "first_query", "last_query") == [
        (1, 2, "q0", "q1"), (2, 2, "q2", "q3")]


def test_landing_ignores_a_load_that_stopped(spark, sf001, tmp_path):
    from quarry.plans.landing import land_raw_files, read_raw_layer
    layer = str(tmp_path / "layer")
    # Made up for the test: lines that a stopped run left, with no entry in the manifest.
    spark.createDataFrame([("half.log", 0, "half", "word_lines")], "src_file string, byte_offset bigint, line string, dataset string") \
        .write.partitionBy("dataset").parquet(f"{layer}/lines/load=stopped")
    assert land_raw_files(spark, sf001, layer, ["word_lines"]) > 0
    rows = read_raw_layer(spark, layer).count()
    assert rows == spark.read.parquet(f"{sf001}/word_lines.parquet").count()
    assert land_raw_files(spark, sf001, layer, ["word_lines"]) == 0
    assert land_raw_files(spark, sf001, layer, ["word_lines", "score_files"]) > 0
    assert read_raw_layer(spark, layer).where("dataset = 'word_lines'").count() == rows
