"""Stored tables: lookups by key, releases that appear as a whole, and copies brought up to date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from line_tables import write_table
from quarry.operators.keyed import key_splits, rows_of_keys, write_by_key, write_by_two_keys
from quarry.operators.releases import ReleasedTable, bring_up_to_date
from quarry.plans.cell_store import cell_table_sync_job
from quarry.plans.scores import score_table_releases_job


def rows_scanned(df) -> int:
    """Runs a query and returns how many rows its scans gave to it."""
    df.collect()

    def scans(node):
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return scans(node.executedPlan())
        if "QueryStage" in name:
            return scans(node.plan())
        own = node.metrics().get("numOutputRows").get().value() if name.startswith("Scan") else 0
        return own + sum(scans(node.children().apply(i)) for i in range(node.children().size()))

    return scans(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def keyed(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("keyed") / "t")
    write_by_key(spark.range(4_000_000).selectExpr("concat('k', lpad(id div 2 * 2, 8, '0')) AS key", "id"), path, "key", ["id"])
    return path


def keys(spark, start, step, n=1000):
    return spark.range(n).select(F.format_string("k%08d", F.col("id") * step + start).alias("wanted"))


def test_a_lookup_of_a_thousand_keys_leaves_most_rows_unread(spark, keyed):
    near = rows_of_keys(spark, keyed, "key", keys(spark, 1_000_000, 2))
    assert near.count() == 2000 and rows_scanned(near) <= 20_000
    spread = rows_of_keys(spark, keyed, "key", keys(spark, 0, 4000))
    assert spread.count() == 2000 and rows_scanned(spread) < 4_000_000 * 0.6  # a page of 2,000 rows for each key
    missing = rows_of_keys(spark, keyed, "key", keys(spark, 1, 4000))
    assert missing.count() == 0 and rows_scanned(missing) < 400_000


def test_many_keys_null_keys_and_none(spark, keyed):
    wanted = keys(spark, 0, 4000).union(spark.createDataFrame([(None,)], "k string"))
    assert rows_of_keys(spark, keyed, "key", wanted, few=10).count() == 2000
    assert rows_of_keys(spark, keyed, "key", wanted.limit(0)).count() == 0


def test_a_lookup_by_either_of_two_keys_leaves_most_rows_unread(spark, tmp_path):
    """One value of each key holds a tenth of the rows; some keys are null."""
    hot = "if(id % 10 = {0}, 'hot', if(id % 1000 = 7, null, cast({1} AS string)))"
    rows = spark.range(400_000).selectExpr(hot.format(0, "xxhash64(id) % 3000") + " AS a", hot.format(1, "hash(id) % 3000") + " AS b", "id")
    path = str(tmp_path / "t")
    write_by_two_keys(rows, path, "a", "b", partitions=64)
    stored = spark.read.parquet(path)
    assert stored.count() == 400_000
    for key in ("a", "b"):
        for value, most in (("77", 0.3), ("hot", 0.3), ("none", 0.01)):
            found = stored.where(F.col(key) == value)
            assert found.count() == rows.where(F.col(key) == value).count()
            assert rows_scanned(found) <= most * 400_000


def test_readers_get_whole_releases(spark, tmp_path):
    table = ReleasedTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    table.replace(spark.range(5), "first")
    old = table.read()
    # A writer that stops before it publishes leaves rows behind that no reader sees.
    spark.range(100).write.parquet(str(tmp_path / "t" / "parts" / "unfinished"))
    assert table.read().count() == 5
    table.replace(spark.range(7), "second")
    assert (old.count(), table.read().count(), table.read(1).count(), table.release().label) == (5, 7, 5, "second")


def test_the_second_of_two_writers_fails(spark, tmp_path):
    table = ReleasedTable(spark, str(tmp_path / "t"))
    release = table.replace(spark.range(5))
    schema = spark.range(1).schema
    table.publish("mine", schema, release.parts, after=1)
    with pytest.raises(Exception, match="exist"):
        table.publish("theirs", schema, [], after=1)
    assert table.release().label == "mine"


def test_only_ranges_that_differ_are_rewritten(spark, tmp_path):
    rows = spark.range(2000).selectExpr("concat('k', lpad(id, 5, '0')) AS key", "id AS n", "cast(null AS string) AS v")
    splits = key_splits(rows, "key", 10)
    source, copy = (ReleasedTable(spark, str(tmp_path / x)) for x in ("source", "copy"))
    changed = F.when(F.col("n") == 700, "new").otherwise(F.col("v"))
    source.replace_ranges(rows.where("n <> 701").withColumn("v", changed), "key", splits)
    copy.replace_ranges(rows.where("n <> 702").repartition(7), "key", splits)
    before, found = copy.release(), bring_up_to_date(source, copy, "key", ["key", "n"], str(tmp_path / "changes"))
    assert sorted((r.action, r.n, r.v) for r in found.collect()) == [("delete", 701, None), ("put", 700, "new"), ("put", 702, None)]
    after = copy.release()
    assert len(set(before.parts) & set(after.parts)) >= len(before.parts) - 2
    assert sorted(copy.read().collect()) == sorted(source.read().collect())
    assert source.numbers() == [1]
    assert bring_up_to_date(source, copy, "key", ["key", "n"], str(tmp_path / "none")).count() == 0 and copy.numbers() == [1, 2]


def test_copied_cells_equal_the_source(spark, tmp_path):
    day = lambda n: dt.datetime(2015, 2, 1) + dt.timedelta(days=n)
    puts = [(f"r{i % 9}", "col1" if i % 4 else "col2", "q", day(i % 28), i, f"v{i}") for i in range(200)]
    write_table(spark, spark.createDataFrame(puts, "row_key string, family string, qualifier string, ts timestamp_ntz, seq bigint, value string"), tmp_path, "cell_puts")
    write_table(spark, spark.createDataFrame([("col1", 3), ("col2", 1)], "family string, max_versions int"), tmp_path, "family_specs")
    cell_table_sync_job(spark, str(tmp_path), location=str(tmp_path / "s"))
    source, copy = (sorted(map(tuple, ReleasedTable(spark, str(tmp_path / "s" / x)).read().collect())) for x in ("source", "copy"))
    assert source == copy


def test_score_releases_go_on_after_a_stop(spark, tmp_path):
    line = lambda month, text: (f"score/month={month}/a.txt", 0, text)
    schema, loc = "src_file string, byte_offset bigint, line string", str(tmp_path / "r")
    rows = [line("201501", "7\t01\t50"), line("201502", "7\t01\t"), line("201503", "07\t01\t9"), line("201503", "7\t01\t40")]
    got = []
    for n in (2, 4, 4):
        write_table(spark, spark.createDataFrame(rows[:n], schema), tmp_path / "d", "score_files")
        got.append(sorted(map(tuple, score_table_releases_job(spark, str(tmp_path / "d"), location=loc).collect())))
    first = [("201501", "7", "01", 50), ("201502", "7", "01", 50)]
    assert got == [first, *[[*first, ("201503", "07", "01", 9), ("201503", "7", "01", 50)]] * 2]
    assert ReleasedTable(spark, loc).numbers() == [1, 2, 3]
