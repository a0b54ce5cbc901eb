"""Bucketed joins and loads, and numbers that keep their digits."""

from __future__ import annotations

import glob
import random
from fractions import Fraction

from line_tables import lines_df
from quarry.operators.parsing import revenue, typed_orders
from quarry.sinks.tables import create_partitioned_bucketed_table, load_static_partition


def test_a_load_writes_one_file_per_bucket(spark, tmp_path):
    create_partitioned_bucketed_table(spark, "load_files_test", "uid string, n int, year string", "year", "uid", 3, str(tmp_path / "t"))
    rows = spark.range(400).selectExpr("cast(id % 40 AS string) AS uid", "int(id) AS n").repartition(8)
    for loads in (1, 2):
        load_static_partition(spark, "load_files_test", rows, "year", "1970")
        assert len(glob.glob(str(tmp_path / "t" / "year=1970" / "*.parquet"))) == 3 * loads
    assert spark.table("load_files_test").where("uid = '7'").count() == 20


def test_revenue_is_exact_to_the_last_digit(spark):
    rnd = random.Random(5)
    digits = lambda n: "".join(rnd.choices("0123456789", k=n))
    prices = {
        "tiny": ["0.0000000000004"] * 5, "plain": ["19.8", " 20 ", ".5", "7."], "cancels": ["123456789012345678901.5", "-123456789012345678901.25"],
        "negative": ["-0.00000000000000000001", "-3.5"], "small": ["-5", "4.9999999999999999999999"], "huge": ["9" * 30],
        **{f"r{i}": [rnd.choice("+-") * rnd.randint(0, 1) + digits(rnd.randint(1, 22)) + "." + digits(rnd.randint(0, 50)) for _ in range(9)] for i in range(20)},
    }
    lines = [f"{user}\t2015-01-02 10:00:00.000\tt\t{price}\t{i % 3 + 1}\tp" for user, some in prices.items() for i, price in enumerate(some)]
    got = {r.user_id: r.revenue for r in typed_orders(lines_df(spark, lines)).groupBy("user_id").agg(revenue().alias("revenue")).collect()}
    exact = {user: float(sum(Fraction(x.strip().rstrip(".")) * (i % 3 + 1) for i, x in enumerate(some))) for user, some in prices.items()}
    assert got == exact
