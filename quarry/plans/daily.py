"""Reports over ranges and pairs of days, answered from one stored summary of each day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.parsing import clean_searches, typed_orders
from quarry.operators.summaries import common_items, daily_quantiles, distinct_sets, rolling_quantiles
from quarry.session import new_location
from quarry.sources.tables import read_lines


def summarise_search_days(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """(day, sketch) of the users of every log day; days that are stored already are not read again."""
    lines = clean_searches(read_lines(spark, data_dir, "search_log"))
    try:
        known = [r.day for r in spark.read.parquet(location).select("day").collect()]
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        known = []
    distinct_sets(lines.where(~F.col("day").isin(known)), "day", "user_id").write.mode("append").parquet(location)
    return spark.read.parquet(location)


def returning_users_between_days(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """For any two log days, about how many users searched on both."""
    days = summarise_search_days(spark, data_dir, location or new_location(spark, "search-days"))
    return common_items(days, "day").select(F.col("first").alias("day"), F.col("second").alias("later_day"), F.col("items").alias("approx_users"))


def rolling_order_quantiles(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """For each day with an order, the median and 99th percentile of order totals over the 30 days up to it."""
    loc = location or new_location(spark, "order-days")
    orders = typed_orders(read_lines(spark, data_dir, "order_log")).select(F.to_date("order_time").alias("day"), "total")
    daily_quantiles(orders, "day", "total").write.mode("errorifexists").parquet(loc)
    found = rolling_quantiles(spark.read.parquet(loc), "day", 30, {"p50": 0.5, "p99": 0.99})
    return found.withColumnRenamed("n", "orders")
