"""Streaming versions of the incremental jobs.

Every job reads files as they land under a source folder, keeps its progress in a checkpoint
folder and writes its result so that a stop and restart neither loses nor doubles rows:
append-only outputs are written per micro-batch id (a replay overwrites its own batch), and
keyed state goes to a table that stores each batch under its own id and combines them on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import tokenize
from quarry.operators.cells import CELL_COLUMNS, accepted_puts, rejected_puts
from quarry.operators.cleaning import malformed_flag
from quarry.operators.parsing import (RATING_COLUMNS, clean_searches, order_fields, typed_ratings,
                                      typed_scores, valid_orders)
from quarry.operators.ranking import top_n_per_group
from quarry.operators.upsert import DeltaTable
from quarry.sinks.tables import insert_dynamic_partitions
from quarry.sources.tables import CELL_PUT_SCHEMA, JSON_LINE_SCHEMA
from quarry.sources.warehouse import external_text_table
from quarry.streaming.runner import read_line_stream, run_batches


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:09d}"


# ------------------------------------------------------------------ search log

def stream_clean_search_log(spark: SparkSession, source: str, output: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Append the 6-field search lines to ``output/lines`` as files land, and record each
    batch's rejected-line count in ``output/rejected`` (their sum is the running count)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("__bad", malformed_flag()).persist()
        try:
            flagged.where(~F.col("__bad")).select("line").write.mode("overwrite") \
                .parquet(_batch_dir(f"{output}/lines", batch_id))
            flagged.agg(F.count_if("__bad").alias("rejected"), F.count(F.lit(1)).alias("lines")) \
                .withColumn("batch", F.lit(batch_id)).coalesce(1).write.mode("overwrite") \
                .parquet(_batch_dir(f"{output}/rejected", batch_id))
        finally:
            flagged.unpersist()
    run_batches(read_line_stream(spark, source, files_per_batch=files_per_batch), handle, checkpoint)


def latest_counts(rows: DataFrame, key: str) -> DataFrame:
    """Each key's count from its newest batch."""
    return rows.groupBy(key).agg(F.max_by("count", "version").alias("count"), F.max("version").alias("version"))


def _upsert_counts(spark: SparkSession, counts: DataFrame, key: str, output: str,
                   checkpoint: str) -> None:
    store = DeltaTable(spark, output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Update mode delivers each changed key's new running count from the state store,
        # so the newest count of a key is the one that holds.
        store.compact_if_many(lambda rows: latest_counts(rows, key), writing=str(batch_id))
        store.write(batch.withColumn("version", F.lit(batch_id)), str(batch_id))
    run_batches(counts, handle, checkpoint, output_mode="update")


def stream_searches_per_user(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_batch: int | None = None) -> None:
    """Running clean-search counts per user, kept in Spark's state store and upserted by user
    into the stored table under ``output``."""
    clean = clean_searches(read_line_stream(spark, source, files_per_batch=files_per_batch))
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))
    _upsert_counts(spark, counts, "user_id", output, checkpoint)


def stream_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Running '#' word counts upserted by word into the stored table under ``output``."""
    words = tokenize(read_line_stream(spark, source, files_per_batch=files_per_batch), "#")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _upsert_counts(spark, counts, "word", output, checkpoint)


def read_counts(spark: SparkSession, output: str, key: str, name: str) -> DataFrame:
    """The current counts table written by a counting stream."""
    stored = DeltaTable(spark, output).read()
    return latest_counts(stored, key).select(key, F.col("count").cast("bigint").alias(name))


# ------------------------------------------------------------------ orders

def top_orders(rows: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest totals of each user and month, ranked."""
    return top_n_per_group(rows.select("user_id", "year_month", "total"), ["user_id", "year_month"], [F.desc("total")], n)


def stream_monthly_top_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                              n: int = 2, files_per_batch: int | None = None) -> None:
    """Keep each user's ``n`` largest orders per month current as order files land.

    Each batch's own top ``n`` per (user, month) is merged with the stored top ``n`` (the top
    of a union is the top of the tops), so late lines update their own month.  Invalid lines
    are quarantined per batch.
    """
    store = DeltaTable(spark, f"{output}/top")

    def top(rows: DataFrame) -> DataFrame:
        return top_orders(rows, n)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only what is written is kept in memory: the lines set aside, and the totals of the others.
        bad = F.col("reason").isNotNull()
        parsed = valid_orders(order_fields(batch), on_bad_number="keep").select(
            *[F.when(bad, F.col(c)).alias(c) for c in ("src_file", "byte_offset", "line")],
            "reason", "user_id", "year_month", "total").persist()
        try:
            parsed.where(bad).select("src_file", "byte_offset", "line", "reason") \
                .write.mode("overwrite").parquet(_batch_dir(f"{output}/quarantine", batch_id))
            store.compact_if_many(top, writing=str(batch_id))
            store.write(top(parsed.where(~bad)), str(batch_id))
        finally:
            parsed.unpersist()
    run_batches(read_line_stream(spark, source, files_per_batch=files_per_batch), handle, checkpoint)


def read_monthly_top(spark: SparkSession, output: str, n: int = 2) -> DataFrame:
    """The current top orders; each order lies in one batch, so a replayed batch counts once."""
    stored = DeltaTable(spark, f"{output}/top").read()
    return top_orders(stored, n).select("user_id", "year_month", "total", F.col("rank").cast("int"))


# ------------------------------------------------------------------ cells

WIDE = {"oid": ("col1", "oid"), "status": ("col1", "status"), "proid": ("col2", "proid"),
        "qty": ("col2", "qty")}


def _newest(df: DataFrame) -> DataFrame:
    aggs = [F.max(F.col(n)).alias(n) for n in WIDE]
    return df.groupBy("row_key").agg(*aggs)


def stream_cell_upsert(spark: SparkSession, source: str, specs: DataFrame, output: str,
                       checkpoint: str, files_per_batch: int | None = None) -> None:
    """Upsert a wide newest-value table by row key as puts land; rejected puts are counted.

    The stored table keeps ``(ts, seq, value)`` per column and merges by the greater pair, so
    a late put with an older ``ts`` never replaces a newer value, in any arrival order.
    """
    store = DeltaTable(spark, f"{output}/wide")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected_puts(batch, specs).agg(F.count(F.lit(1)).alias("rejected")).coalesce(1) \
            .write.mode("overwrite").parquet(_batch_dir(f"{output}/rejected", batch_id))
        accepted = accepted_puts(batch.select(*CELL_COLUMNS), specs)
        cols = {n: F.when((F.col("family") == fam) & (F.col("qualifier") == q),
                          F.struct("ts", "seq", "value")) for n, (fam, q) in WIDE.items()}
        wide = accepted.select("row_key", *[c.alias(n) for n, c in cols.items()])
        store.compact_if_many(_newest, writing=str(batch_id))
        store.write(_newest(wide), str(batch_id))
    run_batches(read_line_stream(spark, source, CELL_PUT_SCHEMA, files_per_batch), handle, checkpoint)


def read_cell_upsert(spark: SparkSession, output: str) -> DataFrame:
    stored = DeltaTable(spark, f"{output}/wide").read()
    return _newest(stored).select("row_key", *[F.col(f"{n}.value").alias(n) for n in WIDE])


# ------------------------------------------------------------------ ratings

def stream_rating_partitions(spark: SparkSession, source: str, table: str, location: str,
                             checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append typed ratings into the year-partitioned table with 3 buckets on uid.

    Each micro-batch goes into its own ``load_batch`` sub-partition of its years, written with
    dynamic partition overwrite, so a replayed batch replaces exactly its own files.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (movie int, rate int, timestamp timestamp, "
              f"uid string, year string, load_batch bigint) USING parquet "
              f"PARTITIONED BY (year, load_batch) CLUSTERED BY (uid) INTO 3 BUCKETS LOCATION '{location}'")

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_ratings(batch).select(*RATING_COLUMNS)
        insert_dynamic_partitions(table, typed.withColumn("load_batch", F.lit(batch_id).cast("bigint")))
    run_batches(read_line_stream(spark, source, JSON_LINE_SCHEMA, files_per_batch), handle, checkpoint)


# ------------------------------------------------------------------ scores

def stream_score_partitions(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Register each new ``month=`` partition of the external score table as its first file
    lands under ``source``; returns the (typed) table, which then shows every landed score."""
    external_text_table(spark, table, source, column="line", partition_col="month")
    lines = spark.readStream.schema("line string, month string").option("lineSep", "\n") \
        .option("maxFilesPerTrigger", files_per_batch or 1000).text(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = [r["month"] for r in batch.select("month").distinct().collect()]
        for m in months:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (month='{m}') "
                      f"LOCATION '{source}/month={m}'")
    run_batches(lines, handle, checkpoint)
    return score_rows(spark.table(table))


def score_rows(table: DataFrame) -> DataFrame:
    typed = typed_scores(table.withColumn("src_file", F.lit("")).withColumnRenamed("month", "__m"))
    return typed.select("student_id", "course_id", "score", F.col("__m").alias("month"))
