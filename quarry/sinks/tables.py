"""Warehouse table writers: delimited tables, exports, partitioned and bucketed tables.

Tables are data source tables with explicit locations in the session catalog, so they work
without a Hive metastore; dropping a table declared over existing files leaves the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import HIVE_NULL

# Typed delimited tables quote values that hold the separator or a quote, so every value reads
# back unchanged; NULL is stored as \N.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": HIVE_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSS]",
    "timeZone": "UTC",
}


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in options.items())


def create_delimited_table(spark: SparkSession, name: str, schema: str, path: str,
                           sep: str = ",") -> None:
    """A typed, unquoted delimited-text table at ``path`` (NULL stored as ``\\N``)."""
    opts = dict(CSV_OPTIONS, sep=sep)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv "
              f"OPTIONS ({_options_sql(opts)}) LOCATION '{path}'")


def insert_overwrite(table: str, df: DataFrame) -> None:
    """Replace a table's rows with ``df``, converting to the table's column types by position."""
    target = df.sparkSession.table(table).schema
    cols = [F.col(c).cast(f.dataType) for c, f in zip(df.columns, target.fields)]
    df.select(*cols).write.insertInto(table, overwrite=True)


def export_directory(lines: DataFrame, path: str, col: str = "line") -> None:
    """Overwrite a directory with ``lines`` as plain text, one row per line."""
    lines.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def partitioned_bucketed_table(df: DataFrame, name: str, part_cols: Sequence[str], key: str,
                               n: int, path: str, mode: str = "errorifexists") -> None:
    """Save ``df`` as a table partitioned by ``part_cols`` with ``n`` hash buckets on ``key``.

    All rows of a key land in one bucket of their partition, so a lookup by key reads one
    file per partition.
    """
    # Spark writes a file per task and bucket, so all rows of a bucket go to one task first.
    clustered = df.repartition(*part_cols, F.pmod(F.hash(key), F.lit(n)))
    (clustered.write.mode(mode).format("parquet").partitionBy(*part_cols).bucketBy(n, key)
     .sortBy(key).option("path", path).saveAsTable(name))


def bucketed_table(df: DataFrame, name: str, key: str, n: int, path: str) -> None:
    """Save ``df`` as a table of ``n`` hash buckets on ``key``.

    Tables with equal buckets join on the key bucket by bucket, without a shuffle.  A bucket is
    written by several tasks, so its size does not slow the write.
    """
    writers = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n)
    spread = df.repartition(n * writers, F.pmod(F.hash(key), F.lit(n)), F.pmod(F.xxhash64(*df.columns), F.lit(writers)))
    spread.write.format("parquet").bucketBy(n, key).sortBy(key).option("path", path).saveAsTable(name)


def create_partitioned_bucketed_table(spark: SparkSession, name: str, schema: str,
                                      part_col: str, key: str, n: int, path: str) -> None:
    """Declare an empty Parquet table partitioned by ``part_col`` with ``n`` buckets on ``key``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet PARTITIONED BY ({part_col}) "
              f"CLUSTERED BY ({key}) INTO {n} BUCKETS LOCATION '{path}'")


def load_static_partition(spark: SparkSession, table: str, df: DataFrame, part_col: str,
                          value: str) -> None:
    """Append ``df`` (the table's data columns) into the single partition ``part_col=value``.

    A load adds one file to each bucket of a bucketed table.
    """
    view = f"__load_{table}"
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if buckets := int(about.get("Num Buckets") or 0):
        keys = [x.strip(" `") for x in about["Bucket Columns"].strip("[]").split(",")]
        df = df.repartition(F.pmod(F.hash(*keys), F.lit(buckets)))
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT INTO {table} PARTITION ({part_col}='{value}') SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def insert_dynamic_partitions(table: str, df: DataFrame) -> None:
    """Overwrite only the partitions that ``df``'s rows name; other partitions are kept."""
    conf = df.sparkSession.conf
    key = "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(key, before)


def rewrite_splittable(df: DataFrame, path: str, codec: str = "zstd") -> None:
    """Rewrite as compressed Parquet: compressed per page, splittable per row group."""
    df.write.mode("overwrite").option("compression", codec).parquet(path)
