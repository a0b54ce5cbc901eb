"""Warehouse tables declared over files that already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def external_text_table(spark: SparkSession, name: str, location: str, column: str = "line",
                        partition_col: str | None = None) -> DataFrame:
    """Declare (only if absent) a one-column text table over existing files and return it.

    ``select *`` gives the raw lines.  Dropping the table leaves the files in place.  With
    ``partition_col`` the table is partitioned by that directory key (``key=value``).
    """
    part = f", {partition_col} string" if partition_col else ""
    by = f" PARTITIONED BY ({partition_col})" if partition_col else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column} string{part}) USING text "
              f"OPTIONS ('lineSep' '\\n'){by} LOCATION '{location}'")
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register the partition directories that exist under a partitioned table's location."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)
