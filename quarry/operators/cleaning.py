"""Line cleaning: keep records with the expected field count, and count what is rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.text import field_count


def clean_by_field_count(lines: DataFrame, n: int = 6, sep: str = "\t", col: str = "line") -> DataFrame:
    """Rows whose ``col`` has exactly ``n`` Java-split fields, unchanged.

    This is a narrow filter: no shuffle, fused with the scan.
    """
    return lines.where(field_count(col, sep) == n)


def malformed_flag(n: int = 6, sep: str = "\t", col: str = "line") -> Column:
    """True for a line whose Java-split field count is not ``n``."""
    return field_count(col, sep) != n


def count_malformed(lines: DataFrame, n: int = 6, sep: str = "\t", col: str = "line") -> DataFrame:
    """One row: ``malformed`` and ``clean`` line counts, from one pass."""
    bad = malformed_flag(n, sep, col)
    return lines.agg(
        F.count_if(bad).cast("bigint").alias("malformed"),
        F.count_if(~bad).cast("bigint").alias("clean"),
    )


def observed_clean(lines: DataFrame, n: int = 6, sep: str = "\t", col: str = "line",
                   name: str = "cleaning") -> tuple[DataFrame, Observation]:
    """Clean lines plus an :class:`Observation` that reports ``rejected`` and ``input`` counts.

    The counts are collected in the same pass that produces the output, like a job counter.
    """
    obs = Observation(name)
    bad = malformed_flag(n, sep, col)
    observed = lines.observe(obs, F.count_if(bad).alias("rejected"), F.count(F.lit(1)).alias("input"))
    return observed.where(~bad), obs
