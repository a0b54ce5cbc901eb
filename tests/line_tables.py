"""Line tables that tests build."""

from __future__ import annotations

import os


def lines_df(spark, lines, src_file="f/20140101/a.log"):
    """A line table built from ``lines`` with byte offsets as a LF-terminated file has them."""
    rows, offset = [], 0
    for line in lines:
        rows.append((src_file, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "src_file string, byte_offset bigint, line string")


def write_table(spark, df, folder, name):
    """Write ``df`` as the Parquet table ``name`` of a dataset folder."""
    df.write.mode("overwrite").parquet(os.path.join(str(folder), f"{name}.parquet"))
