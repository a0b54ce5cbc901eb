"""Session-level helpers: shared work folders and settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, job outputs and streaming state.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh folder of its own, so tests and single-machine runs work out of the box; on
    a cluster the setting must name shared storage.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set(_CHECKPOINT_KEY, base)
    return base.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier call returned (one per job run)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a dataset directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no earlier call returned."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
