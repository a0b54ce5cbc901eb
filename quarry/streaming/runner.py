"""Running streaming jobs over arriving files, with checkpointed progress.

Sources are folders of Parquet (or text) files that grow as files land.  Each job keeps its
progress in a checkpoint folder, so a restart resumes after the last committed micro-batch.
Sinks are written idempotently per micro-batch id, so a batch replayed after a failure
replaces its own output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import LINE_SCHEMA


def read_line_stream(spark: SparkSession, source: str, schema: str = LINE_SCHEMA,
                     files_per_batch: int | None = None) -> DataFrame:
    """A stream of line-table rows from the Parquet files landing anywhere under ``source``
    (sub-folders included, e.g. one per upload)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                until_done: bool = True, output_mode: str = "append",
                state_partitions: int | None = None) -> StreamingQuery | None:
    """Feed every micro-batch of ``stream`` to ``handler(batch, batch_id)``.

    With ``until_done`` the query processes what has landed and stops (``availableNow``);
    otherwise it keeps running and the caller owns the returned query's lifetime.

    A stateful query keeps the shuffle partition count it first started with (it is stored in
    the checkpoint).  New queries get ``state_partitions`` state partitions, by default one per
    core of the cluster, independent of the batch setting for shuffles.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler)
    if until_done:
        writer = writer.trigger(availableNow=True)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    if until_done:
        query.awaitTermination()
        return None
    return query
