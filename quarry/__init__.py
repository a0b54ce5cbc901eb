"""quarry: batch analytics over raw text logs, JSON records, warehouse tables and versioned cell tables.

The library is a set of plain functions from DataFrames (or Columns) to DataFrames (or Columns):

* ``quarry.functions``  column expressions (Java-compatible splitting, strict time parsing,
  Java-compatible hash shards, JSON extraction, record formatting);
* ``quarry.sources``    readers for line tables, raw landing and external warehouse tables;
* ``quarry.sinks``      text, sharded, partitioned and bucketed writers;
* ``quarry.operators``  cleaning, aggregation, ranking, sorting, layout, sketches and cell tables;
* ``quarry.plans``      the end-to-end jobs over a directory of input tables;
* ``quarry.streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
