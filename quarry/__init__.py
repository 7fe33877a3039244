"""quarry: text, log, keyed-record and message-stream analytics on Spark.

The package is a set of plain functions from DataFrames (or Columns) to
DataFrames (or Columns).  They compose with ``DataFrame.transform`` and are
planned by Catalyst as ordinary built-in expressions, so filters reach the
Parquet scan, aggregations combine map-side and joins pick their strategy
at runtime.

Layout:

* ``quarry.functions``  Column expressions: Java-compatible splitting, strict
  number and time parsing, prefix buckets, UTF-16 length, record formatting,
  and their SQL registrations.
* ``quarry.sources``    Table, text-file, JSON, message-log and JDBC readers
  and writers.
* ``quarry.operators``  Keyed aggregation, joins, set operations, shard-aware
  aggregation, ordering, sampling and layout operators.
* ``quarry.plans``      The jobs themselves, one function per job taking
  ``(spark, tables_dir)``.
* ``quarry.streaming``  Restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
