"""Data layout and reuse: hash placement, compaction, rebalancing, caching
and lineage cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def hash_bucket(keys: Sequence[str | Column], n: int) -> Column:
    """Bucket 0..n-1 of the keys by Spark's hash: equal keys share a bucket."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.hash(*cols), F.lit(n))


def hash_partition(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Co-locate equal keys in ``n`` partitions (``partitionBy(HashPartitioner)``)."""
    return df.repartition(n, *keys)


def place_by_id(df: DataFrame, n: int, partition_id: str | Column) -> DataFrame:
    """Put each row in the partition its ``partition_id`` names (0..n-1) exactly."""
    pid = F.col(partition_id) if isinstance(partition_id, str) else partition_id
    return df.repartitionById(n, pid)


def compact(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, without a shuffle (``coalesce``)."""
    return df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of nearly equal row counts, by a round-robin shuffle."""
    return df.repartition(n)


def persist_shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result that several branches read, so it is computed once."""
    return df.persist(level)


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save ``df`` under the session's shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the saved copy.

    Later steps read the files, not the inputs that produced them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def fill_empty_buckets(df: DataFrame, bucket: str, buckets: Sequence, path: str) -> None:
    """Give every expected bucket its folder under ``path``: a bucket that
    received no rows gets an empty output with the data's schema, so there
    is always one output per bucket."""
    spark = df.sparkSession
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    data = df.drop(bucket)
    for value in buckets:
        folder = f"{path}/{bucket}={value}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder)):
            spark.createDataFrame([], data.schema).write.parquet(folder)


def write_sorted_buckets(df: DataFrame, bucket: str, order: Sequence[Column], path: str,
                         mode: str = "errorifexists", buckets: Sequence | None = None) -> None:
    """Write one Parquet folder per bucket value (``<path>/<bucket>=<value>``),
    each sorted by ``order``.

    Rows are range-partitioned on (bucket, order) and sorted within each
    partition, so a bucket's files, read in name order, are in order, and a
    large bucket is written by many tasks instead of one.  End ``order`` with
    a unique column to keep many equal values from landing in one range.
    With ``buckets``, every listed bucket gets an output, empty or not.
    """
    keys = [F.col(bucket), *order]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).partitionBy(bucket).parquet(path)
    if buckets is not None:
        fill_empty_buckets(df, bucket, buckets, path)
