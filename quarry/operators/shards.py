"""Shard-aware aggregation.

Some keyed operators give results that depend on how rows are split into
partitions: a start value applied once per partition, or a maximum taken
within a partition and summed across.  Here the split is an explicit shard
expression (default: the physical partition id), so results are
reproducible whenever the caller passes a deterministic one, and the
aggregation is an ordinary two-level ``groupBy`` that Spark combines
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WITHIN = {"max": F.max, "min": F.min, "sum": F.sum}
_SEED = {
    "max": lambda agg, zero: F.greatest(agg, F.lit(zero)),
    "min": lambda agg, zero: F.least(agg, F.lit(zero)),
    "sum": lambda agg, zero: agg + F.lit(zero),
}
_ACROSS = {"max": F.max, "min": F.min, "sum": F.sum}


def physical_shard() -> Column:
    """The partition a row currently sits in."""
    return F.spark_partition_id()


def with_shard(df: DataFrame, shard: Column | None = None, name: str = "shard") -> DataFrame:
    return df.withColumn(name, shard if shard is not None else physical_shard())


def aggregate_by_key(df: DataFrame, keys: Sequence[str], value: str, shard: Column | None = None,
                     zero=0, within: str = "max", across: str = "sum", out: str = "value") -> DataFrame:
    """``aggregateByKey``: ``within`` per (key, shard) seeded once with ``zero``, then ``across`` shards."""
    sharded = with_shard(df, shard, "_shard")
    per_shard = sharded.groupBy(*keys, "_shard").agg(
        _SEED[within](_WITHIN[within](value), zero).alias("_part")
    )
    return per_shard.groupBy(*keys).agg(_ACROSS[across]("_part").cast("bigint").alias(out))


def fold_by_key(df: DataFrame, keys: Sequence[str], value: str, shard: Column | None = None,
                zero=0, op: str = "sum", out: str = "value") -> DataFrame:
    """``foldByKey``: one rule within and across shards, seeded once per (key, shard)."""
    return aggregate_by_key(df, keys, value, shard, zero, op, op, out)


def shard_reduce(df: DataFrame, value: str, shard: Column | None = None, agg: str = "max",
                 out: str | None = None) -> DataFrame:
    """One row per non-empty shard with ``agg`` of ``value`` (``mapPartitions`` reducing)."""
    sharded = with_shard(df, shard, "shard")
    return sharded.groupBy("shard").agg(_WITHIN[agg](value).alias(out or f"{agg}_{value}"))


def glom(df: DataFrame, value: str, shard: Column | None = None, out: str = "items") -> DataFrame:
    """All values of each non-empty shard in one array (``glom``)."""
    sharded = with_shard(df, shard, "shard")
    return sharded.groupBy("shard").agg(F.collect_list(value).alias(out))


def sum_shard_maxima(df: DataFrame, value: str, shard: Column | None = None, out: str = "total") -> DataFrame:
    """Sum over non-empty shards of each shard's maximum; no arrays are built."""
    maxima = shard_reduce(df, value, shard, "max", "_m")
    return maxima.agg(F.sum("_m").cast("bigint").alias(out))


def select_shard(df: DataFrame, index: int, shard: Column | None = None) -> DataFrame:
    """Rows of one shard (``mapPartitionsWithIndex`` keeping one index)."""
    s = shard if shard is not None else physical_shard()
    return df.where(s == F.lit(index))
