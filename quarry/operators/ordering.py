"""Sorting, global positions, top-k, sampling and previews.

A global position (1..n in some order) is computed without funnelling the
data through one task: rows are range-partitioned on the order, sorted
within partitions and numbered, the numbered result is checkpointed so the
range boundaries cannot change between jobs, and each partition's row count
(one small row per partition) gives its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions._cols import as_col
from quarry.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort (``sortBy``); strings compare as text, so ``"1" < "11" < "2"``."""
    return df.orderBy(*order)


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.  Rows stay range-partitioned and sorted,
    so writing the result keeps the order across output files.
    """
    return _positions(df, order, name, partitions)[0]


def positions_and_count(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                        partitions: int | None = None) -> tuple[DataFrame, int]:
    """``with_positions`` plus the row count, summed from the per-partition
    counts (one small row per partition comes back to Spark's driver)."""
    positioned, counts = _positions(df, order, name, partitions)
    return positioned, sum(r["_n"] for r in counts.collect())


def _positions(df: DataFrame, order: Sequence[Column | str], name: str,
               partitions: int | None) -> tuple[DataFrame, DataFrame]:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [as_col(o) for o in order]
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # One row per partition: a bounded, tiny table, safe to number in one task and broadcast.
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    positioned = (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
        .drop("_rid", "_part", "_idx", "_offset")
    )
    return positioned, counts


def top_n(df: DataFrame, n: int, order: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    Each task keeps only its own best ``n`` before anything moves, so at
    most ``n`` rows per task reach the final merge.
    """
    keys = [as_col(o) for o in order]
    best = df.orderBy(*keys).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*keys)))


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Seeded Bernoulli (or Poisson, with replacement) sample, decided row by row.

    Like any per-partition sampler, the exact subset depends on how the
    input is partitioned; use ``keyed_sample`` for a subset that depends on
    the data only.
    """
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep a row when the first 8 hex digits of ``md5("<seed>:<key>")``,
    read as an unsigned 32-bit number, are below ``fraction * 2^32``.

    The decision depends only on the key, so reruns, partial inputs and any
    partitioning agree.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.where(draw < F.lit(fraction * 2**32))


def preview(df: DataFrame, n: int = 20, order: Sequence[Column | str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order``: the rows a table preview shows."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)
