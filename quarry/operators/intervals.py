"""Unions of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The separate stretches that the intervals of each key cover together.

    ``spans`` has ``keys``, ``start``, ``end`` (comparable, ``start`` not after
    ``end``) and ``spans``, a number that is added up per stretch.  Intervals
    that touch are one stretch.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("_begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_stretch", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("spans").alias("spans")).drop("_stretch")


def merge_long_histories(micros: DataFrame, keys: Sequence[str], bucket: int) -> DataFrame:
    """``merge_intervals`` for keys with any number of intervals.

    Intervals that start within the same ``bucket`` are merged first, in
    different tasks.  What is left per key are separate stretches, whose number
    is limited by the time they span and not by the number of intervals.
    """
    first = merge_intervals(micros.withColumn("_bucket", F.floor(F.col("start") / bucket)), [*keys, "_bucket"])
    return merge_intervals(first.drop("_bucket"), keys)
