"""Keyed dataflow operators: map, filter, flatten, group, reduce, combine.

Grouping always goes through ``groupBy().agg()``, so Spark combines
map-side before the shuffle and a hot key is pre-aggregated in every task.
Operators that must return a whole group as an array (``group_by_key``,
``group_by_expr``, ``cogroup``) still combine map-side, but the final array
of a key is one value in one task; prefer the reducing operators when only
a summary of the group is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions._cols import as_col


def project(df: DataFrame, **exprs: Column) -> DataFrame:
    """One output row per input row with the named expressions (``map``)."""
    return df.select(*[as_col(e).alias(name) for name, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (``filter``)."""
    return df.where(predicate)


def flatten_mixed(df: DataFrame, col: str, out: str = "item", pos: str | None = None) -> DataFrame:
    """Expand a variant column one level: arrays give one row per element,
    scalars give themselves, nulls and empty arrays give nothing (``flatMap``).
    """
    v = F.col(col)
    elements = F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.when(v.isNotNull() & ~F.is_variant_null(v), F.array(v)),
    )
    if pos:
        return df.select("*", F.posexplode(elements).alias(pos, out)).drop(col)
    return df.select("*", F.explode(elements).alias(out)).drop(col)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a record type, casting where needed (``as[T]``)."""
    return df.to(schema)


def _keep_nulls_list(value: Column) -> Column:
    # collect_list skips nulls; wrapping each value in a struct keeps them.
    return F.transform(F.collect_list(F.struct(value.alias("v"))), lambda s: s["v"])


def group_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "values") -> DataFrame:
    """All values of each key in one array, duplicates and nulls kept (``groupByKey``)."""
    return df.groupBy(*keys).agg(_keep_nulls_list(F.col(value)).alias(out))


def group_by_key_chunked(df: DataFrame, keys: Sequence[str], value: str, chunks: int,
                         salt_by: Sequence[str] | None = None, out: str = "values") -> DataFrame:
    """``group_by_key`` with each key's values spread over up to ``chunks``
    rows (``keys, chunk, values``), so no single row or task holds a hot
    key's whole group.

    A row's chunk is a hash of ``salt_by`` (default: every column), so the
    split is deterministic and the concatenation of a key's chunks is its
    full group.
    """
    salt_cols = [F.col(c) for c in (salt_by or df.columns)]
    salted = df.withColumn("chunk", F.pmod(F.xxhash64(*salt_cols), F.lit(chunks)).cast("int"))
    return salted.groupBy(*keys, "chunk").agg(_keep_nulls_list(F.col(value)).alias(out))


def group_by_expr(df: DataFrame, key: Column, value: Column, key_name: str = "key",
                  out: str = "items", distinct: bool = False) -> DataFrame:
    """Whole elements grouped by a computed key, each group sorted (``groupBy``)."""
    agg = F.collect_set(value) if distinct else F.collect_list(value)
    return df.groupBy(key.alias(key_name)).agg(F.sort_array(agg).alias(out))


def reduce_by_key(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """An associative reduction per key (``reduceByKey``); a lone key is still emitted."""
    return df.groupBy(*keys).agg(*[a.alias(name) for name, a in aggs.items()])


def combine_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum, count and mean of ``value`` per key (``combineByKey`` with a (sum, count) pair)."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (``distinct``); hash-aggregated with map-side combine."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """For each key, the values of its row with the greatest ``order``.

    One ``max_by`` per value column over a unique order column; a numeric
    value with a numeric order keeps the aggregation hash-based.
    """
    return df.groupBy(*keys).agg(*[F.max_by(v, order).alias(v) for v in values])


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_out: str = "lefts", right_out: str = "rights") -> DataFrame:
    """For every key on either side, both sides' values as arrays (full outer).

    An absent side gives an empty array.  Both inputs go through one union
    and one shuffle on the key, instead of a join of two grouped sides.
    """
    tagged = left.select(
        F.col(key).alias("_k"), F.lit(0).alias("_side"), F.col(left_value).alias("_lv"),
        F.lit(None).cast(right.schema[right_value].dataType).alias("_rv"),
    ).unionByName(
        right.select(
            F.col(key).alias("_k"), F.lit(1).alias("_side"),
            F.lit(None).cast(left.schema[left_value].dataType).alias("_lv"),
            F.col(right_value).alias("_rv"),
        )
    )

    def side_list(side: int, v: str) -> Column:
        return F.transform(
            F.collect_list(F.when(F.col("_side") == side, F.struct(F.col(v).alias("v")))),
            lambda s: s["v"],
        )

    return tagged.groupBy(F.col("_k").alias(key)).agg(
        side_list(0, "_lv").alias(left_out), side_list(1, "_rv").alias(right_out)
    )
