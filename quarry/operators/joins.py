"""Equi-joins, including the two ways of enriching orders with a catalog.

Key comparison is null-safe by default, matching keyed-pair joins where a
null key is an ordinary key.  Broadcasting is never assumed: the small side
is measured first (one aggregate over that side only) and broadcast only
when its exact in-memory footprint is under the limit; otherwise the join
is a sort-merge join whose hot keys adaptive execution splits at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    conds = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def equi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_safe: bool = True) -> DataFrame:
    """Join on equal ``keys`` (one key column in the output, coalesced for outer joins)."""
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    joined = l_alias.join(r_alias, _condition(l_alias, r_alias, keys, null_safe), how)
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    others = [F.col(f"_l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"_r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *others)


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Every matching pair (``join``)."""
    return equi_join(left, right, keys, "inner", null_safe)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Every left row, paired with each match or with nulls (``leftOuterJoin``)."""
    return equi_join(left, right, keys, "left", null_safe)


def right_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Every right row, paired with each match or with nulls (``rightOuterJoin``)."""
    return equi_join(left, right, keys, "right", null_safe)


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Exact ``(rows, bytes)`` of ``df``: one aggregate job, partial sums per task.

    Bytes count the UTF-8 length of every column's text form plus eight per
    value, a close bound on the row's size in a broadcast hash relation.
    """
    width = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in df.columns),
        F.lit(0),
    )
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` measures under ``max_bytes``, else ``(df, False)``."""
    _, size = measured_bytes(df)
    if size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def unique_lookup(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key: the value of its row with the greatest ``order`` (later line wins)."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def enrich_broadcast(facts: DataFrame, lookup: DataFrame, key: str,
                     max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left-join ``facts`` to a unique-keyed ``lookup`` held in memory on every task.

    The lookup is measured first; past ``max_bytes`` the same left join runs
    as a shuffle join instead, so a lookup that outgrows memory never fails
    the job.  Facts are never dropped or multiplied because the lookup has
    one row per key.
    """
    side, small = broadcast_if_small(lookup, max_bytes)
    if not small:
        side = side.hint("merge")
    return facts.join(side, on=key, how="left")


def enrich_shuffle(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """The same left join as a reduce-side (sort-merge) join.

    Both sides are shuffled on the key; adaptive execution splits a hot
    key's partition on the facts side and replicates the lookup row for it.
    """
    return facts.join(lookup.hint("merge"), on=key, how="left")


def flag_exists(df: DataFrame, table: DataFrame, keys: Sequence[str], out: str = "found") -> DataFrame:
    """``df`` with ``out``: whether ``table`` has a row with the same keys.

    ``table`` is reduced to its distinct keys first, so every row of ``df``
    appears exactly once however often its key repeats in ``table``.
    """
    present = table.select(*keys).distinct().withColumn(out, F.lit(True))
    flagged = df.join(present, on=list(keys), how="left")
    return flagged.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def lookup_last(df: DataFrame, table: DataFrame, keys: Sequence[str], value: str, order: str,
                out: str = "value", default=0) -> DataFrame:
    """``df`` with ``out``: ``value`` of the row of ``table`` with the greatest
    ``order`` among those with the same keys; ``default`` when there is none
    or that value is null."""
    last = table.groupBy(*keys).agg(F.max_by(value, order).alias(out))
    found = df.join(last, on=list(keys), how="left")
    return found.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def join_latest(rows: DataFrame, values: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """``rows`` with ``value``: that of the same keys with the greatest ``at`` up to the row's own, or null.

    ``values`` has at most one row per ``keys`` and ``at``, and no null ``value``.
    One shuffle brings both sides together, and one pass in order of ``at``
    carries the last value along.  Reduce both sides to the steps of ``at`` that
    matter first, as all rows of a key are sorted in one task.
    """
    row = F.struct(*rows.columns)
    left = rows.select(*keys, at, row.alias("_row"), F.lit(None).cast(values.schema[value].dataType).alias(value))
    right = values.select(*keys, at, F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), value)
    so_far = Window.partitionBy(*keys).orderBy(F.col(at), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = left.unionByName(right).withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    return carried.where("_row IS NOT NULL").select("_row.*", value)
