"""Set operations with keyed-collection semantics.

``subtract`` keeps the left side's duplicates (a null-safe anti join), which
neither ``DataFrame.subtract`` (distinct) nor ``exceptAll`` (multiset) do.
``zip_rows`` pairs rows by position under an explicit order per side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import positions_and_count


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(right)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """All rows of both sides, duplicates kept, columns matched by name."""
    return left.unionByName(right)


def subtract(left: DataFrame, right: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Left rows with no equal row on the right; left duplicates are kept; nulls match nulls."""
    cols = list(keys) if keys else left.columns
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    cond = None
    for c in cols:
        part = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = part if cond is None else cond & part
    return l_alias.join(r_alias, cond, "left_anti")


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str],
             right_order: Sequence[Column | str], left_prefix: str = "left_",
             right_prefix: str = "right_", check_lengths: bool = True) -> DataFrame:
    """Pair the k-th row of each side, k from 1, as ``pos`` plus prefixed columns.

    Both orders must be total.  Positions are computed per side without a
    single-task sort; the pairing is an equi-join on ``pos``.  Unequal
    lengths raise, as zipping does.
    """
    lp, nl = positions_and_count(left, left_order)
    rp, nr = positions_and_count(right, right_order)
    if check_lengths and nl != nr:
        raise ValueError(f"cannot zip {nl} rows with {nr} rows")
    lp = lp.select("pos", *[F.col(c).alias(left_prefix + c) for c in left.columns])
    rp = rp.select("pos", *[F.col(c).alias(right_prefix + c) for c in right.columns])
    # Both sides grow with the data, so they meet in a merge join, never a broadcast.
    return lp.join(rp.hint("merge"), "pos")
