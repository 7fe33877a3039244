"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Codebooks are trained by rounds of nearest-entry assignment and averaging.  An
exact scan of a codebook leaves, beside the nearest entry, the distance to the
second nearest and the round's number.  In a later round every other entry is at
least that far away, less the distance between where it was then and where it is
now.  With the codebooks of all rounds at hand, that is the true net
displacement, not the sum of all moves on the way.  A part whose own entry is
closer than this bound keeps it without another scan.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import per_batch, stored
from quarry.llm.metric_tree import whole_vectors
from quarry.operators.joins import broadcast_if_small
from quarry.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry, exact while it stays below 2^53."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


class Assigner:
    """Nearest entries of one part, given its codebooks of all rounds so far."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.round = history[-1], len(history) - 1
        moved = np.sqrt(np.array([((then - self.now) ** 2).sum(1) for then in history]))
        # The farthest move since each round, with and without the entry that moved most.
        self.first, self.farthest = moved.argmax(1), moved.max(1)
        moved[np.arange(len(moved)), self.first] = 0
        self.second = moved.max(1)

    def assign(self, points: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> tuple[np.ndarray, int]:
        """Bring ``code``, ``bound`` and ``stamp`` up to date.  The exact squared
        distances, and how many points needed a scan."""
        moved = np.where(self.first[stamp] == code, self.second[stamp], self.farthest[stamp])
        error = ((points - self.now[code]) ** 2).sum(1)
        # Roots are rounded, so a bound must win by more than their error.
        scan = np.flatnonzero(np.sqrt(error) * (1 + 1e-9) + 1e-6 >= bound - moved)
        if len(scan):
            squares, rows = distances(points[scan], self.now), np.arange(len(scan))
            nearest = squares.argmin(1)  # the lower index among equals
            code[scan], error[scan], stamp[scan] = nearest, squares[rows, nearest], self.round
            squares[rows, nearest] = np.inf
            bound[scan] = np.sqrt(squares.min(1))
        return error, len(scan)


def _assign_all(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` after every part looked for its nearest entry among the newest codebooks."""
    names = state.columns

    def make():
        parts = [Assigner([codebooks[i].astype(float) for codebooks in history]) for i in range(PARTS)]

        def assign(batch: pa.RecordBatch) -> list:
            def matrix(name: str) -> np.ndarray:
                return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

            points = np.split(matrix("vector").astype(float), PARTS, 1)
            new = {c: [column.copy() for column in matrix(c).T] for c in ("code", "bound", "stamp")}
            errors = [part.assign(p, *state)[0] for part, p, *state in zip(parts, points, *new.values())]
            columns = {c: list(np.column_stack(v)) for c, v in new.items()} | {"error": sum(errors).astype(np.int64)}
            return [columns.get(c, batch[c]) for c in names]

        return assign

    return stored(per_batch(state, 10_000, state.schema, make), "vector-codes")


def _averaged(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts that chose it.

    Sums are made where the rows are; one row per entry reaches Spark's driver.
    """
    width = codebooks.shape[2]
    parts = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("code")[i].alias("entry"), F.slice("vector", i * width + 1, width).alias("x"))
                                for i in range(PARTS)])).alias("p")
    sums = state.select(parts).groupBy("p.part", "p.entry").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("p.x")[i]) for i in range(width)]).alias("x"))
    new = codebooks.copy()
    for row in sums.collect():
        new[row["part"], row["entry"]] = [total // row["n"] for total in row["x"]]
    return new


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code``, an entry for each of ``PARTS`` equal parts, and ``error``,
    the squared distance to what the code stands for; and the codebooks as (part, entry, component).

    ``vectors`` has ``vec_id``, ``vector`` (integers) and other columns, but none
    named ``code``, ``error``, ``bound`` or ``stamp``.  Shorter vectors count as
    having zeros at their end.  The codebooks start as the parts of the vectors
    with the smallest ids.  Equal rows get equal codes.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // PARTS), 1)
    whole = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), PARTS * width)), 1, PARTS * width)

    def each_part(value: Column) -> Column:
        return F.array_repeat(value, PARTS)

    state = vectors.withColumn("vector", whole).withColumns({
        "code": each_part(F.lit(0)), "bound": each_part(F.lit(-1.0)), "stamp": each_part(F.lit(0)), "error": F.lit(0).cast("long")})
    first = [r["vector"] for r in state.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    history = [np.array(first, np.int64).reshape(-1, PARTS, width).swapaxes(0, 1)]
    if first:
        for _ in range(rounds):
            state = _assign_all(state, history)
            history.append(_averaged(state, history[-1]))
        state = _assign_all(state, history)
    return state.drop("bound", "stamp"), history[-1]


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, and how far it is off, alone and per label."""
    coded, codebooks = compress_vectors(whole_vectors(read_table(spark, tables_dir, "embeddings"), "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(broadcast_if_small(per_label)[0], F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
