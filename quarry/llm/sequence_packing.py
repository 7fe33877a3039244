"""Pack token sequences of any length into as few rows of fixed length as possible.

Best-fit decreasing: the longest pieces go first, each into the open row with
the least room that still holds it.  Only a piece's length decides where it
fits, so the plan is made over the number of pieces of each length: runs of rows
with equal room stand for millions of rows, and a segment tree over the
possible rooms finds the tightest one in logarithmic time.  The plan's size
depends on the row length alone.  Every piece then looks up its own place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.common import per_batch, stored
from quarry.llm.word_ids import WordIds
from quarry.sources.tables import read_table

CAPACITY, END_ID = 4096, 1
#: Pieces of one length are numbered in parts of about this many.
PART_ROWS = 1_000_000


class Room:
    """A segment tree that knows which rooms from 0 to ``capacity`` open rows have."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, value: bool) -> None:
        node = room + self.leaves
        self.any[node] = value
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open row has."""
        node = length + self.leaves
        while not self.any[node]:
            while node % 2:  # a right child has nothing beside it on the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


class Run(NamedTuple):
    """Pieces of one length, from number ``start`` on, that fill equal rows: ``each`` of
    them per row from ``offset`` on, the first in row ``row``."""

    length: int
    start: int
    row: int
    each: int
    offset: int


def best_fit(counts: Iterable[tuple[int, int]], capacity: int) -> list[Run]:
    """Where best-fit decreasing puts the pieces, given (length, number of pieces)."""
    plan, rooms, tree, rows = [], defaultdict(list), Room(capacity), 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            rooms[room].append((first, n))
            tree.set(room, True)

    for length, count in sorted(counts, reverse=True):
        placed = 0
        while placed < count:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, rows, -(-(count - placed) // (capacity // length))
                rows += n
            else:
                first, n = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            # The row just used stays the tightest until the next piece no longer fits.
            each = room // length
            full, rest = min(n, (count - placed) // each), 0
            if full < n:
                rest = count - placed - full * each
            plan.append(Run(length, placed, first, each, capacity - room))
            placed += full * each + rest
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), n - full - bool(rest))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the row each one goes to, and where it starts there.

    ``pieces`` has a ``length`` from 1 to ``capacity``, and none of the columns
    this adds.  Rows are filled without gaps.  Equal rows of ``pieces`` get places of their own.
    """
    names, parts = pieces.columns, pieces.count() // PART_ROWS + 1
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(parts)))
    counts = stored(dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "length-counts")
    plan = best_fit(counts.groupBy("length").agg(F.sum("_n")).collect(), capacity)  # at most one row per length
    columns = np.array(sorted(plan), np.int64).reshape(-1, 5).T
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*names)) - 1
    numbered = dealt.withColumn("_at", in_part).join(counts.select("length", "_part", before.alias("_before")), ["length", "_part"])
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def make():
        lengths, starts, rows, each, offsets = columns
        keys = (lengths << 48) + starts

        def place(batch: pa.RecordBatch) -> list:
            length, number = (batch[c].to_numpy().astype(np.int64) for c in ("length", "_number"))
            run = np.searchsorted(keys, (length << 48) + number, "right") - 1
            row, turn = np.divmod(number - starts[run], each[run])
            return [*(batch[c] for c in names), rows[run] + row, offsets[run] + turn * length]

        return place

    return per_batch(numbered.select(*names, (F.col("_before") + F.col("_at")).alias("_number")), 10_000, schema, make)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each text's ids, closed by ``END_ID`` and cut into pieces of at most ``capacity``.

    ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers) and, with ``with_ids``, ``ids``.  A null
    or empty text is a single ``END_ID``.  Rows that repeat an id are cut each on its own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def make():
        words = WordIds(tokenizer)

        def cut(batch: pa.RecordBatch) -> list:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"])):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part.view("<i4")))
            return list(zip(*rows))[: 6 if with_ids else 5]

        return cut

    return per_batch(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), 1000, schema, make)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path), "token-pieces"))
