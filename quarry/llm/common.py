"""Pieces several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.operators.layout import save_table
from quarry.session import run_folder

#: A word is a run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts the lineage, and survives the loss of any executor.
    """
    return save_table(df, run_folder(df.sparkSession, f"llm/{job}"))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Documents kept away from training: crc32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> list:
    """At most ``max_rows`` labelled (text, label) pairs, on Spark's driver.

    ``labels`` (doc_id, ``label``) is thinned by a hash of the id first, so the
    side that is broadcast has a bounded size and documents never shuffle.
    The same table gives the same sample in every run.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    total = known.count()
    share = min(1.0, 0.97 * max_rows / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = known.where(draw < share).select("doc_id", F.col(label).alias("_label")).limit(max_rows)
    rows = (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .limit(max_rows)
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["_label"]))
    return [(r["text"], r["_label"]) for r in rows]


def per_batch(df: DataFrame, rows: int, schema: str | StructType, make: Callable[[], Callable]) -> DataFrame:
    """Rebuild ``df`` in Arrow batches of at most ``rows`` rows.

    ``make()`` is called once per task and returns a function from a record
    batch to columns in the order of ``schema``, which may be a DDL string.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert, arrow = make(), to_arrow_schema(fields)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = convert(batch.slice(start, rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, fields)
