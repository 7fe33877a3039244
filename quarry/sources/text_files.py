"""Text folders: one row per line in, one line per row out.

Reading keeps the file name (from the scan's ``_metadata`` column) and an
order column that recovers line order across files and splits.  Writers
produce plain UTF-8 text: lines, delimited records (no quoting, the word
``null`` for missing values) and routed folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import format_record


def read_lines(spark: SparkSession, path: str, with_order: bool = False,
               line_sep: str | None = "\n") -> DataFrame:
    """One row per line of every file under ``path``: ``file_name, line``.

    Lines end at ``line_sep`` only (default ``\n``), so a carriage return
    before it stays part of the line; pass ``None`` to also end lines at
    ``\r`` and ``\r\n``.  With ``with_order``, adds ``seq``: a struct of
    file path, split start and a per-task increasing id, which sorts lines
    in file order.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    df = reader.text(path)
    cols = [F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")]
    if with_order:
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("seq")
        )
    return df.select(*cols)


def tag_by_file_name(file_name, tags: Sequence[str]) -> Column:
    """The first tag contained in ``file_name`` (case-sensitive), or null."""
    c = file_name if isinstance(file_name, Column) else F.col(file_name)
    expr = None
    for tag in tags:
        cond = c.contains(tag)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr if expr is not None else F.lit(None).cast("string")


def read_tagged(spark: SparkSession, path: str, tags: Sequence[str], with_order: bool = False) -> DataFrame:
    """Lines of a folder tagged by the first tag found in their file name."""
    lines = read_lines(spark, path, with_order=with_order)
    extra = ["seq"] if with_order else []
    return lines.select(tag_by_file_name("file_name", tags).alias("tag"), "file_name", "line", *extra)


def write_lines(df: DataFrame, line: str | Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row: one file per partition, UTF-8."""
    col = line if isinstance(line, Column) else F.col(line)
    df.select(col.alias("value")).write.mode(mode).text(path)


def write_delimited(
    df: DataFrame,
    cols: Sequence[str | Column],
    path: str,
    sep: str = "\t",
    null_text: str = "null",
    mode: str = "errorifexists",
) -> None:
    """Write ``cols`` joined by ``sep`` as text, with ``null_text`` for nulls, no quoting."""
    write_lines(df, format_record(cols, sep, null_text), path, mode)


def write_routed(
    df: DataFrame, route: str, line: str | Column, path: str, routes: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write lines into one UTF-8 text folder per route value.

    With ``routes``, each listed route gets the plain folder ``<path>/<route>``
    (written from ``df`` once per route, so persist ``df`` when it is costly);
    without, one job writes ``<path>/<route>=<value>`` folders for whatever
    values occur.  Either way each task only writes the routes it holds, so
    nothing collides however many tasks run.
    """
    col = line if isinstance(line, Column) else F.col(line)
    if routes is None:
        df.select(F.col(route), col.alias("value")).write.mode(mode).partitionBy(route).text(path)
        return
    for value in routes:
        df.where(F.col(route) == value).select(col.alias("value")).write.mode(mode).text(f"{path}/{value}")
