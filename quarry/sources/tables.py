"""Named tables under a folder: a Parquet dataset ``<name>.parquet`` each, or a folder
``<name>`` of text files.

A line table has ``line_id``, ``file_name`` and ``line`` in either form, so every
job over lines runs on the text files themselves as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.text_files import read_lines

ACCESS_LOG = "access_log_lines"
FLOW = "flow_lines"
ORDERS = "order_file_lines"
PRODUCTS = "product_file_lines"
SITE_HITS = "site_hit_lines"
WORDS = "word_lines"
PEOPLE = "person_json"
MESSAGES = "broker_messages"
SENDS = "send_results"
NODE_EVENTS = "node_events"
CATALOG_CHANGES = "catalog_changes"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``.

    Without a Parquet dataset of that name, the lines of the text files in the
    folder ``name``.  Their ``line_id`` is unique within one reading; it ascends along
    the part of a file that one task reads, but not from file to file.
    """
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    lines = read_lines(spark, f"{tables_dir.rstrip('/')}/{name}")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line")


def from_rows(spark: SparkSession, rows: Iterable, names: Sequence[str], slices: int | None = None) -> DataFrame:
    """A table from a small local collection of tuples, with named columns.

    Meant for parameters and lookup lists built on Spark's driver; data that
    grows with the input belongs in files read by ``read_table``.
    """
    df = spark.createDataFrame(list(rows)).toDF(*names)
    return df.repartition(slices) if slices else df
