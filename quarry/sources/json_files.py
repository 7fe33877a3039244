"""JSON files: one object per line, or whole-file documents.

``read_json`` infers a schema unless one is given; give one in production,
as inference costs an extra pass over the data.  Unreadable lines are kept
in ``_corrupt_record`` (PERMISSIVE mode) so a job can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = False, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Rows of the JSON objects under ``path``.

    ``multi_line`` reads each file as one JSON document (an object spread
    over several lines, or an array of objects).
    """
    reader = (
        spark.read.option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
