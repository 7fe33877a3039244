from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("quarry")


def write_report(spark: SparkSession, path: str, values: dict) -> None:
    """Write a one-row JSON report (counts and other small facts of a run)."""
    spark.createDataFrame([(json.dumps(values, sort_keys=True),)], "value string").coalesce(
        1
    ).write.mode("overwrite").text(path)
    log.info("report %s: %s", path, values)


def temp_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a session temporary view and return the name."""
    df.createOrReplaceTempView(name)
    return name


def quoted(column: str) -> str:
    """A column's name as SQL text."""
    return "`" + column.replace("`", "``") + "`"
