"""Product-catalog jobs against an external SQL database: a batch write
committed at once, a change feed applied as one merge, and key lookups.

When the session sets ``quarry.jdbc.url`` the jobs read and write that
database through ``quarry.sources.jdbc``.  Without one, the same plans run
against Parquet folders below the run folder, so the jobs can still be used
(and checked) on files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import joins
from quarry.plans._common import write_report
from quarry.plans._sql import CATALOG, VALID_ORDERS
from quarry.plans.orders import catalog, orders, products
from quarry.plans.traffic import flow_records, totals_per_phone
from quarry.session import run_folder
from quarry.sources import jdbc
from quarry.sources.tables import CATALOG_CHANGES, read_table

CHANGE_VALUES = ("pname", "price_cents")


def batch_write_table(spark: SparkSession, tables_dir: str, out: str | None = None,
                      url: str | None = None, table: str = "flow_totals") -> DataFrame:
    """Write the per-phone traffic totals into a SQL table, all rows committed together."""
    url = url or jdbc.jdbc_url(spark)
    totals = totals_per_phone(flow_records(spark, tables_dir))
    if url:
        jdbc.write_atomic(totals, url, table)
        return jdbc.read_table(spark, url, table)
    folder = run_folder(spark, "batch_write_table", out)
    # A file job commits its output folder once, at the end, so readers see all rows or none.
    totals.write.parquet(f"{folder}/{table}")
    return spark.read.parquet(f"{folder}/{table}")


def start_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog before changes: ``pid, pname, price_cents`` (price unknown)."""
    return catalog(products(spark, tables_dir)).select(
        "pid", "pname", F.lit(None).cast("bigint").alias("price_cents")
    )


def merged_catalog(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after applying, per pid, its change with the greatest
    change sequence: delete removes it, insert or update sets name and price
    (creating the row when absent); pids without changes keep their row."""
    last = jdbc.latest_changes(changes, ["pid"], "change_seq", CHANGE_VALUES).select(
        "pid", "op", F.col("pname").alias("_new_name"), F.col("price_cents").alias("_new_price")
    )
    both = start.join(last, "pid", "full")
    changed = F.col("op").isNotNull()
    return both.where(~changed | (F.col("op") != "delete")).select(
        "pid",
        F.when(changed, F.col("_new_name")).otherwise(F.col("pname")).alias("pname"),
        F.when(changed, F.col("_new_price")).otherwise(F.col("price_cents")).alias("price_cents"),
    )


def apply_changes_merge(spark: SparkSession, tables_dir: str, out: str | None = None,
                        url: str | None = None, table: str = "products") -> DataFrame:
    """Load the catalog, apply the change feed as one atomic merge and report
    the number of affected rows."""
    url = url or jdbc.jdbc_url(spark)
    folder = run_folder(spark, "apply_changes_merge", out)
    start = start_catalog(spark, tables_dir)
    changes = read_table(spark, tables_dir, CATALOG_CHANGES)
    if url:
        jdbc.write_atomic(start, url, table)
        affected = jdbc.apply_changes(changes, url, table, ["pid"], "change_seq", CHANGE_VALUES)
        write_report(spark, f"{folder}/report", {"affected": affected})
        return jdbc.read_table(spark, url, table)
    start.write.parquet(f"{folder}/start")
    saved_start = spark.read.parquet(f"{folder}/start")
    merged = merged_catalog(saved_start, changes)
    merged.write.parquet(f"{folder}/{table}")
    last = jdbc.latest_changes(changes, ["pid"], "change_seq", CHANGE_VALUES)
    affected = (
        last.join(saved_start.select("pid", F.lit(True).alias("_present")), "pid", "left")
        .where((F.col("op") != "delete") | F.col("_present").isNotNull())
        .count()
    )
    write_report(spark, f"{folder}/report", {"affected": affected})
    return spark.read.parquet(f"{folder}/{table}")


def keys_exist_lookup(spark: SparkSession, tables_dir: str, url: str | None = None,
                      table: str = "products") -> DataFrame:
    """For each distinct ordered pid, whether the product table has it."""
    url = url or jdbc.jdbc_url(spark)
    wanted = orders(spark, tables_dir).select("pid").distinct()
    if url:
        known = jdbc.read_table(spark, url, table).select("pid")
    else:
        known = catalog(products(spark, tables_dir)).select("pid")
    return joins.flag_exists(wanted, known, ["pid"]).select("pid", "found")


def last_value_lookup(spark: SparkSession, tables_dir: str, url: str | None = None,
                      table: str = "catalog_changes") -> DataFrame:
    """For each distinct ordered pid, the price of its last change; 0 when the
    price is null or the pid never changed."""
    url = url or jdbc.jdbc_url(spark)
    wanted = orders(spark, tables_dir).select("pid").distinct()
    if url:
        changes = jdbc.read_table(spark, url, table)
    else:
        changes = read_table(spark, tables_dir, CATALOG_CHANGES)
    found = joins.lookup_last(wanted, changes, ["pid"], "price_cents", "change_seq", default=0)
    return found.select("pid", F.col("value").cast("bigint").alias("value"))


# --- DuckDB statements of the results (used as test oracles) -----------------

KEYS_EXIST_LOOKUP_SQL = f"""
SELECT o.pid, c.pid IS NOT NULL AS found
FROM (SELECT DISTINCT pid FROM ({VALID_ORDERS})) o LEFT JOIN ({CATALOG}) c ON o.pid = c.pid
"""

LAST_VALUE_LOOKUP_SQL = f"""
SELECT o.pid, CAST(coalesce(l.value, 0) AS BIGINT) AS value
FROM (SELECT DISTINCT pid FROM ({VALID_ORDERS})) o
LEFT JOIN (SELECT pid, arg_max_null(price_cents, change_seq) AS value FROM catalog_changes GROUP BY pid) l
  ON o.pid = l.pid
"""
