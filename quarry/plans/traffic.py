"""Subscriber traffic jobs: parsing, per-phone reports (last record and
sums), phone-prefix buckets, sorted bucket outputs and rankings.

Five hot phones carry a large share of the records; every per-phone report
is a ``groupBy`` whose partial aggregation folds a hot phone into one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import prefix_bucket, utf16_sort_key
from quarry.operators import keyed, layout, ordering
from quarry.operators.parse import parse_flow, rejected, valid, valid_flow
from quarry.plans._sql import VALID_FLOW
from quarry.session import run_folder
from quarry.sources.tables import FLOW, read_table
from quarry.sources.text_files import write_delimited

REPORT_COLUMNS = ("phone", "up", "down", "total")
BUCKETS = range(5)  # prefix buckets 0..4, one output each


def flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid traffic records: ``line_id, phone, up, down, total``."""
    return valid_flow(read_table(spark, tables_dir, FLOW).select("line_id", "line"))


def last_per_phone(records: DataFrame) -> DataFrame:
    """Up, down and total of each phone's record with the greatest line id."""
    last = keyed.latest_per_key(records, ["phone"], "line_id", ["up", "down"])
    return last.withColumn("total", F.try_add("up", "down")).select(*REPORT_COLUMNS)


def totals_per_phone(records: DataFrame) -> DataFrame:
    """Summed up and down per phone, and their sum."""
    # A sum beyond the 64-bit range gives null for that phone instead of failing the job.
    sums = records.groupBy("phone").agg(F.try_sum("up").alias("up"), F.try_sum("down").alias("down"))
    return sums.withColumn("total", F.try_add("up", "down")).select(*REPORT_COLUMNS)


def with_bucket(df: DataFrame) -> DataFrame:
    """Adds ``bucket``: 136→1, 137→2, 138→3, 139→4, anything else 0."""
    return df.withColumn("bucket", prefix_bucket("phone"))


def _write_report(df: DataFrame, path: str) -> None:
    write_delimited(df, list(REPORT_COLUMNS), path, sep="\t")


def parse_flow_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed traffic records; unparsable lines go to a quarantine table."""
    folder = run_folder(spark, "parse_flow_records", out)
    parsed = parse_flow(read_table(spark, tables_dir, FLOW).select("line_id", "line"))
    rejected(parsed, FLOW).write.parquet(f"{folder}/quarantine")
    return valid(parsed).select("line_id", "phone", "up", "down", "total")


def flow_last_per_phone(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per phone, the volumes of its last record (the last record replaces
    earlier ones; nothing is added), written as ``phone<TAB>up<TAB>down<TAB>total``."""
    folder = run_folder(spark, "flow_last_per_phone", out)
    report = layout.save_table(last_per_phone(flow_records(spark, tables_dir)), f"{folder}/rows")
    _write_report(report, f"{folder}/report")
    return report


def flow_totals_per_phone(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per phone, summed volumes over all its records, written as tab-separated text."""
    folder = run_folder(spark, "flow_totals_per_phone", out)
    report = layout.save_table(totals_per_phone(flow_records(spark, tables_dir)), f"{folder}/rows")
    _write_report(report, f"{folder}/report")
    return report


def flow_by_prefix_outputs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The last-record report split into one output per prefix bucket, each
    sorted by phone (UTF-16 order).

    Rows are range-partitioned on (bucket, phone) and sorted within
    partitions, so each bucket folder's files, in name order, are sorted,
    and a large bucket is written by many tasks instead of one.
    """
    folder = run_folder(spark, "flow_by_prefix_outputs", out)
    report = with_bucket(last_per_phone(flow_records(spark, tables_dir)))
    layout.write_sorted_buckets(report, "bucket", [utf16_sort_key("phone")], f"{folder}/buckets", buckets=BUCKETS)
    saved = spark.read.parquet(f"{folder}/buckets")
    return saved.select(F.col("bucket").cast("int").alias("bucket"), *REPORT_COLUMNS)


def flow_sorted_in_buckets(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every valid record in its prefix bucket's output, by total descending."""
    folder = run_folder(spark, "flow_sorted_in_buckets", out)
    records = with_bucket(flow_records(spark, tables_dir))
    # line_id breaks ties so that many equal totals still spread over several ranges.
    order = [F.col("total").desc(), F.col("line_id")]
    layout.write_sorted_buckets(records, "bucket", order, f"{folder}/buckets", buckets=BUCKETS)
    saved = spark.read.parquet(f"{folder}/buckets")
    return saved.select(
        F.col("bucket").cast("int").alias("bucket"), "line_id", "phone", "up", "down", "total"
    )


def top_subscribers_by_traffic(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` phones with the largest summed traffic, ties by phone."""
    totals = totals_per_phone(flow_records(spark, tables_dir))
    best = ordering.top_n(totals, n, [F.col("total").desc(), utf16_sort_key("phone")])
    return best.select(F.col("rank").cast("int").alias("rank"), "phone", "total")


def phone_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct phones and summed traffic per prefix bucket.

    The sum is null when it, or the total of any record, exceeds the 64-bit range.
    """
    records = with_bucket(flow_records(spark, tables_dir))
    return records.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("phone").alias("phones"),
        F.when(F.count_if(F.col("total").isNull()) == 0, F.try_sum("total")).alias("total"),
    )


def shared_flow_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse once, keep the records, and feed both per-phone reports from them.

    The parsed records are persisted and read by both report branches; each
    report is written, and the returned rows join the two saved reports.
    """
    folder = run_folder(spark, "shared_flow_reports", out)
    records = layout.persist_shared(flow_records(spark, tables_dir))
    try:
        layout.save_table(last_per_phone(records), f"{folder}/last")
        layout.save_table(totals_per_phone(records), f"{folder}/totals")
    finally:
        records.unpersist()
    last = spark.read.parquet(f"{folder}/last").select("phone", F.col("total").alias("last_total"))
    sums = spark.read.parquet(f"{folder}/totals").select("phone", F.col("total").alias("sum_total"))
    return last.join(sums, "phone", "full").select("phone", "last_total", "sum_total")


# --- DuckDB statements of the results (used as test oracles) -----------------

PARSE_FLOW_RECORDS_SQL = VALID_FLOW

FLOW_TOTALS_PER_PHONE_SQL = f"""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({VALID_FLOW}) GROUP BY phone
"""

FLOW_LAST_PER_PHONE_SQL = f"""
SELECT phone, arg_max(up, line_id) AS up, arg_max(down, line_id) AS down,
       arg_max(up, line_id) + arg_max(down, line_id) AS total
FROM ({VALID_FLOW}) GROUP BY phone
"""

PHONE_BUCKET_COUNTS_SQL = f"""
SELECT CASE WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '136' THEN 1
            WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '137' THEN 2
            WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '138' THEN 3
            WHEN length(phone) >= 3 AND substr(phone, 1, 3) = '139' THEN 4
            ELSE 0 END AS bucket,
       count(*) AS records, count(DISTINCT phone) AS phones, CAST(sum(total) AS BIGINT) AS total
FROM ({VALID_FLOW}) GROUP BY 1
"""
