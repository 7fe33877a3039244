"""Message-log jobs over records in the broker's schema
(``key, value, topic, partition, offset, timestamp``).

A record is identified by ``(topic, partition, offset)``; a redelivered copy
is an identical row.  The log can come from a Kafka topic (when a bootstrap
address is configured) or from a table of records; every job below is the
same plan either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.plans._common import write_report
from quarry.plans.orders import orders
from quarry.session import run_folder
from quarry.sources import messages as msg
from quarry.sources.tables import MESSAGES, SENDS, read_table

RECORD_ID = ("topic", "partition", "offset")


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message records, in the broker's record schema."""
    return read_table(spark, tables_dir, MESSAGES).select(*msg.RECORD_COLUMNS)


def consume_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every topic from the earliest position, copies included.

    Read from the broker when one is configured, else from the table.
    """
    records = msg.consume_records(spark, msg.configured_source(spark) or message_log(spark, tables_dir))
    return records.select("topic", "partition", "offset", "key", "value")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record id.

    Copies are identical rows, so a distinct over all columns is the same as
    a distinct over the id; it is a hash aggregation with no per-column
    buffers, de-duplicated inside every task before the shuffle.
    """
    return message_log(spark, tables_dir).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    ).distinct()


def stamp_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value becomes ``<epoch ms>,<value>`` with the record's own timestamp as the clock."""
    stamped = msg.stamp(message_log(spark, tables_dir))
    return stamped.select("topic", "partition", "offset", "key", "value")


def delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends with a value (success) and without (error), copies counted each time."""
    return msg.delivery_counts(message_log(spark, tables_dir), F.col("value").isNotNull())


def broker_ack_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends the broker acknowledged and sends that failed.

    An acknowledgement carries the record's offset; each send counts."""
    return msg.delivery_counts(read_table(spark, tables_dir, SENDS), F.col("offset").isNotNull())


def undelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages none of whose sends was acknowledged, with the number of sends
    and the content of the last one, so that they can be sent again."""
    content = ["topic", "key", "value", "error"]
    messages = read_table(spark, tables_dir, SENDS).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("sends"), F.count("offset").alias("acknowledged"),
        F.max_by(F.struct(*content), "send_id").alias("last"))
    return messages.where("acknowledged = 0").select("message_id", "sends", *[f"last.{c}" for c in content])


def intercepted_publish(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Send every record through an ordered chain: stamp the value, then count
    outcomes, then publish.  The counts are observed during the send itself."""
    folder = run_folder(spark, "intercepted_publish", out)
    seen = Observation("intercepted_publish")
    steps: Sequence[Callable[[DataFrame], DataFrame]] = [
        lambda df: msg.stamp(df, keep_outcome=True),
        lambda df: msg.count_outcomes(df, seen),
    ]
    sent = msg.intercept(message_log(spark, tables_dir), steps)
    sink = msg.resolve_sink(spark, f"{folder}/topic")
    published = msg.publish(sent.select("topic", "partition", "key", "value"), sink)
    write_report(spark, f"{folder}/counts", dict(seen.get))
    return published.select("topic", "partition", "key", "value")


def publish_table_messages(spark: SparkSession, tables_dir: str, out: str | None = None,
                           topic: str = "orders") -> DataFrame:
    """Publish each valid order line as a keyed text message: key is the order
    id, value the three fields joined by tabs (amount as written)."""
    folder = run_folder(spark, "publish_table_messages", out)
    o = orders(spark, tables_dir)
    messages = o.select(
        F.lit(topic).alias("topic"),
        F.col("id").alias("key"),
        F.concat_ws("\t", "id", "pid", "amount_text").alias("value"),
    )
    sink = msg.resolve_sink(spark, f"{folder}/topic")
    return msg.publish(messages, sink).select("topic", "key", "value")


def latest_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a compacted topic keeps: per (topic, key), the record with the
    greatest timestamp, then offset, then partition; null keys are skipped."""
    records = message_log(spark, tables_dir).where(F.col("key").isNotNull())
    order = F.struct("timestamp", "offset", "partition")
    latest = records.groupBy("topic", "key").agg(
        F.max_by(F.struct("value", "timestamp"), order).alias("_r")
    )
    return latest.select("topic", "key", "_r.value", "_r.timestamp")


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, copies.

    Two hash aggregations: copies fold into one row per record id (with its
    count), then records fold into one row per partition.
    """
    per_record = message_log(spark, tables_dir).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    summary = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_rows").alias("_rows"),
    )
    return summary.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("copies"),
    )


def messages_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per (topic, key); a null key is one group per topic."""
    per_record = message_log(spark, tables_dir).select("topic", "key", "partition", "offset").distinct()
    return per_record.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


# --- DuckDB statements of the results (used as test oracles) -----------------

CONSUME_FROM_EARLIEST_SQL = 'SELECT topic, "partition", "offset", key, value FROM broker_messages'

# Times come back as naive UTC timestamps, as Spark returns them.
INGESTED_RECORDS_SQL = """
SELECT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp" FROM broker_messages
"""

DEDUP_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp"
FROM broker_messages
"""

STAMP_MESSAGES_SQL = """
SELECT topic, "partition", "offset", key,
       CAST(epoch_ms("timestamp") AS VARCHAR) || ',' || coalesce(value, 'null') AS value
FROM broker_messages
"""

DELIVERY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE value IS NOT NULL) AS success, count(*) FILTER (WHERE value IS NULL) AS error
FROM broker_messages
"""

LATEST_VALUE_PER_KEY_SQL = """
SELECT topic, key, value, timezone('UTC', "timestamp") AS "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS rn
  FROM broker_messages WHERE key IS NOT NULL
) WHERE rn = 1
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM broker_messages GROUP BY topic, "partition"
"""

MESSAGES_PER_KEY_SQL = """
SELECT topic, key, count(DISTINCT ("partition", "offset")) AS records FROM broker_messages GROUP BY topic, key
"""

BROKER_ACK_COUNTS_SQL = """
SELECT count("offset") AS success, count(*) - count("offset") AS error FROM send_results
"""

UNDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS sends, arg_max({'v': topic}, send_id).v AS topic, arg_max({'v': key}, send_id).v AS key,
       arg_max({'v': value}, send_id).v AS value, arg_max({'v': error}, send_id).v AS error
FROM send_results GROUP BY message_id HAVING count("offset") = 0
"""
