"""The streaming jobs: cleaning the access log, hits per hour, word counts,
site hits, traffic totals, live cluster members and message ingestion.

Each job takes ``out`` (sink folder) and ``checkpoint`` (progress folder).
Re-running a job with the same two folders after a stop, or after new
input files arrive, continues from the stored progress.  Without them,
each run gets fresh folders below the session's output root and so
processes the whole input.  Every job returns the sink's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions import field_at, log_hour
from quarry.operators.parse import json_long_member, json_object, json_string_member, valid_flow, valid_hits
from quarry.plans.access_log import clean_log, log_fields
from quarry.plans.site_hits import OWN_HOST
from quarry.plans.words import tokens
from quarry.session import run_folder
from quarry.sources.messages import RECORD_COLUMNS, configured_source, stream_records
from quarry.sources.tables import (
    ACCESS_LOG,
    FLOW,
    MESSAGES,
    NODE_EVENTS,
    SITE_HITS,
    WORDS,
)
from quarry.streaming.io import (
    append_files,
    latest_view,
    path_exists,
    run,
    snapshot_changes,
    state_on_disk,
    table_stream,
    write_changes,
)

SNAPSHOT_EVERY = 100  # batches of changes folded into a snapshot after a run


def _current(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: StructType) -> DataFrame:
    """The aggregate's current rows, folding old change batches into a
    snapshot first when enough have accumulated."""
    snapshot_changes(spark, sink, keys, values, schema, every=SNAPSHOT_EVERY)
    return latest_view(spark, sink, keys, values, schema)


def _folders(spark: SparkSession, job: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_folder(spark, job) if out is None or checkpoint is None else None
    return out or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def streaming_clean_access_log(spark: SparkSession, tables_dir: str, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Append each well-formed log line once to a text sink (the line as is)
    and to a Parquet sink keeping its line id."""
    sink, ckpt = _folders(spark, "streaming_clean_access_log", out, checkpoint)
    stream = table_stream(spark, tables_dir, ACCESS_LOG, max_files_per_trigger)
    kept = clean_log(stream.select("line_id", "line"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select("line").write.mode("overwrite").text(f"{sink}/text/batch_id={batch_id}")
            batch.write.mode("overwrite").parquet(f"{sink}/rows/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = kept.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
    run(writer, trigger)
    return _read_sink(spark, f"{sink}/rows", "line_id bigint, line string").select("line_id", "line")


def streaming_hourly_hits(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Running requests per two-digit hour (null hour for invalid times)."""
    sink, ckpt = _folders(spark, "streaming_hourly_hits", out, checkpoint)
    stream = log_fields(table_stream(spark, tables_dir, ACCESS_LOG, max_files_per_trigger).select("line"))
    counts = stream.groupBy(log_hour(field_at("_f", 3)).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    write_changes(counts, sink, ckpt, trigger)
    schema = StructType([StructField("hour", StringType()), StructField("n", LongType())])
    return _current(spark, sink, ["hour"], ["n"], schema)


def streaming_word_count(spark: SparkSession, tables_dir: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Running occurrences of every word of the text lines."""
    sink, ckpt = _folders(spark, "streaming_word_count", out, checkpoint)
    stream = table_stream(spark, tables_dir, WORDS, max_files_per_trigger).select("line")
    counts = tokens(stream).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    write_changes(counts, sink, ckpt, trigger)
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])
    return _current(spark, sink, ["word"], ["n"], schema)


def streaming_site_hits(spark: SparkSession, tables_dir: str, out: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None, own_host: str = OWN_HOST) -> DataFrame:
    """Running hit sums per site, each with its route (``self`` or ``other``)."""
    sink, ckpt = _folders(spark, "streaming_site_hits", out, checkpoint)
    stream = table_stream(spark, tables_dir, SITE_HITS, max_files_per_trigger).select("line_id", "line")
    sums = valid_hits(stream).groupBy("site").agg(F.try_sum("hits").alias("hits"))
    write_changes(sums, sink, ckpt, trigger)
    schema = StructType([StructField("site", StringType()), StructField("hits", LongType())])
    view = _current(spark, sink, ["site"], ["hits"], schema)
    route = F.when(F.col("site").contains(own_host), F.lit("self")).otherwise(F.lit("other"))
    return view.select(route.alias("route"), "site", "hits")


def streaming_flow_totals(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Running per-phone upload and download sums and their total."""
    sink, ckpt = _folders(spark, "streaming_flow_totals", out, checkpoint)
    stream = table_stream(spark, tables_dir, FLOW, max_files_per_trigger).select("line_id", "line")
    sums = valid_flow(stream).groupBy("phone").agg(
        F.try_sum("up").alias("up"), F.try_sum("down").alias("down")
    )
    write_changes(sums, sink, ckpt, trigger)
    schema = StructType(
        [StructField("phone", StringType()), StructField("up", LongType()), StructField("down", LongType())]
    )
    view = _current(spark, sink, ["phone"], ["up", "down"], schema)
    return view.withColumn("total", F.try_add("up", "down"))


def live_members(spark: SparkSession, tables_dir: str, out: str | None = None,
                 checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                 trigger: dict | None = None) -> DataFrame:
    """The registered servers: nodes whose latest change (greatest event
    sequence) is ``up``.

    The stream keeps one state row per node with its latest change; every
    change, ``down`` included, reaches the sink, so a node that leaves is
    removed from the view instead of lingering.
    """
    sink, ckpt = _folders(spark, "live_members", out, checkpoint)
    stream = table_stream(spark, tables_dir, NODE_EVENTS, max_files_per_trigger)
    latest = stream.groupBy("node").agg(
        F.max_by(F.struct("state", "host"), "event_seq").alias("_last"),
        F.max("event_seq").alias("event_seq"),
    ).select("node", "_last.state", "_last.host", "event_seq")
    write_changes(latest, sink, ckpt, trigger)
    schema = StructType(
        [
            StructField("node", StringType()), StructField("state", StringType()),
            StructField("host", StringType()), StructField("event_seq", LongType()),
        ]
    )
    view = _current(spark, sink, ["node"], ["state", "host", "event_seq"], schema)
    return view.where(F.col("state") == "up").select("node", "host")


def message_stream(spark: SparkSession, tables_dir: str, topics: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New message records: of the broker's topics when one is configured, else of the table."""
    source = configured_source(spark, topics)
    if source:
        return stream_records(spark, source)
    return table_stream(spark, tables_dir, MESSAGES, max_files_per_trigger).select(*RECORD_COLUMNS)


def streaming_event_totals(spark: SparkSession, tables_dir: str, out: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Running number and summed amount of events per hour of event time, topic and type.

    Redelivered records are recognised by their position in the log, which the
    stream's state keeps, so the result depends neither on the order of arrival nor on
    restarts.  Nothing is too late to count, hence no watermark ends that memory; it
    lies on disk, in RocksDB, beside each task.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sink, ckpt = _folders(spark, "streaming_event_totals", out, checkpoint)
    body = message_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).withColumn("_body", json_object("value"))
    events = body.select("topic", "partition", "offset", "timestamp", json_string_member(F.col("_body"), "event").alias("event"),
                         json_long_member(F.col("_body"), "amount").alias("amount")).where("event IS NOT NULL AND amount IS NOT NULL")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    totals = events.dropDuplicates(["topic", "partition", "offset"]).groupBy(hour.alias("hour"), "topic", "event").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("decimal(28,0)")).alias("amount"))
    with state_on_disk(spark):
        write_changes(totals, sink, ckpt, trigger)
    schema = StructType.fromDDL("hour timestamp, topic string, event string, records bigint, amount decimal(38,0)")
    return _current(spark, sink, ["hour", "topic", "event"], ["records", "amount"], schema)


def stream_message_values(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None, topic: str = "app-events",
                          trigger: dict | None = None) -> DataFrame:
    """Each value of one topic as it arrives, in micro-batches every 3 seconds."""
    sink, ckpt = _folders(spark, "stream_message_values", out, checkpoint)
    stream = message_stream(spark, tables_dir, topic)
    values = stream.where(F.col("topic") == topic).select("partition", "offset", "value")
    append_files(values, sink, ckpt, trigger=trigger or {"processingTime": "3 seconds"})
    return _read_sink(spark, sink, "partition int, offset bigint, value string")


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, out: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Ingest every message record into a table folder; a restart resumes
    from the stored positions, so each record lands exactly as often as it
    occurs in the input."""
    sink, ckpt = _folders(spark, "resume_ingest_after_stop", out, checkpoint)
    stream = message_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    append_files(stream, sink, ckpt, trigger=trigger)
    return _read_sink(
        spark, sink,
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    ).select("topic", "partition", "offset", "key", "value", "timestamp")


def _read_sink(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.parquet(path)
