"""Message logs in the broker's record schema, and where messages are sent.

Jobs read the broker's topics when the session sets ``quarry.kafka.bootstrap.servers``,
and the table of records otherwise.  A *source* is either a Kafka topic set (read with Spark's Kafka connector)
or any DataFrame already in the record schema, such as a table of records.
A *sink* is either a Kafka cluster (``acks=all``: every in-sync replica
must acknowledge, and a failed send fails the task) or a folder that keeps
the sent records as Parquet, partitioned by topic.  Jobs pick the Kafka sink
when the session sets ``quarry.kafka.bootstrap.servers``.

Interceptors are DataFrame steps applied in order before the send: a
stamping step rewrites values and a counting step observes outcomes as
the send runs, so no extra pass over the data is needed for the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
BOOTSTRAP_CONF = "quarry.kafka.bootstrap.servers"
TOPICS_CONF = "quarry.kafka.topics"
OUTCOME = "_sent_ok"


@dataclass(frozen=True)
class KafkaSink:
    bootstrap_servers: str
    acks: str = "all"


@dataclass(frozen=True)
class FolderSink:
    path: str


@dataclass(frozen=True)
class KafkaSource:
    bootstrap_servers: str
    topics: str | None = None  # comma-separated; None for every topic
    starting_offsets: str = "earliest"


def resolve_sink(spark: SparkSession, folder: str) -> KafkaSink | FolderSink:
    """Kafka when a bootstrap address is configured, else the given folder."""
    servers = spark.conf.get(BOOTSTRAP_CONF, None)
    return KafkaSink(servers) if servers else FolderSink(folder)


def configured_source(spark: SparkSession, topics: str | None = None) -> KafkaSource | None:
    """The broker's topics when a bootstrap address is configured, else None.

    ``topics`` are those a job needs; by default the ones in ``quarry.kafka.topics``, or all.
    """
    servers = spark.conf.get(BOOTSTRAP_CONF, None)
    return KafkaSource(servers, topics or spark.conf.get(TOPICS_CONF, None)) if servers else None


def _subscription(source: KafkaSource) -> tuple[str, str]:
    return ("subscribe", source.topics) if source.topics else ("subscribePattern", ".*")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def consume_records(spark: SparkSession, source: KafkaSource | DataFrame) -> DataFrame:
    """Every record from the earliest position (no stored position), as text."""
    if isinstance(source, DataFrame):
        return source.select(*RECORD_COLUMNS)
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", source.bootstrap_servers)
        .option(*_subscription(source))
        .option("startingOffsets", source.starting_offsets)
        .load()
    )
    return _from_kafka(raw)


def stream_records(spark: SparkSession, source: KafkaSource, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of Kafka records; the query's checkpoint stores the
    consumed offsets, so a restarted query resumes where it stopped."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source.bootstrap_servers)
        .option(*_subscription(source))
        .option("startingOffsets", source.starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _from_kafka(reader.load())


def stamp(df: DataFrame, clock: Column | None = None, keep_outcome: bool = False) -> DataFrame:
    """Value becomes ``<epoch milliseconds>,<value>``; a null value is written
    as ``null``.  ``clock`` defaults to the record's timestamp column.

    With ``keep_outcome``, adds ``_sent_ok`` (the original value was not
    null) for a later counting step.
    """
    clock = F.col("timestamp") if clock is None else clock
    if keep_outcome:
        df = df.withColumn(OUTCOME, F.col("value").isNotNull())
    stamped = F.concat(
        F.unix_millis(clock).cast("string"), F.lit(","), F.coalesce(F.col("value"), F.lit("null"))
    )
    return df.withColumn("value", stamped)


def count_outcomes(df: DataFrame, observation: Observation, ok: Column | None = None) -> DataFrame:
    """Observe ``success`` and ``error`` counts as the frame is consumed."""
    ok = F.col(OUTCOME) if ok is None else ok
    return df.observe(
        observation,
        F.count_if(ok).alias("success"),
        F.count_if(~ok).alias("error"),
    )


def delivery_counts(df: DataFrame, ok: Column) -> DataFrame:
    """One row: ``success`` (rows where ``ok``) and ``error`` (the rest)."""
    return df.agg(
        F.count_if(ok).alias("success"),
        F.count_if(~ok | ok.isNull()).alias("error"),
    )


def intercept(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply interceptor steps in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def publish_stream(stream: DataFrame, sink: KafkaSink | FolderSink, checkpoint: str,
                   trigger: dict | None = None):
    """Continuously send a streaming frame's ``topic, key, value`` rows.

    The checkpoint records which input has been sent, so a restarted query
    neither skips nor (for the folder sink) repeats messages; Kafka delivery
    on restart is at least once.
    """
    cols = [c for c in ("topic", "key", "value", "partition") if c in stream.columns]
    writer = stream.select(*cols).writeStream.option("checkpointLocation", checkpoint)
    if isinstance(sink, KafkaSink):
        writer = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("kafka.acks", sink.acks)
        )
    else:
        writer = writer.format("parquet").option("path", sink.path).partitionBy("topic")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def publish(df: DataFrame, sink: KafkaSink | FolderSink) -> DataFrame:
    """Send ``topic, key, value`` (plus ``partition`` when present) and return
    what was sent.  A failed send fails the job."""
    if isinstance(sink, KafkaSink):
        cols = [c for c in ("topic", "key", "value", "partition") if c in df.columns]
        (
            df.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("kafka.acks", sink.acks)
            .save()
        )
        return df
    df.write.partitionBy("topic").parquet(sink.path)
    # With the schema given, a topic named like a number stays text.
    return df.sparkSession.read.schema(df.schema).parquet(sink.path).select(df.columns)
