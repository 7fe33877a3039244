"""Message operators: stamping, counting, interceptor chains, publishing,
and the membership view, on small hand-made records."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from quarry.plans import messages
from quarry.sources import messages as msg
from quarry.streaming import jobs
from quarry.streaming.io import latest_view, write_changes

UTC = dt.timezone.utc


def records(spark, values):
    rows = [
        (None if i % 2 else f"k{i}", v, "t", 0, i, dt.datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")


def test_stamp_with_a_clock(spark):
    df = records(spark, ["x", None, ""])
    stamped = msg.stamp(df, clock=F.timestamp_millis(F.lit(1000)))
    assert [r.value for r in stamped.orderBy("offset").collect()] == ["1000,x", "1000,null", "1000,"]


def test_delivery_counts(spark):
    row = msg.delivery_counts(records(spark, ["x", None, ""]), F.col("value").isNotNull()).first()
    assert (row.success, row.error) == (2, 1)


def test_chain_stamps_then_counts_during_the_send(spark, scratch_dir):
    seen = Observation("chain")
    sent = msg.intercept(
        records(spark, ["a", None, "b"]),
        [lambda d: msg.stamp(d, keep_outcome=True), lambda d: msg.count_outcomes(d, seen)],
    )
    published = msg.publish(sent.select("topic", "partition", "key", "value"), msg.FolderSink(scratch_dir + "/topic"))
    assert sorted(r.value for r in published.collect()) == ["1000,a", "1000,b", "1000,null"]
    assert seen.get == {"success": 2, "error": 1}


def test_consume_from_a_table_keeps_copies(spark):
    df = records(spark, ["a", "a"]).unionByName(records(spark, ["a"]))
    assert msg.consume_records(spark, df).count() == 3


def test_publish_a_stream_once(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    records(spark, ["a", "b"]).write.parquet(src)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).parquet(src)
    sink = msg.FolderSink(f"{scratch_dir}/out")
    for _ in range(2):  # a rerun with the same checkpoint sends nothing twice
        msg.publish_stream(stream, sink, f"{scratch_dir}/ckpt").awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(sink.path).collect()) == ["a", "b"]


def test_membership_view_drops_departed_nodes(spark, scratch_dir):
    src = f"{scratch_dir}/events"
    spark.createDataFrame(
        [(1, "a", "up", "h1"), (2, "b", "up", "h2"), (3, "a", "down", "h1")],
        "event_seq bigint, node string, state string, host string",
    ).write.parquet(src)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
    latest = stream.groupBy("node").agg(F.max_by(F.struct("state", "host"), "event_seq").alias("s")).select(
        "node", "s.state", "s.host")
    write_changes(latest, f"{scratch_dir}/changes", f"{scratch_dir}/ckpt")
    view = latest_view(spark, f"{scratch_dir}/changes", ["node"], ["state", "host"], latest.schema)
    assert [(r.node, r.host) for r in view.where("state = 'up'").collect()] == [("b", "h2")]


def test_kafka_paths_go_to_the_kafka_source_and_sink(spark):
    import pytest

    # No broker or connector here: each call must reach Spark's "kafka" data source and fail there.
    source = msg.KafkaSource("localhost:9", "t")
    for call in (
        lambda: msg.consume_records(spark, source),
        lambda: msg.stream_records(spark, source),
        lambda: msg.publish(records(spark, ["a"]).select("topic", "key", "value"), msg.KafkaSink("localhost:9")),
    ):
        with pytest.raises(Exception, match="(?i)kafka"):
            call()


def test_sink_choice_follows_the_session(spark):
    assert msg.resolve_sink(spark, "/x") == msg.FolderSink("/x")
    spark.conf.set(msg.BOOTSTRAP_CONF, "broker:9092")
    try:
        assert msg.resolve_sink(spark, "/x") == msg.KafkaSink("broker:9092")
    finally:
        spark.conf.unset(msg.BOOTSTRAP_CONF)


def test_jobs_read_the_broker_when_one_is_configured(spark, monkeypatch, scratch_dir):
    """A folder of made-up records stands in for the broker; the table folder does not exist."""
    records(spark, ['{"event":"a","amount":2}', "x"]).write.parquet(f"{scratch_dir}/broker")
    table, asked = spark.read.parquet(f"{scratch_dir}/broker"), []
    monkeypatch.setattr(jobs, "stream_records", lambda spark, source: asked.append(source) or spark.readStream.schema(
        table.schema).parquet(f"{scratch_dir}/broker"))
    monkeypatch.setattr(msg, "consume_records", lambda spark, source: asked.append(source) or table)
    monkeypatch.setattr(messages, "message_log", lambda *_: None)
    spark.conf.set(msg.BOOTSTRAP_CONF, "broker:9092")
    try:
        assert jobs.stream_message_values(spark, "/none", topic="t").count() == 2
        assert [(r.event, r.records, r.amount) for r in jobs.streaming_event_totals(spark, "/none").collect()] == [("a", 1, 2)]
        spark.conf.set(msg.TOPICS_CONF, "t,u")
        assert jobs.resume_ingest_after_stop(spark, "/none").count() == messages.consume_from_earliest(spark, "/none").count() == 2
    finally:
        spark.conf.unset(msg.BOOTSTRAP_CONF)
        spark.conf.unset(msg.TOPICS_CONF)
    assert [s.topics for s in asked] == ["t", None, "t,u", "t,u"] and {s.starting_offsets for s in asked} == {"earliest"}
