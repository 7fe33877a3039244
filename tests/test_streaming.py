"""Streaming jobs: the final result equals the batch statement, also when
the job stops after part of the input and restarts on the same checkpoint."""

import os
import time

import pyarrow.parquet as pq
import pytest

from quarry.streaming import jobs
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import tables

os.environ["TZ"] = "UTC"
time.tzset()


def split_table(source_dir: str, name: str, target_dir: str, parts: int) -> list[str]:
    """Write the table's rows as ``parts`` files in a folder; return the file paths."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    folder = f"{target_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_run(job, source, name, scratch, parts=4, first=2, **kwargs):
    """Run ``job`` on the first files only, then add the rest and run again."""
    staging, live = f"{scratch}/staging", f"{scratch}/live"
    paths = split_table(source, name, staging, parts)
    os.makedirs(f"{live}/{name}.parquet")
    for p in paths[:first]:
        os.link(p, p.replace(staging, live))
    sink, ckpt = f"{scratch}/sink", f"{scratch}/checkpoint"
    job(spark_session(), live, out=sink, checkpoint=ckpt, **kwargs).collect()
    for p in paths[first:]:
        os.link(p, p.replace(staging, live))
    return job(spark_session(), live, out=sink, checkpoint=ckpt, **kwargs)


_SESSION = {}


def spark_session():
    return _SESSION["spark"]


@pytest.fixture(autouse=True)
def _keep_session(spark):
    _SESSION["spark"] = spark


CASES = {
    "streaming_clean_access_log": (jobs.streaming_clean_access_log, "access_log_lines", brute.clean_access_log),
    "streaming_hourly_hits": (jobs.streaming_hourly_hits, "access_log_lines", brute.hourly_hits),
    "streaming_word_count": (
        jobs.streaming_word_count, "word_lines", lambda d: list(brute.word_counts(d).items())
    ),
    "streaming_site_hits": (jobs.streaming_site_hits, "site_hit_lines", brute.site_hits_routed),
    "streaming_flow_totals": (jobs.streaming_flow_totals, "flow_lines", brute.flow_totals_per_phone),
    "live_members": (jobs.live_members, "node_events", brute.live_members),
    "streaming_event_totals": (jobs.streaming_event_totals, "broker_messages", brute.streaming_event_totals),
    "resume_ingest_after_stop": (
        jobs.resume_ingest_after_stop, "broker_messages",
        lambda d: [
            (m["topic"], m["partition"], m["offset"], m["key"], m["value"], m["timestamp"])
            for m in brute.messages(d)
        ],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stop_and_restart_gives_the_batch_result(spark, scratch_dir, name):
    job, table, expected = CASES[name]
    source = tables("odd")
    result = staged_run(job, source, table, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(result.collect(), expected(source))


@pytest.mark.parametrize("name", ["streaming_hourly_hits", "streaming_word_count", "live_members"])
def test_one_pass_over_the_table(spark, name):
    job, _, expected = CASES[name]
    source = tables("sf0.001")
    assert_same_rows(job(spark, source).collect(), expected(source))


def test_rerun_without_new_input_changes_nothing(spark, scratch_dir):
    source = tables("sf0.001")
    split_table(source, "word_lines", scratch_dir, 3)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    first = jobs.streaming_word_count(spark, scratch_dir, out=sink, checkpoint=ckpt).collect()
    again = jobs.streaming_word_count(spark, scratch_dir, out=sink, checkpoint=ckpt).collect()
    assert_same_rows(again, first)
    assert_same_rows(first, list(brute.word_counts(source).items()))


def test_stream_message_values_keeps_one_topic(spark):
    source = tables("odd")
    rows = jobs.stream_message_values(spark, source).collect()
    expected = [(m["partition"], m["offset"], m["value"]) for m in brute.messages(source)
                if m["topic"] == "app-events"]
    assert_same_rows(rows, expected)
    assert not spark.streams.active


def test_text_sink_holds_the_kept_lines(spark, scratch_dir):
    source = tables("sf0.001")
    sink = f"{scratch_dir}/sink"
    jobs.streaming_clean_access_log(spark, source, out=sink, checkpoint=f"{scratch_dir}/ckpt").collect()
    text = spark.read.option("lineSep", "\n").text(f"{sink}/text").select("value").collect()
    assert_same_rows(text, [(line,) for _, line in brute.clean_access_log(source)])


def test_snapshots_fold_old_batches_without_changing_results(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    source = tables("odd")
    result = staged_run(jobs.streaming_word_count, source, "word_lines", scratch_dir,
                        parts=6, first=3, max_files_per_trigger=1)
    assert_same_rows(result.collect(), list(brute.word_counts(source).items()))
    snapshots = sorted(os.listdir(f"{scratch_dir}/sink_snapshots"))
    assert len(snapshots) == 2 and all(s.startswith("upto=") for s in snapshots)
    # The view reads the newest snapshot and only the batch folders after it.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan
