"""What jobs write: folders, file counts, order within files, text formats,
quarantine tables and run reports."""

import glob
import json
import os

import pyarrow.parquet as pq

from quarry.plans import access_log, orders, site_hits, traffic, words
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import tables

SMALL = tables("sf0.001")
ODD = tables("odd")


def data_files(folder, suffix):
    return sorted(p for p in glob.glob(f"{folder}/**/*{suffix}", recursive=True)
                  if not os.path.basename(p).startswith(("_", ".")))


def read_text_lines(folder):
    lines = []
    for path in data_files(folder, ".txt"):
        with open(path, encoding="utf-8", newline="") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def test_clean_access_log_writes_lines_and_counts(spark, scratch_dir):
    access_log.clean_access_log(spark, ODD, out=scratch_dir)
    kept = brute.clean_access_log(ODD)
    assert sorted(read_text_lines(f"{scratch_dir}/lines")) == sorted(line for _, line in kept)
    report = json.loads(read_text_lines(f"{scratch_dir}/counts")[0])
    assert report == {"kept": len(kept), "dropped": len(brute.rows(ODD, "access_log_lines")) - len(kept)}


def test_enriched_orders_text(spark, scratch_dir):
    orders.enrich_orders_broadcast(spark, ODD, out=scratch_dir)
    expected = [f"{i}\t{'null' if n is None else n}\t{a}" for _, i, n, a in brute.enrich_orders(ODD)]
    assert sorted(read_text_lines(f"{scratch_dir}/orders")) == sorted(expected)


def test_word_count_text(spark, scratch_dir):
    words.word_count(spark, SMALL, out=scratch_dir)
    expected = [f"{w}\t{n}" for w, n in brute.word_counts(SMALL).items()]
    assert sorted(read_text_lines(f"{scratch_dir}/counts")) == sorted(expected)


def test_flow_reports_text(spark, scratch_dir):
    traffic.flow_totals_per_phone(spark, ODD, out=f"{scratch_dir}/totals")
    traffic.flow_last_per_phone(spark, ODD, out=f"{scratch_dir}/last")
    for sub, rows in (("totals", brute.flow_totals_per_phone(ODD)), ("last", brute.flow_last_per_phone(ODD))):
        expected = ["\t".join(str(v) for v in r) for r in rows]
        assert sorted(read_text_lines(f"{scratch_dir}/{sub}/report")) == sorted(expected)


def test_routed_site_hits_folders(spark, scratch_dir):
    site_hits.site_hits_routed(spark, ODD, out=scratch_dir)
    for route in ("self", "other"):
        expected = [f"{h} {s}" for r, s, h in brute.site_hits_routed(ODD) if r == route]
        assert sorted(read_text_lines(f"{scratch_dir}/{route}")) == sorted(expected)


def test_quarantine_accounts_for_every_line(spark, scratch_dir):
    cases = [
        (orders.parse_order_records, ["order_file_lines", "product_file_lines"]),
        (traffic.parse_flow_records, ["flow_lines"]),
        (site_hits.parse_site_hits, ["site_hit_lines"]),
    ]
    for i, (job, inputs) in enumerate(cases):
        folder = f"{scratch_dir}/{i}"
        good = job(spark, ODD, out=folder).count()
        bad = spark.read.parquet(f"{folder}/quarantine")
        assert good + bad.count() == sum(len(brute.rows(ODD, t)) for t in inputs)
        assert bad.where("reason is null").count() == 0


def test_hash_partition_folders(spark, scratch_dir):
    rows = orders.hash_partition_by_key(spark, ODD, out=scratch_dir).collect()
    assert_same_rows([(r.line_id, r.pid, r.amount) for r in rows],
                     [(o["line_id"], o["pid"], o["amount"]) for o in brute.orders(ODD)])
    buckets_of = {}
    for r in rows:
        buckets_of.setdefault(r.pid, set()).add(r.bucket)
    assert all(len(b) == 1 for b in buckets_of.values())
    folders = {os.path.basename(p) for p in glob.glob(f"{scratch_dir}/buckets/bucket=*")}
    assert folders <= {f"bucket={i}" for i in range(8)}


def test_sorted_outputs_keep_their_order(spark, scratch_dir):
    orders.sort_by_text_key(spark, ODD, out=f"{scratch_dir}/sorted")
    positions = [p for f in data_files(f"{scratch_dir}/sorted", ".parquet")
                 for p in pq.read_table(f, columns=["pos"]).column("pos").to_pylist()]
    assert positions == list(range(1, len(positions) + 1))

    traffic.flow_by_prefix_outputs(spark, ODD, out=f"{scratch_dir}/prefix")
    for folder in glob.glob(f"{scratch_dir}/prefix/buckets/bucket=*"):
        phones = [p for f in data_files(folder, ".parquet") for p in pq.read_table(f).column("phone").to_pylist()]
        assert phones == sorted(phones, key=brute.utf16_key)

    traffic.flow_sorted_in_buckets(spark, ODD, out=f"{scratch_dir}/totals")
    for folder in glob.glob(f"{scratch_dir}/totals/buckets/bucket=*"):
        totals = [t for f in data_files(folder, ".parquet") for t in pq.read_table(f).column("total").to_pylist()]
        assert totals == sorted(totals, reverse=True)


def test_compact_and_rebalance_files(spark, scratch_dir):
    expected = [(r["line_id"], r["file_name"], r["line"]) for r in brute.rows(SMALL, "word_lines")]
    compacted = words.compact_files(spark, SMALL, out=f"{scratch_dir}/compact")
    assert_same_rows(compacted.collect(), expected)
    assert 1 <= len(data_files(f"{scratch_dir}/compact", ".parquet")) <= 4
    balanced = words.rebalance_files(spark, SMALL, out=f"{scratch_dir}/balanced")
    assert_same_rows(balanced.collect(), expected)
    files = data_files(f"{scratch_dir}/balanced", ".parquet")
    counts = [pq.read_metadata(f).num_rows for f in files]
    assert len(files) == 16 and max(counts) <= 2 * (sum(counts) / 16)


def test_checkpointed_orders_read_only_the_copy(spark, scratch_dir):
    saved = orders.checkpoint_enriched_orders(spark, ODD, out=scratch_dir)
    files = saved.inputFiles()
    assert files and all(scratch_dir in f for f in files)
    assert_same_rows(saved.collect(), brute.enrich_orders(ODD))


def test_every_bucket_gets_an_output(spark, scratch_dir):
    traffic.flow_by_prefix_outputs(spark, SMALL, out=f"{scratch_dir}/prefix")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/prefix/buckets/bucket=*"))
    assert folders == [f"bucket={i}" for i in range(5)]
    rows = spark.read.parquet(f"{scratch_dir}/prefix/buckets").count()
    assert rows == len(brute.flow_last_per_phone(SMALL))
    orders.hash_partition_by_key(spark, SMALL, out=f"{scratch_dir}/hash")
    assert len(glob.glob(f"{scratch_dir}/hash/buckets/bucket=*")) == 8
