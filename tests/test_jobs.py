"""Every batch job against a plain-Python statement of its result, on the
small tables and on the copy with nulls, repeats and repeated keys."""

import os
import time

import pyarrow.parquet as pq
import pytest

from quarry.plans import (
    access_log,
    catalog,
    membership,
    messages,
    orders,
    people,
    pricing,
    site_hits,
    traffic,
    words,
)
from quarry.streaming import jobs as streaming
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import tables

os.environ["TZ"] = "UTC"
time.tzset()

FOLDERS = ["sf0.001", "odd"]

JOBS = {
    "clean_access_log": (access_log.clean_access_log, brute.clean_access_log),
    "hourly_hits": (access_log.hourly_hits, brute.hourly_hits),
    "load_access_log_table": (access_log.load_access_log_table, brute.load_access_log_table),
    "revenue_per_product_day": (pricing.revenue_per_product_day, brute.revenue_per_product_day),
    "catalog_history": (pricing.catalog_history, brute.catalog_history),
    "text_search_index": (words.text_search_index, brute.text_search_index),
    "column_text_widths": (words.column_text_widths, brute.column_text_widths),
    "host_availability": (membership.host_availability, brute.host_availability),
    "extract_urls": (access_log.extract_urls, brute.extract_urls),
    "filter_log_day": (access_log.filter_log_day, brute.filter_log_day),
    "requests_per_client": (access_log.requests_per_client, brute.requests_per_client),
    "url_hits_per_day": (access_log.url_hits_per_day, brute.url_hits_per_day),
    "distinct_visitors_per_url": (access_log.distinct_visitors_per_url, brute.distinct_visitors_per_url),
    "distinct_access_lines": (access_log.distinct_access_lines, brute.distinct_access_lines),
    "common_ips_two_days": (access_log.common_ips_two_days, brute.common_ips_two_days),
    "ips_only_first_day": (access_log.ips_only_first_day, brute.ips_only_first_day),
    "status_per_hour": (access_log.status_per_hour, brute.status_per_hour),
    "top_urls_per_day": (access_log.top_urls_per_day, brute.top_urls_per_day),
    "bytes_per_url": (access_log.bytes_per_url, brute.bytes_per_url),
    "sessions_per_client": (access_log.sessions_per_client, brute.sessions_per_client),
    "status_per_url_day": (access_log.status_per_url_day, brute.status_per_url_day),
    "crawler_share_per_day": (access_log.crawler_share_per_day, brute.crawler_share_per_day),
    "referrer_hosts_per_day": (access_log.referrer_hosts_per_day, brute.referrer_hosts_per_day),
    "order_amounts_per_day": (orders.order_amounts_per_day, brute.order_amounts_per_day),
    "scale_order_amounts": (orders.scale_order_amounts, brute.scale_order_amounts),
    "filter_odd_amounts": (orders.filter_odd_amounts, brute.filter_odd_amounts),
    "amount_per_product": (orders.amount_per_product, brute.amount_per_product),
    "amounts_list_per_product": (orders.amounts_list_per_product, brute.amounts_list_per_product),
    "sum_count_per_product": (orders.sum_count_per_product, brute.sum_count_per_product),
    "aggregate_by_key_shards": (orders.aggregate_by_key_shards, brute.aggregate_by_key_shards),
    "fold_by_key_shards": (orders.fold_by_key_shards, brute.fold_by_key_shards),
    "shard_maxima": (orders.shard_maxima, brute.shard_maxima),
    "glom_shards": (orders.glom_shards, brute.glom_shards),
    "sum_shard_maxima": (orders.sum_shard_maxima, brute.sum_shard_maxima),
    "select_shard": (orders.select_shard, brute.select_shard),
    "parse_order_records": (orders.parse_order_records, brute.parse_order_records),
    "read_tagged_files": (orders.read_tagged_files, brute.read_tagged_files),
    "enrich_orders_broadcast": (orders.enrich_orders_broadcast, brute.enrich_orders),
    "enrich_orders_shuffle": (orders.enrich_orders_shuffle, brute.enrich_orders),
    "checkpoint_enriched_orders": (orders.checkpoint_enriched_orders, brute.enrich_orders),
    "inner_join_orders_products": (orders.inner_join_orders_products, brute.inner_join_orders_products),
    "left_join_orders_products": (orders.left_join_orders_products, brute.left_join_orders_products),
    "right_join_orders_products": (orders.right_join_orders_products, brute.right_join_orders_products),
    "cogroup_orders_products": (orders.cogroup_orders_products, brute.cogroup_orders_products),
    "orphan_orders": (orders.orphan_orders, brute.orphan_orders),
    "product_amount_totals": (orders.product_amount_totals, brute.product_amount_totals),
    "sort_by_text_key": (orders.sort_by_text_key, brute.sort_by_text_key),
    "sample_by_key": (orders.sample_by_key, brute.sample_by_key),
    "word_count": (words.word_count, lambda d: list(brute.word_counts(d).items())),
    "top_words": (words.top_words, brute.top_words),
    "group_words_by_initial": (words.group_words_by_initial, brute.group_words_by_initial),
    "utf16_string_length": (words.utf16_string_length, brute.utf16_string_length),
    "regex_split_rows": (words.regex_split_rows, brute.regex_split_rows),
    "parse_site_hits": (site_hits.parse_site_hits, brute.hits),
    "site_hits_routed": (site_hits.site_hits_routed, brute.site_hits_routed),
    "zip_sorted_hits": (site_hits.zip_sorted_hits, brute.zip_sorted_hits),
    "parse_flow_records": (
        traffic.parse_flow_records,
        lambda d: [(r["line_id"], r["phone"], r["up"], r["down"], r["total"]) for r in brute.flow(d)],
    ),
    "flow_last_per_phone": (traffic.flow_last_per_phone, brute.flow_last_per_phone),
    "flow_totals_per_phone": (traffic.flow_totals_per_phone, brute.flow_totals_per_phone),
    "flow_by_prefix_outputs": (
        traffic.flow_by_prefix_outputs,
        lambda d: [(brute.bucket(r[0]), *r) for r in brute.flow_last_per_phone(d)],
    ),
    "flow_sorted_in_buckets": (
        traffic.flow_sorted_in_buckets,
        lambda d: [
            (brute.bucket(r["phone"]), r["line_id"], r["phone"], r["up"], r["down"], r["total"])
            for r in brute.flow(d)
        ],
    ),
    "top_subscribers_by_traffic": (traffic.top_subscribers_by_traffic, brute.top_subscribers_by_traffic),
    "phone_bucket_counts": (traffic.phone_bucket_counts, brute.phone_bucket_counts),
    "shared_flow_reports": (
        traffic.shared_flow_reports,
        lambda d: [
            (p, last[3], dict((r[0], r[3]) for r in brute.flow_totals_per_phone(d))[p])
            for p, last in ((r[0], r) for r in brute.flow_last_per_phone(d))
        ],
    ),
    "batch_write_table": (catalog.batch_write_table, brute.flow_totals_per_phone),
    "apply_changes_merge": (catalog.apply_changes_merge, brute.apply_changes_merge),
    "keys_exist_lookup": (catalog.keys_exist_lookup, brute.keys_exist_lookup),
    "last_value_lookup": (catalog.last_value_lookup, brute.last_value_lookup),
    "node_uptime": (membership.node_uptime, brute.node_uptime),
    "load_people_json": (people.load_people_json, brute.people),
    "flatten_person_tags": (people.flatten_person_tags, brute.flatten_person_tags),
    "preview_people": (
        people.preview_people, lambda d: sorted(brute.people(d))[:20]
    ),
    "consume_from_earliest": (
        messages.consume_from_earliest,
        lambda d: [(m["topic"], m["partition"], m["offset"], m["key"], m["value"]) for m in brute.messages(d)],
    ),
    "dedup_messages": (messages.dedup_messages, brute.dedup_messages),
    "stamp_messages": (messages.stamp_messages, brute.stamp_messages),
    "delivery_counts": (messages.delivery_counts, brute.delivery_counts),
    "latest_value_per_key": (messages.latest_value_per_key, brute.latest_value_per_key),
    "topic_partition_offsets": (messages.topic_partition_offsets, brute.topic_partition_offsets),
    "messages_per_key": (messages.messages_per_key, brute.messages_per_key),
    "publish_table_messages": (
        messages.publish_table_messages,
        lambda d: [("orders", o["id"], f"{o['id']}\t{o['pid']}\t{o['amount_text']}") for o in brute.orders(d)],
    ),
    "intercepted_publish": (
        messages.intercepted_publish,
        lambda d: [(t, p, k, v) for t, p, _, k, v in brute.stamp_messages(d)],
    ),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_brute_force(spark, name, folder):
    job, expected = JOBS[name]
    d = tables(folder)
    result = job(spark, d)
    cols = result.columns
    if name == "intercepted_publish":
        result = result.select("topic", "partition", "key", "value")
    elif name == "publish_table_messages":
        result = result.select("topic", "key", "value")
    assert_same_rows(result.select(*cols).collect(), expected(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_hits_order_and_total(spark, folder):
    d = tables(folder)
    rows = access_log.hourly_hits(spark, d).collect()
    hours = [r.hour for r in rows]
    named = [h for h in hours if h is not None]
    assert named == sorted(named) and (None not in hours or hours[-1] is None)
    assert sum(r.n for r in rows) == len(brute.rows(d, "access_log_lines"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    d = tables(folder)
    exact = brute.distinct_ips_per_day(d)
    got = {r.day: r.visitors for r in access_log.approx_distinct_ips_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_lenient_hours_count_every_line(spark):
    d = tables("sf0.001")
    rows = access_log.lenient_hourly_hits(spark, d).collect()
    assert sum(r.n for r in rows) == len(brute.rows(d, "access_log_lines"))
    assert all(r.hour is None or (len(r.hour) == 2 and 0 <= int(r.hour) <= 23) for r in rows)


def test_bernoulli_sample_is_repeatable_subset(spark):
    d = tables("sf0.001")
    a = {r.line_id for r in orders.sample_rows_bernoulli(spark, d).collect()}
    b = {r.line_id for r in orders.sample_rows_bernoulli(spark, d).collect()}
    every = {o["line_id"] for o in brute.orders(d)}
    assert a == b and a <= every and 0.25 < len(a) / len(every) < 0.55


def test_broker_acks_count_every_send(spark):
    d = tables("odd")
    row = messages.broker_ack_counts(spark, d).first()
    offsets = pq.read_table(f"{d}/send_results.parquet", columns=["offset"])["offset"]
    assert (row.success, row.error) == (len(offsets) - offsets.null_count, offsets.null_count) and row.error > 0


BIG = 2**63 - 1


def saved_lines(spark, folder, table, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_sums_beyond_64_bits_are_null_in_batch_and_stream(spark, scratch_dir):
    flow = [f"1\t13600000001\t10.0.0.1\t{BIG}\t5\t200", "2\t13600000001\t10.0.0.1\t7\t5\t200",
            "3\t13700000001\t10.0.0.1\t1\t2\t200"]
    d = saved_lines(spark, scratch_dir, "flow_lines", flow)
    saved_lines(spark, scratch_dir, "site_hit_lines", [f"{BIG} http://a.example/", "1 http://a.example/", "2 http://b.example/"])
    size = "10.0.0.1 - u 01/03/2025:00:00:00 +0000 GET {} HTTP/1.1 200 {} - agent"
    saved_lines(spark, scratch_dir, "access_log_lines", [size.format("/a", BIG), size.format("/a", BIG), size.format("/b", "-")])
    totals = {("13600000001", None, 10, None), ("13700000001", 1, 2, 3)}
    assert {tuple(r) for r in traffic.flow_totals_per_phone(spark, d).collect()} == totals
    assert {tuple(r) for r in streaming.streaming_flow_totals(spark, d).collect()} == totals
    assert {r.bucket: r.total for r in traffic.phone_bucket_counts(spark, d).collect()} == {1: None, 2: 3}
    hits = {r["hits"] for r in site_hits.site_hits_routed(spark, d).collect()}
    assert hits == {r["hits"] for r in streaming.streaming_site_hits(spark, d).collect()} == {None, 2}
    assert {r.url: r.bytes for r in access_log.bytes_per_url(spark, d).collect()} == {"/a": None, "/b": 0}


def test_a_body_is_exactly_one_json_object(spark, scratch_dir):
    bodies = ['{"name":"a"} {"name":"b"}', '{"name":"a","name":"b"}', '{"name":"a"},{"name":"b"}',
              '{"name":"a"},"x":{"name":"b"}', '{"name":"c"}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    rows.write.parquet(f"{scratch_dir}/person_json.parquet")
    kept = [(1, "b"), (4, "c")]
    assert sorted((r.line_id, r.name) for r in people.load_people_json(spark, scratch_dir).collect()) == kept
    assert [(r.line_id, r.name) for r in people.preview_people(spark, scratch_dir).collect()] == kept
    assert people.flatten_person_tags(spark, scratch_dir).count() == 0


def test_written_jobs_return_the_saved_copy(spark):
    d = tables("sf0.001")
    for job in (words.word_count, traffic.flow_last_per_phone, traffic.flow_totals_per_phone, site_hits.site_hits_routed,
                orders.enrich_orders_broadcast, orders.enrich_orders_shuffle):
        assert not any(d in path for path in job(spark, d).inputFiles()), job.__name__


def test_referrer_hosts_ignore_user_port_and_case(spark, tmp_path):
    """Made-up log lines whose referrers name one host in several ways, one with a day that does not exist."""
    def line(time, referrer):
        return f"192.0.2.1 - - {time} +0000 GET /a HTTP/1.1 200 5 {referrer} agent"

    rows = [line("05/03/2025:10:00:00", r) for r in (
        "http://h.example/x", "http://h.example:8080/", "https://me@H.Example?q", "http://[2001:db8::1]:80/", "-")]
    rows.append(line("31/02/2025:10:00:00", "http://h.example/"))
    spark.createDataFrame([(i, "f", r) for i, r in enumerate(rows)], "line_id long, file_name string, line string").write.parquet(
        f"{tmp_path}/access_log_lines.parquet")
    got = access_log.referrer_hosts_per_day(spark, str(tmp_path)).collect()
    assert {(str(r.day), r.host, r.requests) for r in got} == {
        ("2025-03-05", "h.example", 3), ("2025-03-05", "[2001:db8::1]", 1), ("2025-03-05", None, 1)}
