"""Jobs against the DuckDB statements kept beside them, over the same tables."""

import glob
import os
import time

import duckdb
import pytest

from quarry.plans import access_log, catalog, membership, messages, orders, pricing, site_hits, traffic, visitors, words
from quarry.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import tables

os.environ["TZ"] = "UTC"
time.tzset()

CASES = {
    "clean_access_log": (access_log.clean_access_log, access_log.CLEAN_ACCESS_LOG_SQL),
    "hourly_hits": (access_log.hourly_hits, access_log.HOURLY_HITS_SQL),
    "load_access_log_table": (access_log.load_access_log_table, access_log.LOAD_ACCESS_LOG_TABLE_SQL),
    "revenue_per_product_day": (pricing.revenue_per_product_day, pricing.REVENUE_PER_PRODUCT_DAY_SQL),
    "text_search_index": (words.text_search_index, words.TEXT_SEARCH_INDEX_SQL),
    "column_text_widths": (words.column_text_widths, words.COLUMN_TEXT_WIDTHS_SQL),
    "host_availability": (membership.host_availability, membership.HOST_AVAILABILITY_SQL),
    "host_availability_per_day": (membership.host_availability_per_day, membership.HOST_AVAILABILITY_PER_DAY_SQL),
    "live_servers_per_hour": (membership.live_servers_per_hour, membership.LIVE_SERVERS_PER_HOUR_SQL),
    "busiest_minute_per_client": (visitors.busiest_minute_per_client, visitors.BUSIEST_MINUTE_PER_CLIENT_SQL),
    "page_transitions": (visitors.page_transitions, visitors.PAGE_TRANSITIONS_SQL),
    "visitor_retention": (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
    "extract_urls": (access_log.extract_urls, access_log.EXTRACT_URLS_SQL),
    "filter_log_day": (access_log.filter_log_day, access_log.FILTER_LOG_DAY_SQL),
    "requests_per_client": (access_log.requests_per_client, access_log.REQUESTS_PER_CLIENT_SQL),
    "url_hits_per_day": (access_log.url_hits_per_day, access_log.URL_HITS_PER_DAY_SQL),
    "distinct_visitors_per_url": (access_log.distinct_visitors_per_url, access_log.DISTINCT_VISITORS_PER_URL_SQL),
    "distinct_access_lines": (access_log.distinct_access_lines, access_log.DISTINCT_ACCESS_LINES_SQL),
    "common_ips_two_days": (access_log.common_ips_two_days, access_log.COMMON_IPS_TWO_DAYS_SQL),
    "ips_only_first_day": (access_log.ips_only_first_day, access_log.IPS_ONLY_FIRST_DAY_SQL),
    "streaming_hourly_hits": (streaming.streaming_hourly_hits, access_log.HOURLY_HITS_SQL),
    "status_per_hour": (access_log.status_per_hour, access_log.STATUS_PER_HOUR_SQL),
    "bytes_per_url": (access_log.bytes_per_url, access_log.BYTES_PER_URL_SQL),
    "sessions_per_client": (access_log.sessions_per_client, access_log.SESSIONS_PER_CLIENT_SQL),
    "status_per_url_day": (access_log.status_per_url_day, access_log.STATUS_PER_URL_DAY_SQL),
    "crawler_share_per_day": (access_log.crawler_share_per_day, access_log.CRAWLER_SHARE_PER_DAY_SQL),
    "referrer_hosts_per_day": (access_log.referrer_hosts_per_day, access_log.REFERRER_HOSTS_PER_DAY_SQL),
    "scale_order_amounts": (orders.scale_order_amounts, orders.SCALE_ORDER_AMOUNTS_SQL),
    "filter_odd_amounts": (orders.filter_odd_amounts, orders.FILTER_ODD_AMOUNTS_SQL),
    "amount_per_product": (orders.amount_per_product, orders.AMOUNT_PER_PRODUCT_SQL),
    "sum_count_per_product": (orders.sum_count_per_product, orders.SUM_COUNT_PER_PRODUCT_SQL),
    "aggregate_by_key_shards": (orders.aggregate_by_key_shards, orders.AGGREGATE_BY_KEY_SHARDS_SQL),
    "fold_by_key_shards": (orders.fold_by_key_shards, orders.FOLD_BY_KEY_SHARDS_SQL),
    "shard_maxima": (orders.shard_maxima, orders.SHARD_MAXIMA_SQL),
    "sum_shard_maxima": (orders.sum_shard_maxima, orders.SUM_SHARD_MAXIMA_SQL),
    "select_shard": (orders.select_shard, orders.SELECT_SHARD_SQL),
    "enrich_orders_broadcast": (orders.enrich_orders_broadcast, orders.ENRICHED_ORDERS_SQL),
    "enrich_orders_shuffle": (orders.enrich_orders_shuffle, orders.ENRICHED_ORDERS_SQL),
    "inner_join_orders_products": (orders.inner_join_orders_products, orders.ORDER_PRODUCT_PAIRS_SQL),
    "left_join_orders_products": (orders.left_join_orders_products, orders.ORDERS_LEFT_JOIN_PRODUCTS_SQL),
    "right_join_orders_products": (orders.right_join_orders_products, orders.ORDERS_RIGHT_JOIN_PRODUCTS_SQL),
    "orphan_orders": (orders.orphan_orders, orders.ORPHAN_ORDERS_SQL),
    "product_amount_totals": (orders.product_amount_totals, orders.PRODUCT_AMOUNT_TOTALS_SQL),
    "sample_by_key": (orders.sample_by_key, orders.SAMPLE_BY_KEY_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "parse_site_hits": (site_hits.parse_site_hits, site_hits.PARSE_SITE_HITS_SQL),
    "site_hits_routed": (site_hits.site_hits_routed, site_hits.SITE_HITS_ROUTED_SQL),
    "parse_flow_records": (traffic.parse_flow_records, traffic.PARSE_FLOW_RECORDS_SQL),
    "flow_last_per_phone": (traffic.flow_last_per_phone, traffic.FLOW_LAST_PER_PHONE_SQL),
    "flow_totals_per_phone": (traffic.flow_totals_per_phone, traffic.FLOW_TOTALS_PER_PHONE_SQL),
    "phone_bucket_counts": (traffic.phone_bucket_counts, traffic.PHONE_BUCKET_COUNTS_SQL),
    "keys_exist_lookup": (catalog.keys_exist_lookup, catalog.KEYS_EXIST_LOOKUP_SQL),
    "last_value_lookup": (catalog.last_value_lookup, catalog.LAST_VALUE_LOOKUP_SQL),
    "node_uptime": (membership.node_uptime, membership.NODE_UPTIME_SQL),
    "live_members": (streaming.live_members, membership.LIVE_MEMBERS_SQL),
    "consume_from_earliest": (messages.consume_from_earliest, messages.CONSUME_FROM_EARLIEST_SQL),
    "resume_ingest_after_stop": (streaming.resume_ingest_after_stop, messages.INGESTED_RECORDS_SQL),
    "dedup_messages": (messages.dedup_messages, messages.DEDUP_MESSAGES_SQL),
    "stamp_messages": (messages.stamp_messages, messages.STAMP_MESSAGES_SQL),
    "delivery_counts": (messages.delivery_counts, messages.DELIVERY_COUNTS_SQL),
    "latest_value_per_key": (messages.latest_value_per_key, messages.LATEST_VALUE_PER_KEY_SQL),
    "topic_partition_offsets": (messages.topic_partition_offsets, messages.TOPIC_PARTITION_OFFSETS_SQL),
    "messages_per_key": (messages.messages_per_key, messages.MESSAGES_PER_KEY_SQL),
}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables(folder)
    assert_same_rows(job(spark, d).collect(), duckdb_rows(d, sql))
