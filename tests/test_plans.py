"""Physical plans: the strategies the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from quarry.operators import ordering
from quarry.plans import access_log, messages, orders
from tests.conftest import tables

SMALL = tables("sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_a_measured_catalog(spark):
    assert "BroadcastHashJoin" in plan_of(orders.enrich_orders(spark, SMALL))


def test_enrichment_falls_back_to_a_merge_join(spark):
    plan = plan_of(orders.enrich_orders(spark, SMALL, max_broadcast_bytes=1))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_shuffle_enrichment_is_a_merge_join(spark):
    plan = plan_of(orders.merge_enriched_orders(spark, SMALL))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_written_enrichment_is_not_computed_again(spark):
    plan = plan_of(orders.enrich_orders_shuffle(spark, SMALL))
    assert "Join" not in plan and "Exchange" not in plan


def test_map_only_jobs_have_no_exchange(spark):
    for df in (
        access_log.log_fields(spark.read.parquet(f"{SMALL}/access_log_lines.parquet")).where(access_log.well_formed()),
        access_log.extract_urls(spark, SMALL),
        access_log.filter_log_day(spark, SMALL),
        messages.stamp_messages(spark, SMALL),
    ):
        assert "Exchange" not in plan_of(df)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(access_log.hourly_hits(spark, SMALL))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_of(orders.amount_per_product(spark, SMALL))
    assert "ReadSchema: struct<line:string>" in plan


def test_null_key_filter_reaches_the_scan(spark):
    plan = plan_of(messages.latest_value_per_key(spark, SMALL))
    assert re.search(r"PushedFilters: \[IsNotNull\(key\)\]", plan)


def test_counts_combine_before_the_shuffle(spark):
    for df in (access_log.hourly_hits(spark, SMALL), access_log.requests_per_client(spark, SMALL),
               orders.amount_per_product(spark, SMALL)):
        plan = plan_of(df)
        # The partial aggregate sits below (after, in the text) the hash exchange.
        exchange = plan.index("Exchange hashpartitioning")
        assert "HashAggregate" in plan[exchange:]


def test_positions_never_funnel_rows_through_one_task(spark):
    df = spark.range(0, 100).select((F.col("id") * 37 % 100).alias("x"))
    plan = plan_of(ordering.with_positions(df, [F.col("x")], partitions=4))
    # Only the per-partition counts (one row per partition) are numbered in one
    # task; the rows themselves are joined to those offsets by broadcast.
    assert plan.count("SinglePartition") == 1
    assert "BroadcastHashJoin" in plan
