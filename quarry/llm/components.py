"""Connected groups of a graph, and of items that meet in buckets.

Both work on tables of links and never gather a group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

#: Buckets of up to this many nodes have all pairs across components met at once.
ALL_PAIRS = 2000
#: Hubs of a larger bucket in the first round; four times as many in each later one.
HUBS = 64


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to through any
    number of ``links`` (a, b).  Nodes without links do not appear.

    Every round hangs each node's larger neighbours, then its smaller ones,
    onto the smallest node around it.  Paths shorten by a constant factor, so
    the rounds grow with the logarithm of the longest path.
    """
    def smallest_neighbour(edges: DataFrame) -> DataFrame:
        return edges.groupBy(F.col("a").alias("center")).agg(F.min("b").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "links")
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest_neighbour(both).select("center", F.least("center", "low").alias("low"))
        larger = both.join(low, both["a"] == low["center"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = smallest_neighbour(larger)
        smaller = larger.join(low, larger["a"] == low["center"]).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.a", "e.b").where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connect_buckets(members: DataFrame, describe: Callable[[DataFrame], DataFrame], may_link: Callable[[Column, Column], Column],
                    verify: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame | None:
    """``components`` of the linked pairs among nodes that share a bucket.

    ``members`` has distinct (bucket, node).  ``describe`` gets the nodes that share
    a bucket with others and returns one row for each, with a small ``item``.
    ``may_link`` is a cheap condition on two items that every linked pair
    meets; ``verify`` gets the distinct pairs (a, b) that meet it and the described nodes,
    and returns the pairs that are linked.  None when nothing is linked.

    Only pairs that may join two components matter.  First one node of each
    bucket meets all others, the one that shares most buckets: of a group of
    near copies, this is the text that the others were made from, and links to it bring the group together.
    Then all pairs across the components left in a bucket meet; in a bucket
    of over ``ALL_PAIRS`` nodes, a growing number of hubs at a time meets all
    others and leaves.  No pair across components goes unchecked.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket").select("bucket", "node", "n"), "bucket-members")
    described = stored(describe(members.select("node").distinct()), "bucket-items")
    items = described.select("node", "item")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(verify(stored(pairs.select("a", "b").distinct(), "near-pairs"), described).select("a", "b"), "verified-links")

    def with_items(pairs: DataFrame) -> DataFrame:
        left, right = (items.select(F.col("node").alias(x), F.col("item").alias(f"{x}_item")) for x in "ab")
        return pairs.join(left, "a").join(right, "b").where(may_link(F.col("a_item"), F.col("b_item")))

    company = members.join(members.groupBy("node").agg(F.sum("n").alias("company")), "node")
    hubs = company.groupBy("bucket").agg(F.max_by("node", "company").alias("hub"))
    met = members.join(hubs, "bucket").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = linked(with_items(met.distinct()))
    members, labels, hubs_per_bucket = members.select("bucket", "node"), None, HUBS
    while True:
        if not links.isEmpty():
            labels = stored(components(links), "components")
            members = members.select("bucket", "node").join(labels, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
        else:
            members = members.select("bucket", "node", F.col("node").alias("component"))
        unsettled = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                                  F.max("component").alias("high")).where("low <> high")
        rows = stored(members.join(unsettled.select("bucket", "n"), "bucket").join(items, "node"), "bucket-members")
        if rows.isEmpty():
            return labels
        few, many = rows.where(F.col("n") <= ALL_PAIRS), rows.where(F.col("n") > ALL_PAIRS)

        def across(left: DataFrame, right: DataFrame, once: Column) -> DataFrame:
            other = right.select("bucket", F.col("node").alias("b"), F.col("component").alias("other"), F.col("item").alias("b_item"))
            apart = once & (F.col("component") != F.col("other")) & may_link(F.col("item"), F.col("b_item"))
            return left.join(other, "bucket").where(apart).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))

        hubs = stored(many.groupBy("bucket", F.pmod(F.xxhash64("component"), F.lit(hubs_per_bucket)).alias("part")).agg(
            F.min(F.struct("node", "component", "item")).alias("hub")).select("bucket", "hub.*"), "bucket-hubs")
        found = linked(across(few, few, F.col("node") < F.col("b")).unionByName(across(many, hubs, F.lit(True))))
        links = links.unionByName(found)
        members = many.join(hubs.select("bucket", "node"), ["bucket", "node"], "left_anti")
        hubs_per_bucket *= 4
