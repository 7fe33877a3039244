"""Order-file jobs: keyed maps and reductions over order lines, shard-aware
aggregation, enrichment with the product catalog, joins, set difference,
sorting, sampling and layout.

Order lines are ``order_id<TAB>pid<TAB>amount``; ids are text, so ``000123``
and ``123`` differ.  Catalog lines are ``pid<TAB>pname``; a pid listed again
later takes the later name.  The catalog grows with the product range, not
with order volume, which is why enrichment may hold it in memory once its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utf16_sort_key
from quarry.operators import keyed, joins, layout, ordering, shards
from quarry.operators.parse import (
    parse_orders,
    parse_products,
    rejected,
    valid,
    valid_orders,
    valid_products,
)
from quarry.plans._sql import CATALOG, VALID_ORDERS, VALID_PRODUCTS
from quarry.session import run_folder
from quarry.sources.tables import ORDERS, PRODUCTS, read_table
from quarry.sources.text_files import tag_by_file_name, write_delimited

FILE_KINDS = ("order", "product")  # a file's kind is the first of these its name contains


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order lines: ``line_id, id, pid, amount, amount_text``."""
    return valid_orders(read_table(spark, tables_dir, ORDERS).select("line_id", "line"))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog line that parses: ``line_id, pid, pname`` (repeats kept)."""
    return valid_products(read_table(spark, tables_dir, PRODUCTS).select("line_id", "line"))


def catalog(product_lines: DataFrame) -> DataFrame:
    """One row per pid, the name of its latest catalog line."""
    return joins.unique_lookup(product_lines, "pid", "pname", "line_id")


def shard_of(line_id: str = "line_id", n: int = 4) -> Column:
    """The shard of an order line: its line id modulo ``n``."""
    return F.pmod(F.col(line_id), F.lit(n)).cast("int")


# --- keyed maps and reductions ------------------------------------------------


def scale_order_amounts(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """Every valid order line mapped to its amount times ``factor`` (64-bit)."""
    o = orders(spark, tables_dir)
    return keyed.project(
        o, line_id=F.col("line_id"), pid=F.col("pid"),
        doubled=F.col("amount").cast("bigint") * F.lit(factor),
    )


def filter_odd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order lines with an odd amount (negative odd amounts included)."""
    o = orders(spark, tables_dir)
    return keyed.filter_rows(o, F.col("amount") % 2 != 0).select("line_id", "id", "pid", "amount")


def amount_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed amount per product id."""
    o = orders(spark, tables_dir)
    return keyed.reduce_by_key(o, ["pid"], amount=F.sum("amount").cast("bigint"))


def amounts_list_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount of each product id in one list, duplicates kept."""
    o = orders(spark, tables_dir)
    return keyed.group_by_key(o, ["pid"], "amount", out="amounts")


def sum_count_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count and mean of amounts per product id."""
    return keyed.combine_by_key(orders(spark, tables_dir), ["pid"], "amount")


# --- shard-aware aggregation ------------------------------------------------------


def aggregate_by_key_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pid: the largest amount within each shard (start 0), summed over shards."""
    o = orders(spark, tables_dir)
    return shards.aggregate_by_key(o, ["pid"], "amount", shard_of(), zero=0, within="max", across="sum")


def fold_by_key_shards(spark: SparkSession, tables_dir: str, zero: int = 10) -> DataFrame:
    """Per pid: amounts added within each shard from ``zero``, then across shards."""
    o = orders(spark, tables_dir)
    return shards.fold_by_key(o, ["pid"], "amount", shard_of(), zero=zero, op="sum")


def shard_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest amount of every non-empty shard."""
    return shards.shard_reduce(orders(spark, tables_dir), "amount", shard_of(), "max", "max_amount")


def glom_shards(spark: SparkSession, tables_dir: str, n: int = 1024) -> DataFrame:
    """All amounts of each of ``n`` shards as one array per non-empty shard."""
    return shards.glom(orders(spark, tables_dir), "amount", shard_of(n=n), out="amounts")


def sum_shard_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum of the per-shard maxima, as one number."""
    return shards.sum_shard_maxima(orders(spark, tables_dir), "amount", shard_of())


def select_shard(spark: SparkSession, tables_dir: str, index: int = 1) -> DataFrame:
    """The valid order lines of one shard."""
    o = orders(spark, tables_dir)
    return shards.select_shard(o, index, shard_of()).select("line_id", "id", "pid", "amount")


# --- parsing and tagged reading ----------------------------------------------


def parse_order_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed order and product records; lines that do not parse go to a
    quarantine table (``table, line_id, reason, line``) instead of failing the job."""
    folder = run_folder(spark, "parse_order_records", out)
    order_lines = parse_orders(read_table(spark, tables_dir, ORDERS).select("line_id", "line"))
    product_lines = parse_products(read_table(spark, tables_dir, PRODUCTS).select("line_id", "line"))
    rejected(order_lines, ORDERS).unionByName(rejected(product_lines, PRODUCTS)).write.parquet(
        f"{folder}/quarantine"
    )
    typed_orders = valid(order_lines).select(
        F.lit("order").alias("kind"), "line_id", "id", "pid",
        F.lit(None).cast("string").alias("pname"), "amount",
    )
    typed_products = valid(product_lines).select(
        F.lit("product").alias("kind"), "line_id", F.lit(None).cast("string").alias("id"), "pid",
        "pname", F.lit(None).cast("int").alias("amount"),
    )
    return typed_orders.unionByName(typed_products)


def tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and product files read as one folder, each line tagged by the
    kind its file name names: ``tag, line_id, file_name, line``."""
    both = read_table(spark, tables_dir, ORDERS).select("line_id", "file_name", "line").unionByName(
        read_table(spark, tables_dir, PRODUCTS).select("line_id", "file_name", "line")
    )
    return both.select(tag_by_file_name("file_name", FILE_KINDS).alias("tag"), "line_id", "file_name", "line")


def read_tagged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the order and product files with its kind tag."""
    return tagged_lines(spark, tables_dir).select("tag", "line_id", "line")


# --- enrichment -----------------------------------------------------------------------


ENRICHED_COLUMNS = ("line_id", "id", "pname", "amount")


def _write_enriched(enriched: DataFrame, folder: str) -> None:
    write_delimited(enriched, ["id", "pname", "amount"], f"{folder}/orders", sep="\t", null_text="null")


def enrich_orders(spark: SparkSession, tables_dir: str, max_broadcast_bytes: int = joins.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each valid order with the name of its product (null when unknown), the
    catalog held in memory on every task when it measures small enough."""
    lookup = catalog(products(spark, tables_dir))
    enriched = joins.enrich_broadcast(orders(spark, tables_dir), lookup, "pid", max_broadcast_bytes)
    return enriched.select(*ENRICHED_COLUMNS)


def enrich_orders_broadcast(spark: SparkSession, tables_dir: str, out: str | None = None,
                            max_broadcast_bytes: int = joins.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Map-side enrichment: orders joined to an in-memory catalog, written as
    ``id<TAB>pname<TAB>amount`` text with ``null`` for an unknown product."""
    folder = run_folder(spark, "enrich_orders_broadcast", out)
    enriched = layout.save_table(enrich_orders(spark, tables_dir, max_broadcast_bytes), f"{folder}/rows")
    _write_enriched(enriched, folder)
    return enriched


def merge_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their product names, both taken from one table of tagged lines
    and shuffled on the product id."""
    tagged = tagged_lines(spark, tables_dir)
    order_lines = valid_orders(tagged.where(F.col("tag") == "order").select("line_id", "line"))
    product_lines = valid_products(tagged.where(F.col("tag") == "product").select("line_id", "line"))
    return joins.enrich_shuffle(order_lines, catalog(product_lines), "pid").select(*ENRICHED_COLUMNS)


def enrich_orders_shuffle(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Reduce-side enrichment from one tagged folder of order and product
    files: both kinds are shuffled on the product id and joined there."""
    folder = run_folder(spark, "enrich_orders_shuffle", out)
    enriched = layout.save_table(merge_enriched_orders(spark, tables_dir), f"{folder}/rows")
    _write_enriched(enriched, folder)
    return enriched


def product_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and order lines per product name after enrichment (null name is one group)."""
    enriched = enrich_orders(spark, tables_dir)
    return enriched.groupBy("pname").agg(
        F.sum("amount").cast("bigint").alias("amount"), F.count(F.lit(1)).alias("lines")
    )


def checkpoint_enriched_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save the enriched orders under the shared checkpoint folder and
    continue from the saved copy; the returned frame reads only that copy."""
    folder = run_folder(spark, "checkpoint_enriched_orders", out)
    return layout.save_table(enrich_orders(spark, tables_dir), f"{folder}/enriched_orders")


# --- joins and set difference ----------------------------------------------------


def _order_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders(spark, tables_dir).select(
        F.col("line_id").alias("order_line_id"), "id", "pid", "amount"
    )


def _product_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products(spark, tables_dir).select(F.col("line_id").alias("product_line_id"), "pid", "pname")


JOIN_COLUMNS = ("order_line_id", "product_line_id", "id", "pid", "amount", "pname")


def inner_join_orders_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (order line, product line) pair with the same product id."""
    pairs = joins.inner_join(_order_side(spark, tables_dir), _product_side(spark, tables_dir), ["pid"])
    return pairs.select(*JOIN_COLUMNS)


def left_join_orders_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair, plus each order line without a product (product side null)."""
    pairs = joins.left_join(_order_side(spark, tables_dir), _product_side(spark, tables_dir), ["pid"])
    return pairs.select(*JOIN_COLUMNS)


def right_join_orders_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair, plus each product line never ordered (order side null).

    Planned as the inner pairs plus the catalog lines whose pid no order
    has, instead of a right outer join: a best-selling product's orders sit
    on the side an outer join cannot split, while the inner join and the
    anti join against the (pre-aggregated) distinct ordered pids both can.
    """
    order_side = _order_side(spark, tables_dir)
    product_side = _product_side(spark, tables_dir)
    pairs = joins.inner_join(order_side, product_side, ["pid"]).select(*JOIN_COLUMNS)
    ordered_pids = order_side.select("pid").distinct()
    never_ordered = product_side.join(ordered_pids, "pid", "left_anti").select(
        F.lit(None).cast("bigint").alias("order_line_id"), "product_line_id",
        F.lit(None).cast("string").alias("id"), "pid", F.lit(None).cast("int").alias("amount"), "pname",
    )
    return pairs.unionByName(never_ordered)


def cogroup_orders_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pid on either side: all its order amounts and all its product names."""
    return keyed.cogroup(
        orders(spark, tables_dir), products(spark, tables_dir), "pid", "amount", "pname",
        left_out="amounts", right_out="pnames",
    )


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order lines whose pid is missing from the catalog."""
    known = products(spark, tables_dir).select("pid")
    return orders(spark, tables_dir).join(known, "pid", "left_anti").select("line_id", "id", "pid", "amount")


# --- ordering, sampling, layout -----------------------------------------------------


def sort_by_text_key(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Valid order lines numbered 1..n by order id as text (UTF-16 order),
    ties by line id, and written in that order."""
    folder = run_folder(spark, "sort_by_text_key", out)
    o = orders(spark, tables_dir).select("line_id", "id", "pid", "amount")
    ranked = ordering.with_positions(o, [utf16_sort_key("id"), F.col("line_id")], name="pos")
    return layout.save_table(ranked.select("pos", "line_id", "id", "pid", "amount"), f"{folder}/sorted")


def sample_by_key(spark: SparkSession, tables_dir: str, fraction: float = 0.4, seed: int = 1) -> DataFrame:
    """A repeatable sample decided per line id by a seeded hash."""
    o = orders(spark, tables_dir).select("line_id", "id", "pid", "amount")
    return ordering.keyed_sample(o, "line_id", fraction, seed)


def sample_rows_bernoulli(spark: SparkSession, tables_dir: str, fraction: float = 0.4, seed: int = 1) -> DataFrame:
    """A seeded Bernoulli sample, row by row, without replacement."""
    o = orders(spark, tables_dir).select("line_id", "id", "pid", "amount")
    return ordering.sample_rows(o, fraction, seed)


def hash_partition_by_key(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 8) -> DataFrame:
    """Valid order lines laid out in ``n`` partition folders by a hash of the
    pid, so all lines of a product sit together.

    Every scan task writes its rows straight into the bucket folders, so no
    shuffle is needed and a product holding a large share of the lines is
    written by many tasks, not one.
    """
    folder = run_folder(spark, "hash_partition_by_key", out)
    o = orders(spark, tables_dir).select("line_id", "pid", "amount")
    placed = o.withColumn("bucket", layout.hash_bucket(["pid"], n))
    placed.write.partitionBy("bucket").parquet(f"{folder}/buckets")
    layout.fill_empty_buckets(placed, "bucket", range(n), f"{folder}/buckets")
    saved = spark.read.parquet(f"{folder}/buckets")
    return saved.select("line_id", "pid", "amount", F.col("bucket").cast("int").alias("bucket"))

ORDER_FILE_DAY = r"order_([0-9]{8})\.txt"  # order files are named order_YYYYMMDD.txt


def order_amounts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-file day (from ``order_YYYYMMDD.txt``; null for other names):
    summed amount, valid order lines and distinct products ordered."""
    lines = read_table(spark, tables_dir, ORDERS).select("line_id", "file_name", "line")
    day_text = F.regexp_extract("file_name", ORDER_FILE_DAY, 1)
    dated = lines.withColumn("day", F.when(day_text != "", F.try_to_date(day_text, "yyyyMMdd")))
    valid_lines = valid(parse_orders(dated.select("line_id", "line", "day")))
    return valid_lines.groupBy("day").agg(
        F.sum("amount").cast("bigint").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("pid").alias("products"),
    )

# --- DuckDB statements of the results (used as test oracles) -----------------

SCALE_ORDER_AMOUNTS_SQL = f"SELECT line_id, pid, CAST(amount AS BIGINT) * 2 AS doubled FROM ({VALID_ORDERS})"

FILTER_ODD_AMOUNTS_SQL = f"SELECT line_id, id, pid, amount FROM ({VALID_ORDERS}) WHERE amount % 2 <> 0"

AMOUNT_PER_PRODUCT_SQL = f"SELECT pid, CAST(sum(amount) AS BIGINT) AS amount FROM ({VALID_ORDERS}) GROUP BY pid"

SUM_COUNT_PER_PRODUCT_SQL = f"""
SELECT pid, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n, sum(amount) / count(*) AS mean
FROM ({VALID_ORDERS}) GROUP BY pid
"""

AGGREGATE_BY_KEY_SHARDS_SQL = f"""
SELECT pid, CAST(sum(m) AS BIGINT) AS value FROM (
  SELECT pid, line_id % 4 AS shard, greatest(max(amount), 0) AS m FROM ({VALID_ORDERS}) GROUP BY 1, 2
) GROUP BY pid
"""

FOLD_BY_KEY_SHARDS_SQL = f"""
SELECT pid, CAST(sum(s) AS BIGINT) AS value FROM (
  SELECT pid, line_id % 4 AS shard, sum(amount) + 10 AS s FROM ({VALID_ORDERS}) GROUP BY 1, 2
) GROUP BY pid
"""

SHARD_MAXIMA_SQL = f"SELECT CAST(line_id % 4 AS INTEGER) AS shard, max(amount) AS max_amount FROM ({VALID_ORDERS}) GROUP BY 1"

SUM_SHARD_MAXIMA_SQL = f"""
SELECT CAST(sum(m) AS BIGINT) AS total FROM (SELECT line_id % 4 AS shard, max(amount) AS m FROM ({VALID_ORDERS}) GROUP BY 1)
"""

SELECT_SHARD_SQL = f"SELECT line_id, id, pid, amount FROM ({VALID_ORDERS}) WHERE line_id % 4 = 1"

ENRICHED_ORDERS_SQL = f"""
SELECT o.line_id, o.id, c.pname, o.amount FROM ({VALID_ORDERS}) o LEFT JOIN ({CATALOG}) c ON o.pid = c.pid
"""

ORDER_PRODUCT_PAIRS_SQL = f"""
SELECT o.line_id AS order_line_id, p.line_id AS product_line_id, o.id, o.pid, o.amount, p.pname
FROM ({VALID_ORDERS}) o JOIN ({VALID_PRODUCTS}) p ON o.pid = p.pid
"""

ORDERS_LEFT_JOIN_PRODUCTS_SQL = f"""
SELECT o.line_id AS order_line_id, p.line_id AS product_line_id, o.id, o.pid, o.amount, p.pname
FROM ({VALID_ORDERS}) o LEFT JOIN ({VALID_PRODUCTS}) p ON o.pid = p.pid
"""

ORDERS_RIGHT_JOIN_PRODUCTS_SQL = f"""
SELECT o.line_id AS order_line_id, p.line_id AS product_line_id, o.id, p.pid, o.amount, p.pname
FROM ({VALID_ORDERS}) o RIGHT JOIN ({VALID_PRODUCTS}) p ON o.pid = p.pid
"""

ORPHAN_ORDERS_SQL = f"""
SELECT line_id, id, pid, amount FROM ({VALID_ORDERS}) o
WHERE NOT EXISTS (SELECT 1 FROM ({VALID_PRODUCTS}) p WHERE p.pid = o.pid)
"""

PRODUCT_AMOUNT_TOTALS_SQL = f"""
SELECT pname, CAST(sum(amount) AS BIGINT) AS amount, count(*) AS lines FROM ({ENRICHED_ORDERS_SQL}) GROUP BY pname
"""

SAMPLE_BY_KEY_SQL = f"""
SELECT line_id, id, pid, amount FROM ({VALID_ORDERS})
WHERE ('0x' || substr(md5('1:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT < 0.4 * 4294967296
"""
