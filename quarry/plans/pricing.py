"""Prices over time: what each day's orders are worth, and the catalog's history.

Prices come from the change feed.  A change counts from the time it was made,
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_latest
from quarry.operators.parse import parse_orders, valid
from quarry.plans._sql import java_split, strict_int
from quarry.sources.tables import CATALOG_CHANGES, ORDERS, read_table

ORDER_FILE = r"^order_([0-9]{8})\.txt\z"
DAY_MICROS = 86_400_000_000


def order_day(file_name: str = "file_name") -> Column:
    """The day in the name of an order file, or null for any other name."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, ORDER_FILE, 1), F.lit("")), "yyyyMMdd")


def amounts_per_day(lines: DataFrame) -> DataFrame:
    """``day``, ``pid`` and ``amount``: what was ordered, each line text once, on its first day."""
    dated = lines.select("line", order_day().alias("day")).where("day IS NOT NULL")
    once = dated.groupBy("line").agg(F.min("day").alias("day"))
    return valid(parse_orders(once)).groupBy("day", "pid").agg(F.sum("amount").alias("amount"))


def price_changes_per_day(changes: DataFrame) -> DataFrame:
    """``pid``, ``day`` and ``price``: the last change before each day, on days that follow one.

    ``price`` is a struct, so that a product without a price differs from one without a change.
    """
    next_day = F.date_from_unix_date((F.floor(F.unix_micros("changed_at") / DAY_MICROS) + 1).cast("int"))
    price = F.struct(F.when(F.col("op") != "delete", F.col("price_cents")).alias("price_cents"))
    return changes.groupBy("pid", next_day.alias("day")).agg(
        F.max(F.struct("changed_at", "change_seq", price.alias("price"))).alias("last")).select("pid", "day", "last.price")


def revenue_per_product_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's orders per product, valued at the price in force when the day began.

    Orders and changes are reduced to one row per product and day before they
    meet, so no task sorts more rows of a product than there are days.
    """
    amounts = amounts_per_day(read_table(spark, tables_dir, ORDERS))
    prices = price_changes_per_day(read_table(spark, tables_dir, CATALOG_CHANGES))
    priced = join_latest(amounts, prices, ["pid"], "day", "price")
    cents = F.col("price.price_cents")
    revenue = (F.col("amount").cast("decimal(19,0)") * cents.cast("decimal(19,0)")).cast("decimal(38,0)")
    return priced.select("day", "pid", "amount", cents.alias("price_cents"), revenue.alias("revenue_cents"))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's names and prices with the time from and until which they were in force.

    Periods end at the next change of name or price, or when the product is
    deleted.  Only a product's own changes are sorted, which a catalog keeps few.
    """
    content = F.struct("pname", "price_cents")
    states = read_table(spark, tables_dir, CATALOG_CHANGES).groupBy("pid", "changed_at").agg(
        F.max(F.struct("change_seq", F.when(F.col("op") != "delete", content).alias("state"))).alias("last"))
    in_order = Window.partitionBy("pid").orderBy("changed_at")
    state = F.col("last.state")
    changed = (F.row_number().over(in_order) == 1) | ~state.eqNullSafe(F.lag(state).over(in_order))
    periods = states.select("pid", "changed_at", state.alias("state"), changed.alias("changed")).where("changed")
    until = F.lead("changed_at").over(in_order)
    return periods.select("pid", "state", F.col("changed_at").alias("valid_from"), until.alias("valid_to")).where(
        "state IS NOT NULL").select("pid", "state.pname", "state.price_cents", "valid_from", "valid_to")


# --- DuckDB statements of the results (used as test oracles) -----------------

REVENUE_PER_PRODUCT_DAY_SQL = f"""
WITH once AS (
  SELECT line, min(try_strptime(regexp_extract(file_name, '^order_([0-9]{{8}})\\.txt$', 1), '%Y%m%d'))::DATE AS day
  FROM order_file_lines GROUP BY line),
amounts AS (
  SELECT day, f[2] AS pid, sum({strict_int('f[3]')}) AS amount
  FROM (SELECT day, {java_split('line', 'chr(9)')} AS f FROM once WHERE day IS NOT NULL)
  WHERE len(f) >= 3 AND {strict_int('f[3]')} IS NOT NULL GROUP BY 1, 2),
priced AS (
  SELECT *, (SELECT arg_max_null(CASE WHEN op <> 'delete' THEN price_cents END, (changed_at, change_seq)) FROM catalog_changes c
             WHERE c.pid = a.pid AND timezone('UTC', changed_at) < a.day) AS price_cents FROM amounts a)
SELECT day, pid, CAST(amount AS BIGINT) AS amount, price_cents, CAST(amount * price_cents AS DECIMAL(38, 0)) AS revenue_cents FROM priced
"""
