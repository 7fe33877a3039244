"""Visitor jobs over the access log: how clients move between pages, how many come
back, how fast they send requests, and which of them are programs.

Well-formed lines with a valid time count; a client is the address in field 0.
One client may send a large part of all requests, so its requests are first
counted per second or cut into half hours.  What is then sorted per client
grows with the time that the log spans, not with the number of its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.functions import day_from_text, field_at, log_day_text, log_instant
from quarry.plans._sql import LOG_FIELDS, log_time_valid
from quarry.plans.access_log import SESSION_GAP_SECONDS, log_fields, well_formed
from quarry.sources.tables import ACCESS_LOG, read_table

#: People seldom send more requests in a minute, or use a site in more hours of one day.
MANY_A_MINUTE, MANY_HOURS = 60, 16
#: Requests of a monitor keep the same distance: over this many pauses, their standard deviation is a small part of their mean.
STEADY_PAUSES, STEADY_SPREAD = 20, 0.1


def by_time() -> WindowSpec:
    return Window.partitionBy("client").orderBy("at")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client``, ``at`` (seconds, the written time read as UTC), ``line_id`` and ``url``."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line")).where(well_formed())
    return lines.select(field_at("_f", 0).alias("client"), F.unix_timestamp(log_instant(field_at("_f", 3))).alias("at"),
                        "line_id", field_at("_f", 6).alias("url")).where("at IS NOT NULL")


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client``, ``at``, ``n`` and ``in_minute``: the requests of every client in each
    second that has any, and in the 60 seconds that begin with it."""
    per_second = requests(spark, tables_dir).groupBy("client", "at").agg(F.count(F.lit(1)).alias("n"))
    return per_second.withColumn("in_minute", F.sum("n").over(by_time().rangeBetween(0, 59)))


def busiest_minute_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests that each client sent within any 60 seconds, and when these first began."""
    busiest = F.max(F.struct("in_minute", (-F.col("at")).alias("before")))
    return requests_per_minute(spark, tables_dir).groupBy("client").agg(busiest.alias("busiest")).select(
        "client", F.col("busiest.in_minute").alias("requests"), F.timestamp_seconds(-F.col("busiest.before")).alias("started_at"))


def automated_clients(spark: SparkSession, tables_dir: str, many_a_minute: int = MANY_A_MINUTE, many_hours: int = MANY_HOURS) -> DataFrame:
    """Every client with its habits, and whether they are those of a program.

    ``automated`` is true for clients that are too fast (``many_a_minute`` requests
    within 60 seconds), never rest (requests in ``many_hours`` hours of one day) or are
    as steady as a clock.  ``pause_spread`` is the standard deviation of the pauses between
    requests over their mean, null without a pause.  An address that many
    people share can look like a program that never rests.
    """
    hour, before = F.floor(F.col("at") / 3600), F.lag("at").over(by_time())
    seconds = requests_per_minute(spark, tables_dir).withColumn("pause", F.col("at") - before).withColumn(
        "new_hour", F.coalesce(hour != F.floor((F.col("at") - F.col("pause")) / 3600), F.lit(True)))
    per_day = seconds.groupBy("client", F.floor(F.col("at") / 86400).alias("day")).agg(
        F.sum("n").alias("n"), F.max("in_minute").alias("in_minute"), F.count_if("new_hour").alias("hours"),
        F.count("pause").alias("pauses"), F.sum("pause").alias("paused"), F.sum(F.col("pause").cast("double") ** 2).alias("squares"))
    habits = per_day.groupBy("client").agg(
        F.sum("n").alias("requests"), F.max("in_minute").alias("busiest_minute"), F.max("hours").alias("hours_a_day"),
        F.sum("pauses").alias("pauses"), (F.sum("paused") / F.nullif(F.sum("pauses"), F.lit(0))).alias("mean"),
        (F.sum("squares") / F.nullif(F.sum("pauses"), F.lit(0))).alias("mean_square"))
    spread = F.sqrt(F.greatest(F.col("mean_square") - F.col("mean") ** 2, F.lit(0.0))) / F.col("mean")
    steady = (F.col("pauses") >= STEADY_PAUSES) & (F.col("pause_spread") <= STEADY_SPREAD)
    return habits.withColumn("pause_spread", spread).select(
        "client", "requests", "busiest_minute", "hours_a_day", "pause_spread",
        ((F.col("busiest_minute") >= many_a_minute) | (F.col("hours_a_day") >= many_hours) | F.coalesce(steady, F.lit(False))).alias("automated"))


def page_transitions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often each url is requested next after another one by the same client, at
    most ``gap_seconds`` later, and its share of all moves from there.

    Requests are put in order within pieces of ``gap_seconds``.  A move from one piece
    to another can only lead from the last request of a piece to the first of the next.
    """
    order = Window.partitionBy("client", "piece").orderBy("at", "line_id")
    placed = requests(spark, tables_dir).withColumn("piece", F.floor(F.col("at") / gap_seconds)).select(
        "client", "piece", "at", "url", F.lead("url").over(order).alias("to_url"), F.lag("at").over(order).isNull().alias("first"))
    within = placed.where("to_url IS NOT NULL").select(F.col("url").alias("from_url"), "to_url")

    def end(piece, from_url, left_at, to_url, came_at):
        return F.struct(piece.alias("piece"), from_url.alias("from_url"), left_at.alias("left_at"), to_url.alias("to_url"), came_at.alias("came_at"))

    url, at, no_url, never = F.col("url"), F.col("at"), F.lit(None).cast("string"), F.lit(None).cast("long")
    ends = placed.where("first OR to_url IS NULL").select("client", F.inline(F.array_compact(F.array(
        F.when(F.col("to_url").isNull(), end(F.col("piece") + 1, url, at, no_url, never)),
        F.when(F.col("first"), end(F.col("piece"), no_url, never, url, at))))))
    # Each piece has one request before it and one first request, at most.
    between = ends.groupBy("client", "piece").agg(*[F.max(c).alias(c) for c in ("from_url", "left_at", "to_url", "came_at")])
    moves = within.unionByName(between.where(F.col("came_at") - F.col("left_at") <= gap_seconds).select("from_url", "to_url"))
    counts = moves.where("from_url <> to_url").groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_url")))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients by the day they were first seen and the days until they were seen again,
    with their share of all clients first seen that day."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line")).where(well_formed())
    seen = lines.select(field_at("_f", 0).alias("client"), log_day_text(field_at("_f", 3)).alias("text")).distinct()
    days = seen.select("client", day_from_text("text").alias("day")).where("day IS NOT NULL")
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("client")))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("clients"))
    # All of them are there on their first day, so that day has the greatest number.
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("first_day")))


# --- DuckDB statements of the results (used as test oracles) -----------------

TIMED_REQUESTS = f"""
SELECT f[1] AS client, strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, line_id, f[7] AS url
FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')}
"""

BUSIEST_MINUTE_PER_CLIENT_SQL = f"""
SELECT client, max(n) AS requests, timezone('UTC', arg_min(ts, (-n, ts))) AS started_at
FROM (SELECT client, ts, count(*) OVER (PARTITION BY client ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n
      FROM ({TIMED_REQUESTS}))
GROUP BY client
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM (SELECT url AS from_url, lead(url) OVER w AS to_url, ts, lead(ts) OVER w AS came_at
      FROM ({TIMED_REQUESTS}) WINDOW w AS (PARTITION BY client ORDER BY ts, line_id))
WHERE from_url <> to_url AND came_at <= ts + INTERVAL 30 MINUTES GROUP BY from_url, to_url
"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT client, CAST(ts AS DATE) AS day FROM ({TIMED_REQUESTS})),
firsts AS (SELECT client, min(day) AS first_day FROM days GROUP BY client)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients,
       count(*) / (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS share
FROM days JOIN firsts USING (client) GROUP BY 1, 2
"""
