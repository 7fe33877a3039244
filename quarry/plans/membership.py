"""Cluster membership jobs over a feed of ``up``/``down`` changes, one node
per server registration.  The current member list is a streaming job
(``quarry.streaming.jobs.live_members``); the lifetime report is batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.intervals import merge_long_histories
from quarry.sources.tables import NODE_EVENTS, read_table

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def node_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: host, first time up, first time down and the seconds between.

    Repeated deliveries change nothing (earliest times are idempotent); the
    host is the one of the node's latest change.
    """
    events = read_table(spark, tables_dir, NODE_EVENTS)
    per_node = events.groupBy("node").agg(
        F.max_by("host", "event_seq").alias("host"),
        F.min(F.when(F.col("state") == "up", F.col("event_time"))).alias("up_at"),
        F.min(F.when(F.col("state") == "down", F.col("event_time"))).alias("down_at"),
    )
    seconds = (F.unix_micros("down_at") - F.unix_micros("up_at")) / F.lit(1_000_000.0)
    return per_node.select("node", "host", "up_at", "down_at", seconds.alias("seconds"))


def earliest(state: str) -> Column:
    """When a registration first came to be in ``state``, in microseconds."""
    return F.min(F.when(F.col("state") == state, F.unix_micros("event_time")))


def last_change(events: DataFrame) -> int | None:
    return events.agg(F.max(F.unix_micros("event_time"))).first()[0]


def registrations(events: DataFrame) -> DataFrame:
    """``node``, ``host``, ``start`` and ``end`` (microseconds) of every server registration that was up.

    One without a ``down`` change is taken to be up until the last change of any server.
    """
    last = last_change(events)
    ups = events.where("host <> ''").groupBy("node", "host").agg(
        earliest("up").alias("start"), F.coalesce(earliest("down"), F.lit(last)).alias("end"))
    return ups.where(F.col("end") > F.col("start"))


def host_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``host``, ``start``, ``end`` and ``spans``: every time in which at least one registration
    of the host was up, and how many registrations began in it."""
    ups = registrations(read_table(spark, tables_dir, NODE_EVENTS))
    return merge_long_histories(ups.select("host", "start", "end", F.lit(1).cast("long").alias("spans")), ["host"], DAY_MICROS)


def host_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the time during which at least one of its registrations was up, and in how many periods."""
    seconds = F.sum(F.col("end") - F.col("start")) / F.lit(1_000_000.0)
    return host_stretches(spark, tables_dir).groupBy("host").agg(
        F.sum("spans").alias("registrations"), F.count(F.lit(1)).alias("periods"), seconds.alias("up_seconds"))


def host_availability_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and host, the seconds in which at least one of its registrations was up and
    their share of the day, from the host's first day to the day of the last change of any server."""
    stretches = host_stretches(spark, tables_dir)
    last = F.lit(last_change(read_table(spark, tables_dir, NODE_EVENTS))).cast("long")

    def day(micros: Column) -> Column:
        return F.floor(micros / DAY_MICROS)

    begins = F.col("day") * DAY_MICROS
    up = stretches.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1)))).select(
        "host", "day", (F.least("end", begins + DAY_MICROS) - F.greatest("start", begins)).alias("micros"))
    calendar = stretches.groupBy("host").agg(F.min("start").alias("start")).select(
        "host", F.explode(F.sequence(day(F.col("start")), day(last))).alias("day"), F.lit(0).cast("long").alias("micros"))
    return up.unionByName(calendar).groupBy("day", "host").agg(F.sum("micros").alias("micros")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "host",
        (F.col("micros") / F.lit(1_000_000.0)).alias("up_seconds"), (F.col("micros") / F.lit(float(DAY_MICROS))).alias("availability"))


def live_servers_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest, most and average number of servers registered at once in every UTC hour
    from the first change to the last.

    Changes are added up hour by hour in parallel; only one row per hour is then
    put in order to carry the number over from one hour to the next.
    """
    events = read_table(spark, tables_dir, NODE_EVENTS)
    nodes = events.groupBy("node").agg(earliest("up").alias("start"), earliest("down").alias("end"))
    lives = nodes.where("start IS NOT NULL AND (end IS NULL OR end > start)")
    steps = lives.select(F.inline(F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                                          F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))))).where("moment IS NOT NULL")
    hour = F.floor(F.col("moment") / HOUR_MICROS)
    moments = steps.groupBy(hour.alias("hour"), "moment").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))
    left = (F.col("hour") + 1) * HOUR_MICROS - F.col("moment")
    # The number at the start of an hour counts too, unless it changes right then.
    at_start = F.when(F.min("moment") > F.first("hour") * HOUR_MICROS, 0)
    changes = moments.withColumn("level", level).groupBy("hour").agg(
        F.least(F.min("level"), at_start).alias("low"), F.greatest(F.max("level"), at_start).alias("high"),
        F.sum("change").alias("change"), F.sum(F.col("change") * left).alias("time"))
    span = events.agg(*[F.floor(f(F.unix_micros("event_time")) / HOUR_MICROS).alias(x) for f, x in ((F.min, "a"), (F.max, "b"))])
    hours = span.select(F.explode(F.sequence("a", "b")).alias("hour")).join(changes, "hour", "left").na.fill(0)
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hours.withColumn("before", before).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), (F.col("before") + F.col("low")).alias("fewest"),
        (F.col("before") + F.col("high")).alias("most"), (F.col("before") + F.col("time") / F.lit(float(HOUR_MICROS))).alias("average"))


# --- DuckDB statements of the results (used as test oracles) -----------------

NODE_UPTIME_SQL = """
SELECT node, arg_max_null(host, event_seq) AS host,
       timezone('UTC', min(event_time) FILTER (WHERE state = 'up')) AS up_at,
       timezone('UTC', min(event_time) FILTER (WHERE state = 'down')) AS down_at,
       (epoch_us(min(event_time) FILTER (WHERE state = 'down'))
        - epoch_us(min(event_time) FILTER (WHERE state = 'up'))) / 1000000.0 AS seconds
FROM node_events GROUP BY node
"""

LIVE_MEMBERS_SQL = """
SELECT node, host FROM (SELECT node, arg_max_null(state, event_seq) AS state, arg_max_null(host, event_seq) AS host
                        FROM node_events GROUP BY node)
WHERE state = 'up'
"""

# Every change of the number of registrations up, in order of time; a period starts when it rises from 0.
HOST_AVAILABILITY_SQL = """
WITH ups AS (
  SELECT host, min(event_time) FILTER (WHERE state = 'up') AS a,
         coalesce(min(event_time) FILTER (WHERE state = 'down'), (SELECT max(event_time) FROM node_events)) AS b
  FROM node_events WHERE host <> '' GROUP BY node, host HAVING b > a),
steps AS (SELECT host, moment, sum(d) AS d FROM (SELECT host, a AS moment, 1 AS d FROM ups UNION ALL SELECT host, b, -1 FROM ups) GROUP BY host, moment),
levels AS (SELECT host, moment, d, sum(d) OVER w AS level, lead(moment) OVER w AS following FROM steps WINDOW w AS (PARTITION BY host ORDER BY moment))
SELECT host, (SELECT count(*) FROM ups WHERE ups.host = levels.host) AS registrations,
       count(*) FILTER (WHERE level > 0 AND level = d) AS periods,
       sum(CASE WHEN level > 0 THEN epoch_us(following) - epoch_us(moment) ELSE 0 END) / 1000000.0 AS up_seconds
FROM levels GROUP BY host
"""

# Registrations are cut at midnight first, then added up like above.
HOST_AVAILABILITY_PER_DAY_SQL = """
WITH ups AS (
  SELECT host, epoch_us(min(event_time) FILTER (WHERE state = 'up')) AS a,
         epoch_us(coalesce(min(event_time) FILTER (WHERE state = 'down'), (SELECT max(event_time) FROM node_events))) AS b
  FROM node_events WHERE host <> '' GROUP BY node, host HAVING b > a),
days AS (SELECT host, unnest(range(min(a) // 86400000000, (SELECT max(epoch_us(event_time)) FROM node_events) // 86400000000 + 1)) AS day FROM ups GROUP BY host),
parts AS (SELECT host, day, greatest(a, day * 86400000000) AS a, least(b, (day + 1) * 86400000000) AS b
          FROM days JOIN ups USING (host) WHERE a < (day + 1) * 86400000000 AND b > day * 86400000000),
steps AS (SELECT host, day, a AS moment, 1 AS d FROM parts UNION ALL SELECT host, day, b, -1 FROM parts),
levels AS (SELECT host, day, moment, sum(d) OVER w AS level, lead(moment) OVER w AS following
           FROM (SELECT host, day, moment, sum(d) AS d FROM steps GROUP BY ALL) WINDOW w AS (PARTITION BY host, day ORDER BY moment))
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, host,
       coalesce(sum(following - moment) FILTER (WHERE level > 0), 0) / 1000000.0 AS up_seconds,
       coalesce(sum(following - moment) FILTER (WHERE level > 0), 0) / 86400000000.0 AS availability
FROM days LEFT JOIN levels USING (host, day) GROUP BY day, host
"""

# Counts the live nodes at every start of an hour and at every change.
LIVE_SERVERS_PER_HOUR_SQL = """
WITH nodes AS (
  SELECT epoch_us(min(event_time) FILTER (WHERE state = 'up')) AS a,
         coalesce(epoch_us(min(event_time) FILTER (WHERE state = 'down')), 9000000000000000000) AS b
  FROM node_events GROUP BY node HAVING b > a),
hours AS (SELECT unnest(range(min(epoch_us(event_time)) // 3600000000, max(epoch_us(event_time)) // 3600000000 + 1)) AS hour FROM node_events),
moments AS (SELECT hour * 3600000000 AS moment FROM hours UNION SELECT a FROM nodes UNION SELECT b FROM nodes WHERE b < 9000000000000000000),
levels AS (SELECT moment // 3600000000 AS hour, moment, count(a) AS live FROM moments LEFT JOIN nodes ON a <= moment AND b > moment GROUP BY moment),
lengths AS (SELECT *, least(coalesce(lead(moment) OVER (ORDER BY moment), (hour + 1) * 3600000000), (hour + 1) * 3600000000) - moment AS length FROM levels)
SELECT make_timestamptz(hour * 3600000000) AS hour, min(live) AS fewest, max(live) AS most, sum(live * length) / 3600000000.0 AS average
FROM lengths GROUP BY lengths.hour
"""
