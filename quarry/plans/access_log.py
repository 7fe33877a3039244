"""Access-log jobs: cleaning, url extraction, day filters, hits per hour,
per client, per day and url, status classes and error shares, response
bytes, top urls per day, referring hosts, the busiest client's share,
distinct visitors, visits (sessions) per client and repeated lines.

A log line is split on single spaces with Java's rules (see
``quarry.functions.split_fields``): field 0 is the client address, 3 the
time ``dd/MM/yyyy:HH:mm:ss``, 6 the url.  A well-formed line has 12 or more
fields.  The counting jobs are one scan plus one shuffle of map-side
partial counts; the hot crawler address is combined inside every task
before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (
    day_from_text,
    field_at,
    lenient_log_hour,
    log_day_text,
    log_hour,
    log_instant,
    parse_log_time,
    parse_long,
    split_fields,
    utf16_sort_key,
)
from quarry.operators.ordering import with_positions
from quarry.operators.parse import parse_access_log, rejected, valid
from quarry.plans._common import write_report
from quarry.plans._sql import LOG_FIELDS, log_time_valid, strict_int
from quarry.session import run_folder
from quarry.sources.tables import ACCESS_LOG, read_table
from quarry.sources.text_files import write_lines

MIN_FIELDS = 12  # a line with more than eleven fields is well formed


def log_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_f``, the Java-split fields of ``line``."""
    return lines.withColumn("_f", split_fields("line", " "))


def well_formed(min_fields: int = MIN_FIELDS) -> Column:
    return F.size("_f") >= min_fields


def on_day(day: str) -> Column:
    """The time field (3) starts with the day text; no date parsing."""
    return (F.size("_f") >= 4) & field_at("_f", 3).startswith(day)


def clean_log(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Lines with at least ``min_fields`` fields, unchanged."""
    return log_fields(lines).where(well_formed(min_fields)).drop("_f")


def clean_access_log(spark: SparkSession, tables_dir: str, out: str | None = None,
                     min_fields: int = MIN_FIELDS) -> DataFrame:
    """Keep lines with 12 or more fields, write them unchanged as text and
    report how many were kept and dropped.

    Map-only: no shuffle.  The counts ride along the write as observed
    metrics instead of a second pass.
    """
    folder = run_folder(spark, "clean_access_log", out)
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "file_name", "line"))
    seen = Observation("clean_access_log")
    observed = lines.observe(
        seen,
        F.count_if(well_formed(min_fields)).alias("kept"),
        F.count_if(~well_formed(min_fields)).alias("dropped"),
    )
    kept = observed.where(well_formed(min_fields)).select("line_id", "line")
    write_lines(kept, "line", f"{folder}/lines")
    write_report(spark, f"{folder}/counts", dict(seen.get))
    return lines.where(well_formed(min_fields)).select("line_id", "line")


REQUEST_SCHEMA = ("line_id bigint, requested_at timestamp, client string, method string, url string, status int, bytes bigint, "
                  "referrer string, agent string")


def load_access_log_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the log into a typed table with one folder per UTC day, so that queries on
    few days read few files.  Other lines go to a quarantine table with the reason.

    Log files hold the lines of about a day, so tasks write few days each and no shuffle is needed.
    """
    folder = run_folder(spark, "load_access_log_table", out)
    parsed = parse_access_log(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line"))
    rejected(parsed, ACCESS_LOG).drop("table").write.parquet(f"{folder}/quarantine")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    valid(parsed).drop("line").withColumn("day", day).write.partitionBy("day").parquet(f"{folder}/requests")
    return spark.read.schema(f"{REQUEST_SCHEMA}, day date").parquet(f"{folder}/requests").drop("day")


def hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per two-digit hour across all days; lines without a valid
    time are counted under a null hour, listed last."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    hour = log_hour(field_at("_f", 3))
    return (
        lines.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def lenient_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour with lenient time reading: out-of-range fields roll
    over and unpadded fields are accepted; unreadable times count under null."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    hour = lenient_log_hour(field_at("_f", 3))
    return (
        lines.groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def extract_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 6 of every line as written, null when the line is shorter."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line"))
    return lines.select("line_id", field_at("_f", 6).alias("url"))


def filter_log_day(spark: SparkSession, tables_dir: str, day: str = "17/03/2025") -> DataFrame:
    """Lines whose time field starts with ``day``, with that field and the line."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line"))
    return lines.where(on_day(day)).select("line_id", field_at("_f", 3).alias("time"), "line")


def requests_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed requests per client address; exposes crawlers."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    return (
        lines.where(well_formed())
        .groupBy(field_at("_f", 0).alias("client"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dated(groups: DataFrame, measure: str) -> DataFrame:
    """``groups`` with ``day`` parsed from its text, without groups of no real day.

    The condition also looks at ``measure``, an aggregate that is never
    negative, so it cannot move below the aggregation and parse every line.
    """
    day = F.when(F.col(measure) >= 0, day_from_text("day"))
    return groups.withColumn("day", day).where(F.col("day").isNotNull())


def url_hits_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per written calendar day and url, over lines with a valid time."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = F.when(F.size("_f") >= 7, log_day_text(field_at("_f", 3)))
    return (
        lines.groupBy(day.alias("day"), field_at("_f", 6).alias("url"))
        .agg(F.count(F.lit(1)).alias("n"))
        .transform(dated, "n")
    )


def distinct_visitors_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses per url over well-formed lines.

    Planned as two aggregations: (url, client) pairs are de-duplicated
    map-side first, so repeated requests never cross the network twice.
    """
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    pairs = lines.where(well_formed()).select(
        field_at("_f", 6).alias("url"), field_at("_f", 0).alias("client")
    )
    return pairs.groupBy("url").agg(F.count_distinct("client").alias("visitors"))


def approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str, bits: int = 14) -> DataFrame:
    """Estimated distinct client addresses per day (HyperLogLog sketches
    of ``2 ** bits`` registers, under 1% standard error); sketches merge
    map-side, so no address list is ever shuffled."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = log_day_text(field_at("_f", 3))
    return (
        lines.groupBy(day.alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(field_at("_f", 0), bits)).cast("double").alias("visitors"))
        .transform(dated, "visitors")
    )


def distinct_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text with the smallest line id holding it."""
    lines = read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line")
    return lines.groupBy("line").agg(F.min("line_id").alias("first_line_id"))


def _clients_of_days(lines: DataFrame, d1: str, d2: str) -> DataFrame:
    return (
        log_fields(lines)
        .where(on_day(d1) | on_day(d2))
        .groupBy(field_at("_f", 0).alias("client"))
        .agg(
            F.max(on_day(d1).cast("int")).alias("_on1"),
            F.max(on_day(d2).cast("int")).alias("_on2"),
        )
    )


def common_ips_two_days(spark: SparkSession, tables_dir: str, d1: str = "10/03/2025",
                        d2: str = "11/03/2025") -> DataFrame:
    """Client addresses seen on both days: one scan, one partial aggregation
    per address marking the days it was seen (an intersection of two sets)."""
    lines = read_table(spark, tables_dir, ACCESS_LOG).select("line")
    flags = _clients_of_days(lines, d1, d2)
    return flags.where((F.col("_on1") == 1) & (F.col("_on2") == 1)).select("client")


def ips_only_first_day(spark: SparkSession, tables_dir: str, d1: str = "10/03/2025",
                       d2: str = "11/03/2025") -> DataFrame:
    """Lines of day ``d1`` whose client never appears on ``d2`` (a subtraction
    that keeps the left side's repeats): an anti join against the distinct
    ``d2`` clients, which adaptive execution broadcasts when small and
    splits by skew otherwise."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line"))
    first = lines.where(on_day(d1)).select("line_id", field_at("_f", 0).alias("client"))
    second = lines.where(on_day(d2)).select(field_at("_f", 0).alias("client")).distinct()
    return first.join(second, "client", "left_anti").select("line_id", "client")


def status_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed requests with a valid time per hour of day and status
    class (``2xx`` .. ``5xx``; null when field 8 is not a three-digit code)."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    status = field_at("_f", 8)
    status_class = F.when(status.rlike(r"^[0-9]{3}\z"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
    hour = F.when(well_formed(), log_hour(field_at("_f", 3)))
    return (
        lines.groupBy(hour.alias("hour"), status_class.alias("status_class"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("hour").isNotNull())
    )


def top_urls_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested urls of every day (valid time, at least 7
    fields), ranked 1..n by requests, ties by url in UTF-16 order.

    Requests are first counted per (day, url) with map-side combining; the
    per-day ranking then keeps at most ``n`` rows per day in every task
    before the final ranking, so a day with many urls never sorts them all
    in one place.
    """
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = F.when(F.size("_f") >= 7, log_day_text(field_at("_f", 3)))
    counts = (
        lines.groupBy(day.alias("day"), field_at("_f", 6).alias("url"))
        .agg(F.count(F.lit(1)).alias("n"))
        .transform(dated, "n")
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("n").desc(), utf16_sort_key("url"))
    )
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "url", "n")


def slow_urls_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` urls of every day with the largest single response (well-formed
    lines with a valid time and a size of digits), ties by url in code point order."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    size = F.when(field_at("_f", 9).rlike(r"^[0-9]+\z"), parse_long(field_at("_f", 9)))
    largest = (
        lines.where(well_formed() & size.isNotNull())
        .groupBy(log_day_text(field_at("_f", 3)).alias("day"), field_at("_f", 6).alias("url"))
        .agg(F.max(size).alias("bytes"))
        .transform(dated, "bytes")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("bytes"), "url")).cast("int")
    return largest.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "rank", "url", "bytes")


def bytes_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response bytes and requests per url over well-formed lines.

    The size field (9) counts as 0 when it is ``-``; a line whose size is
    neither ``-`` nor a strict 64-bit integer adds to ``requests`` but not
    to ``bytes`` and is counted in ``unreadable``.  Bytes beyond the 64-bit
    range are null.
    """
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    size_text = field_at("_f", 9)
    size = F.when(size_text == "-", F.lit(0).cast("bigint")).otherwise(parse_long(size_text))
    return (
        lines.where(well_formed())
        .groupBy(field_at("_f", 6).alias("url"))
        .agg(
            F.try_sum(F.coalesce(size, F.lit(0).cast("bigint"))).alias("bytes"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(size.isNull()).alias("unreadable"),
        )
    )

def status_per_url_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors (status 4xx or 5xx) and the error share per written
    day and url, over well-formed lines with a valid time: a page that
    starts failing after a release stands out on its day."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = F.when(well_formed(), log_day_text(field_at("_f", 3)))
    error = field_at("_f", 8).rlike(r"^[45][0-9]{2}\z")
    counts = (
        lines.groupBy(day.alias("day"), field_at("_f", 6).alias("url"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(error).alias("errors"))
        .transform(dated, "requests")
    )
    return counts.withColumn("error_rate", F.col("errors") / F.col("requests"))

def crawler_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written day (well-formed lines with a valid time): requests, the
    busiest client (ties by address), its requests and its share of the day.

    Requests are counted per (day, client) with map-side combining, so the
    crawler's lines fold inside every task; the per-day step then sees one
    row per client and day.
    """
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = F.when(well_formed(), log_day_text(field_at("_f", 3)))
    per_client = (
        lines.groupBy(day.alias("day"), field_at("_f", 0).alias("client"))
        .agg(F.count(F.lit(1)).alias("n"))
        .transform(dated, "n")
    )
    # The busiest client: greatest count, then the smallest address.
    per_day = per_client.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.max("n").alias("top_requests"),
        F.min_by("client", F.struct((-F.col("n")).alias("neg"), F.col("client"))).alias("top_client"),
    )
    return per_day.select(
        "day", "requests", "top_client", "top_requests",
        (F.col("top_requests") / F.col("requests")).alias("top_share"),
    )

REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]*)"  # host of a referring url, without user and port


def referrer_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per written day and referring host (the host part of field
    10) over well-formed lines with a valid time; ``-`` and referrers that
    are not urls count under a null host."""
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line"))
    day = F.when(well_formed(), log_day_text(field_at("_f", 3)))
    host = F.lower(F.regexp_extract(field_at("_f", 10), REFERRER_HOST, 1))
    return (
        lines.groupBy(day.alias("day"), F.when(host != "", host).alias("host"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .transform(dated, "requests")
    )

SESSION_GAP_SECONDS = 30 * 60  # a pause longer than this starts a new visit


def sessions_per_client(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per client address: well-formed requests with a valid time,
    ordered by time (then line id), split where the pause since the client's
    previous request exceeds ``gap_seconds``.  Returns requests, sessions,
    and the first and last request time (as written, no zone).

    A per-client window would sort each client's requests in one task, and a
    crawler may send a third of all requests.  Instead every request gets
    its global position in (client, time, line id) order, from range
    partitions that split even the busiest client across many tasks; each
    request meets its predecessor through an equi-join on position, and
    session starts are summed with map-side partial aggregation.
    """
    lines = log_fields(read_table(spark, tables_dir, ACCESS_LOG).select("line_id", "line"))
    requests = lines.where(well_formed()).select(
        field_at("_f", 0).alias("client"),
        log_instant(field_at("_f", 3)).alias("ts"),
        field_at("_f", 3).alias("time_text"),
        "line_id",
    ).where(F.col("ts").isNotNull())
    ordered = with_positions(requests, [F.col("client"), F.col("ts"), F.col("line_id")])
    previous = ordered.select(
        (F.col("pos") + 1).alias("pos"), F.col("client").alias("_prev_client"), F.col("ts").alias("_prev_ts")
    )
    # Both sides grow with the log, so they meet in a merge join, never a broadcast.
    paired = ordered.join(previous.hint("merge"), "pos", "left")
    pause = F.unix_timestamp("ts") - F.unix_timestamp("_prev_ts")
    starts = (
        F.col("_prev_client").isNull() | (F.col("_prev_client") != F.col("client")) | (pause > gap_seconds)
    )
    per_client = paired.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(starts).alias("sessions"),
        F.min_by("time_text", "ts").alias("_first"),
        F.max_by("time_text", "ts").alias("_last"),
    )
    # Wall-clock times are built only for the two texts kept per client.
    return per_client.select(
        "client", "requests", "sessions",
        parse_log_time("_first").alias("first_seen"), parse_log_time("_last").alias("last_seen"),
    )

# --- DuckDB statements of the results (used as test oracles) -----------------

CLEAN_ACCESS_LOG_SQL = f"SELECT line_id, line FROM ({LOG_FIELDS}) WHERE len(f) >= 12"

HOURLY_HITS_SQL = f"""
SELECT CASE WHEN len(f) >= 4 AND {log_time_valid('f[4]')} THEN substr(f[4], 12, 2) END AS hour,
       count(*) AS n
FROM ({LOG_FIELDS}) GROUP BY 1 ORDER BY 1 NULLS LAST
"""

EXTRACT_URLS_SQL = f"SELECT line_id, CASE WHEN len(f) >= 7 THEN f[7] END AS url FROM ({LOG_FIELDS})"

FILTER_LOG_DAY_SQL = f"""
SELECT line_id, f[4] AS time, line FROM ({LOG_FIELDS})
WHERE len(f) >= 4 AND starts_with(f[4], '17/03/2025')
"""

REQUESTS_PER_CLIENT_SQL = f"SELECT f[1] AS client, count(*) AS n FROM ({LOG_FIELDS}) WHERE len(f) >= 12 GROUP BY 1"

URL_HITS_PER_DAY_SQL = f"""
SELECT CAST(strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS DATE) AS day, f[7] AS url, count(*) AS n
FROM ({LOG_FIELDS}) WHERE len(f) >= 7 AND {log_time_valid('f[4]')} GROUP BY 1, 2
"""

DISTINCT_VISITORS_PER_URL_SQL = f"""
SELECT f[7] AS url, count(DISTINCT f[1]) AS visitors FROM ({LOG_FIELDS}) WHERE len(f) >= 12 GROUP BY 1
"""

DISTINCT_ACCESS_LINES_SQL = "SELECT line, min(line_id) AS first_line_id FROM access_log_lines GROUP BY line"

COMMON_IPS_TWO_DAYS_SQL = f"""
SELECT f[1] AS client FROM ({LOG_FIELDS}) WHERE len(f) >= 4 AND starts_with(f[4], '10/03/2025')
INTERSECT
SELECT f[1] FROM ({LOG_FIELDS}) WHERE len(f) >= 4 AND starts_with(f[4], '11/03/2025')
"""

IPS_ONLY_FIRST_DAY_SQL = f"""
SELECT line_id, f[1] AS client FROM ({LOG_FIELDS}) d1
WHERE len(f) >= 4 AND starts_with(f[4], '10/03/2025')
  AND NOT EXISTS (SELECT 1 FROM ({LOG_FIELDS}) d2
                  WHERE len(d2.f) >= 4 AND starts_with(d2.f[4], '11/03/2025') AND d2.f[1] = d1.f[1])
"""

STATUS_PER_HOUR_SQL = f"""
SELECT substr(f[4], 12, 2) AS hour,
       CASE WHEN regexp_full_match(f[9], '[0-9]{{3}}') THEN substr(f[9], 1, 1) || 'xx' END AS status_class,
       count(*) AS n
FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')} GROUP BY 1, 2
"""

BYTES_PER_URL_SQL = f"""
SELECT f[7] AS url,
       CAST(coalesce(sum(CASE WHEN f[10] = '-' THEN 0 ELSE {strict_int('f[10]', 'BIGINT')} END), 0) AS BIGINT) AS bytes,
       count(*) AS requests,
       count(*) FILTER (WHERE f[10] <> '-' AND {strict_int('f[10]', 'BIGINT')} IS NULL) AS unreadable
FROM ({LOG_FIELDS}) WHERE len(f) >= 12 GROUP BY 1
"""

SESSIONS_PER_CLIENT_SQL = f"""
SELECT client, count(*) AS requests,
       count(*) FILTER (WHERE prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 1800) AS sessions,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM (
  SELECT client, ts, lag(ts) OVER (PARTITION BY client ORDER BY ts, line_id) AS prev_ts
  FROM (SELECT f[1] AS client, strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, line_id
        FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')})
) GROUP BY client
"""

STATUS_PER_URL_DAY_SQL = f"""
SELECT CAST(strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS DATE) AS day, f[7] AS url, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(f[9], '[45][0-9]{{2}}')) AS errors,
       count(*) FILTER (WHERE regexp_full_match(f[9], '[45][0-9]{{2}}')) / count(*) AS error_rate
FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')} GROUP BY 1, 2
"""

CRAWLER_SHARE_PER_DAY_SQL = f"""
SELECT day, sum(n) AS requests, arg_min(client, (-n, client)) AS top_client, max(n) AS top_requests,
       max(n) / sum(n) AS top_share
FROM (
  SELECT CAST(strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS DATE) AS day, f[1] AS client, count(*) AS n
  FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')} GROUP BY 1, 2
) GROUP BY day
"""

REFERRER_HOSTS_PER_DAY_SQL = f"""
SELECT CAST(strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS DATE) AS day,
       nullif(lower(regexp_extract(f[11], '{REFERRER_HOST}', 1)), '') AS host,
       count(*) AS requests
FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')} GROUP BY 1, 2
"""

LOAD_ACCESS_LOG_TABLE_SQL = rf"""
SELECT line_id, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
                - (CASE WHEN f[5][1] = '-' THEN -1 ELSE 1 END) * to_minutes(CAST(f[5][2:3] AS INTEGER) * 60 + CAST(f[5][4:5] AS INTEGER)) AS requested_at,
       f[1] AS client, f[6] AS method, f[7] AS url, CAST(f[9] AS INTEGER) AS status,
       CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes,
       nullif(f[11], '-') AS referrer, array_to_string(f[12:], ' ') AS agent
FROM (SELECT * FROM ({LOG_FIELDS}) WHERE len(f) >= 12 AND {log_time_valid('f[4]')}
      AND regexp_full_match(f[5], '[+-]([01][0-9]|2[0-3])[0-5][0-9]') AND regexp_full_match(f[9], '[0-9]{{3}}'))
"""
