"""Site-hit jobs: parsing ``count url`` lines, per-site sums routed to an
own-site output or an other output, and positional pairing of two orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utf16_sort_key
from quarry.operators import layout, sets
from quarry.operators.parse import parse_hits, rejected, valid, valid_hits
from quarry.plans._sql import VALID_HITS
from quarry.session import run_folder
from quarry.sources.tables import SITE_HITS, read_table
from quarry.sources.text_files import write_routed

OWN_HOST = "www.own-site.example"
ROUTES = ("self", "other")


def parse_site_hits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``line_id, hits, site`` of valid lines; the rest go to a quarantine table."""
    folder = run_folder(spark, "parse_site_hits", out)
    parsed = parse_hits(read_table(spark, tables_dir, SITE_HITS).select("line_id", "line"))
    rejected(parsed, SITE_HITS).write.parquet(f"{folder}/quarantine")
    return valid(parsed).select("line_id", "hits", "site")


def routed_site_hits(hits: DataFrame, own_host: str = OWN_HOST) -> DataFrame:
    """Summed hits per site with ``route``: ``self`` when the site contains
    the own host anywhere (case-sensitive), else ``other``.  A sum beyond the
    64-bit range is null."""
    sums = hits.groupBy("site").agg(F.try_sum("hits").alias("hits"))
    route = F.when(F.col("site").contains(own_host), F.lit("self")).otherwise(F.lit("other"))
    return sums.select(route.alias("route"), "site", "hits")


def site_hits_routed(spark: SparkSession, tables_dir: str, out: str | None = None,
                     own_host: str = OWN_HOST) -> DataFrame:
    """Per-site sums written as ``hits site`` lines into one UTF-8 text
    folder per route, ``self`` and ``other``.

    The per-site sums (one row per site) are saved first; both folders are
    written from the saved copy, which is also returned, so the log is read once.
    """
    folder = run_folder(spark, "site_hits_routed", out)
    hits = valid_hits(read_table(spark, tables_dir, SITE_HITS).select("line_id", "line"))
    routed = layout.save_table(routed_site_hits(hits, own_host), f"{folder}/rows")
    line = F.concat_ws(" ", F.coalesce(F.col("hits").cast("string"), F.lit("null")), "site")
    write_routed(routed, "route", line, folder, routes=ROUTES)
    return routed


def zip_sorted_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair the k-th line by line id with the k-th line by text (UTF-16 order,
    ties by line id)."""
    lines = read_table(spark, tables_dir, SITE_HITS).select("line_id", "line")
    zipped = sets.zip_rows(
        lines.select("line_id"),
        lines.select("line_id", "line"),
        [F.col("line_id")],
        [utf16_sort_key("line"), F.col("line_id")],
    )
    return zipped.select("pos", "left_line_id", "right_line_id")


# --- DuckDB statements of the results (used as test oracles) -----------------

PARSE_SITE_HITS_SQL = VALID_HITS

SITE_HITS_ROUTED_SQL = f"""
SELECT CASE WHEN contains(site, 'www.own-site.example') THEN 'self' ELSE 'other' END AS route,
       site, CAST(sum(hits) AS BIGINT) AS hits
FROM ({VALID_HITS}) GROUP BY site
"""
