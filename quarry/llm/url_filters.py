"""Allow and block rules for urls, matched by host suffix and path prefix.

A rule ``(host, path, verdict)`` fits its host and every subdomain when the
url's path starts with the rule's path.  Every url is expanded into the
expressions a rule could be filed under (each host suffix with each folder of
the path), the expressions meet the rules in an equi-join on a short hash,
and the full digest and the rest of the path confirm each meeting.  The
longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty when it is null or has no ``://``."""
    rest = r"(?s)^.*?://"
    host = F.regexp_extract(url, rest + r"([^/?#]*)", 1)
    path = F.regexp_extract(url, rest + r"[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _folders(path: Column) -> Column:
    """Every prefix of the path that ends in a slash, and the empty prefix."""
    parts = F.split(path, "/")
    inner = F.slice(parts, 1, F.size(parts) - 1)
    folders = F.transform(inner, lambda _, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), folders)


def _filed_under(rules: DataFrame) -> DataFrame:
    """Rules with the digest of their host and folder.  Among equal rules a block wins."""
    host, path = F.translate("host", UPPER, LOWER), F.col("path")
    return (
        rules.where(F.col("host").isNotNull() & path.isNotNull() & F.col("verdict").isNotNull())
        .groupBy(host.alias("_rule_host"), path.alias("_rule_path"))
        .agg(F.max("verdict").alias("_rule_verdict"))
        .withColumn("_rule_digest", F.sha2(F.concat("_rule_host", F.regexp_extract("_rule_path", "(?s)^(.*/)?", 0)), 256))
        .withColumn("_rule_short", F.substring("_rule_digest", 1, 8))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: Sequence[str] = (),
               default: str = "allow") -> DataFrame:
    """The columns ``keep`` of every row, then ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict (``allow`` or ``block``); rules with a
    null are ignored.  A url that no rule fits has a null ``rule`` and the
    ``default`` verdict; so have null urls and urls without ``://``.  Repeated
    rows stay repeated.  Columns other than ``keep`` are not read, so their
    names may clash with the added ones.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(
        F.struct(F.monotonically_increasing_id().alias("_row"), *[F.col(c) for c in keep]).alias("_page"),
        host.alias("_host"), path.alias("_path"),
    )
    expressions = (
        rows.withColumn("_suffix", F.explode(_host_suffixes(F.col("_host"))))
        .withColumn("_folder", F.explode(_folders(F.col("_path"))))
        .withColumn("_digest", F.sha2(F.concat("_suffix", "_folder"), 256))
        .withColumn("_short", F.substring("_digest", 1, 8))
    )
    fits = (
        (F.col("_short") == F.col("_rule_short"))
        & (F.col("_digest") == F.col("_rule_digest"))
        & F.col("_path").startswith(F.col("_rule_path"))
    )
    name = F.concat("_rule_host", "_rule_path")
    best = F.max(F.when(F.col("_rule_host").isNotNull(), F.struct(
        F.length(name).alias("length"), F.length("_rule_host").alias("host_length"), name.alias("rule"),
        F.col("_rule_verdict").alias("verdict"))))
    return (
        expressions.join(_filed_under(rules), fits, "left")
        .groupBy(F.col("_page._row").alias("_row"))
        .agg(F.first("_page").alias("_page"), F.first("_host").alias("_host"), F.first("_path").alias("_path"),
             best.alias("_best"))
        .select(*[F.col(f"_page.`{c}`").alias(c) for c in keep], F.col("_host").alias("host"),
                F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
                F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules, keep=["page_id"])
