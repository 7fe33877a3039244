"""Quality rules whose failures are judged per host.

Every document is measured by a few rules on its whole text.  Failures are
counted per host, and each host's failure rate is shrunk toward the rate of
all hosts with a beta prior fitted to the hosts themselves, so a host with
three documents is not condemned by one of them.  A host whose shrunk rate is
too high fails as a whole.  On all others the rate sets how far a document may
exceed the limits itself: the more of a host fails a rule, the less is let pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, words
from quarry.sources.tables import read_table

#: The rules: what makes a document fail, on the columns of ``measure``.  Limits are widened by ``slack``.
RULES = {
    "base": "base_failed",
    "symbols": "n_symbols > 0.1 * {slack} * n_words",
    "duplicate_lines": "n_dup_lines > 0.3 * {slack} * n_lines",
    "word_length": "n_words > 0 AND word_chars NOT BETWEEN 2 / {slack} * n_words AND 15 * {slack} * n_words",
}
#: Weight of the prior, in documents, where the hosts do not tell one.
DEFAULT_WEIGHT, MAX_WEIGHT = 20.0, 10_000.0


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def _packed_windows(tokens: Column, bits: Column) -> Column:
    """One sorted number for each 3-word window: its hash, with the low ``bits``
    replaced by the window's position.  Equal windows become neighbours."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda word, i: _shift(
        "shiftleft", _shift("shiftright", F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)), bits), bits) + i))


def _repeated_positions(windows: Column, bits: Column) -> Column:
    """Sorted positions of the windows that have an equal neighbour."""
    def repeated(x: Column, i: Column) -> Column:
        key = _shift("shiftright", x, bits)
        return (_shift("shiftright", F.get(windows, i - 1), bits) == key) | (
            _shift("shiftright", F.get(windows, i + 1), bits) == key)

    def position(x: Column) -> Column:
        return x - _shift("shiftleft", _shift("shiftright", x, bits), bits)

    return F.sort_array(F.transform(F.filter(windows, repeated), position))


def _covered(positions: Column) -> Column:
    """How many words the 3-word windows at these positions cover."""
    new = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def measure(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and what the rules look at, over whole texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words in 3-word windows found twice or more) and
    ``base_failed`` (under 50 words, or over half of them repeated).  A null
    text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    return (
        documents.select(*keep, words(text).alias("_words"),
                         F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                         F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
        .withColumns({"_bits": F.length(F.bin(F.size("_words"))), "n_words": F.size("_words").cast("long"),
                      "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                      "n_lines": F.size("_lines").cast("long"),
                      "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
        .withColumn("_windows", _packed_windows(F.col("_words"), F.col("_bits")))
        .withColumn("_positions", _repeated_positions(F.col("_windows"), F.col("_bits")))
        .withColumn("n_repeat_words", _covered(F.col("_positions")))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .drop("_words", "_lines", "_bits", "_windows", "_positions")
    )


def host_failure_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: documents and, for each rule, the shrunk failure rate.

    The prior of a rule is the beta distribution with the mean and variance of
    the hosts' own rates; with one host, or equal rates, it weighs
    ``DEFAULT_WEIGHT`` documents.
    """
    counts = stored(
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("n_docs"), *[F.count_if(F.expr(rule.format(slack=1))).alias(name) for name, rule in RULES.items()]),
        "host-failures",
    )
    over_hosts = counts.agg(*[x for name in RULES for x in (
        (F.sum(name) / F.sum("n_docs")).alias(f"{name}_mean"), F.var_pop(F.col(name) / F.col("n_docs")).alias(f"{name}_var"))]).first()
    rates = []
    for name in RULES:
        mean, variance = over_hosts[f"{name}_mean"] or 0.0, over_hosts[f"{name}_var"]
        weight = min(max(mean * (1 - mean) / variance - 1, 1.0), MAX_WEIGHT) if variance else DEFAULT_WEIGHT
        rates.append(((F.col(name) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{name}_rate"))
    return counts.select("host", "n_docs", *rates)


def apply_host_rules(documents: DataFrame, host: str = "source", keep: Sequence[str] = ("doc_id",),
                     max_rate: float = 0.5) -> DataFrame:
    """``measure`` of every document plus ``host_failed`` and ``kept``.

    A host fails when its shrunk rate of any rule exceeds ``max_rate``.  A
    document is kept when neither its host failed nor it fails a rule itself.
    It may exceed a limit by the share that its host's rate stays below
    ``max_rate``.  Documents without a host are judged like those of a host
    without failures.  Repeated rows stay repeated; columns other than
    ``keep``, ``text`` and ``host`` are not read.
    """
    measured = stored(measure(documents.withColumn("_host", F.col(host)), [*keep, "_host"]), "document-rules")
    rates = host_failure_rates(measured, "_host")
    names = [f"{name}_rate" for name in RULES]
    rates = rates.select(F.col("host").alias("_host"), *[F.col(name).alias(f"_{name}") for name in names])
    fails = [F.expr(rule.format(slack=f"(1 + {max_rate} - coalesce(_{name}, 0))")) for name, rule in zip(names, RULES.values())]
    return (
        measured.join(rates, "_host", "left")
        .withColumn("host_failed", F.coalesce(F.greatest(*[F.col(f"_{name}") for name in names]) > max_rate, F.lit(False)))
        .withColumn("kept", ~F.col("host_failed") & ~reduce(Column.__or__, fails))
        .drop("_host", *[f"_{name}" for name in names])
    )


def host_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and the verdict of every document; its source is its host."""
    judged = apply_host_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_failed")
