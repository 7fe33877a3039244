"""Mix sources to target weights by capped water-filling.

Each source gets its weight's share of the total size, but never more than
``max_epochs`` times what it holds.  What a full source cannot take is shared
by weight among the others, until no source is above its cap.  A source is
then repeated a whole number of times, and the rest of its target is filled
from its documents in a seeded order; the document at the edge is cut, so
every target is met to the word.

The plan of a mix is one row per source, so documents never move: each finds
its source's row and compares its own draw with the edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import NOT_WORD, stored, word_count
from quarry.sources.tables import read_table

MAX_EPOCHS, SEED = 3.0, 20
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: The upper bits of a draw cut a source into 4,096 slices that are summed up
#: first, so no task sorts all documents of a source.
SLICE_SHIFT = 52


def draw(seed: int) -> Column:
    """The seeded place of a document among those of its source.  Reruns agree."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def repeating_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the weights in turn, by code point order of ``source``, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight).

    One pass over the small table of sources for each round of overflow; only
    sums come back to Spark's driver.  A source of size 0 gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        sums = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("full"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        raised = (total - sums["full"]) / sums["open"] if sums["open"] else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))
        level = raised


def plan_mix(sizes: DataFrame, weights=repeating_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs``
    (whole repetitions), ``edge`` (documents drawn below it are taken once
    more) and ``edge_words`` (taken of each document drawn exactly there).

    ``sizes`` has source, size and draw for every document.  ``weights`` adds
    a weight to a table of sources.  A null source is a source of its own.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    sources = water_fill(weights(totals), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(
        sources.withColumn("epochs", epochs.cast("long")).withColumn(
            "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "source-targets")

    def edge_of(groups: DataFrame, order: str, start: Column) -> DataFrame:
        """The group of each source in which its rest runs out."""
        earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        placed = groups.withColumn("before", start + F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        return placed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))

    wanted = sources.select(F.col("source").alias("_source"), "rest")
    cut = sizes.withColumn("slice", F.shiftright("draw", SLICE_SHIFT))
    slices = cut.groupBy("source", "slice").agg(F.sum("size").alias("words")).join(
        wanted, F.col("source").eqNullSafe(F.col("_source")))
    edge_slices = stored(edge_of(slices, "slice", F.lit(0)).select("_source", F.col("slice").alias("_slice"), "rest",
                                                                   F.col("before").alias("start")), "source-slices")
    draws = (
        cut.join(edge_slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .groupBy("source", "draw").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"),
                                       F.first("rest").alias("rest"), F.first("start").alias("start"))
    )
    edges = edge_of(draws, "draw", F.col("start")).select(
        F.col("source").alias("_source"), F.col("draw").alias("edge"),
        F.floor((F.col("rest") - F.col("before")) / F.col("n")).alias("edge_words"))
    # No edge: the rest is the whole source.
    return stored(
        sources.join(edges, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "epochs",
            F.coalesce("edge", F.when(F.col("rest") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))).alias("edge"),
            F.coalesce("edge_words", F.lit(0)).alias("edge_words")), "mix-plan")


def _with_plan(documents: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    renamed = plan.select([F.col(c).alias(f"_{c}") for c in plan.columns])
    return documents.join(renamed, F.col(source).eqNullSafe(F.col("_source")))


def mix_amounts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``sizes`` with its source's ``source_size`` and ``target`` and with ``taken``:
    the words the mix takes of each document, repeats counted."""
    part = F.when(F.col("draw") < F.col("_edge"), F.col("size")).when(
        F.col("draw") == F.col("_edge"), F.col("_edge_words")).otherwise(0)
    return _with_plan(sizes, plan, "source").select(
        *sizes.columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_epochs") * F.col("size") + part).cast("long").alias("taken"))


def document_sizes(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words; 0 for a null text) and ``draw``."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))


def mix_documents(documents: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
                  weights=repeating_weights) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as the mix takes it.

    The one document per source that is taken in part appears once more with
    its leading words.  Documents without words follow their source's epochs.
    """
    plan = plan_mix(stored(document_sizes(documents, seed), "document-sizes"), weights, max_epochs)
    rows = _with_plan(documents.withColumn("_draw", draw(seed)), plan, "source")
    whole = F.col("_epochs") + (F.col("_draw") < F.col("_edge")).cast("long")
    # Each piece keeps the blanks before its word, so the cut text is a true prefix.
    pieces = F.split("text", rf"(?<=[^\x20\x09-\x0D])(?={NOT_WORD})")
    prefix = F.array_join(F.slice(pieces, 1, F.col("_edge_words").cast("int")), "")
    in_part = (F.col("_draw") == F.col("_edge")) & (F.col("_edge_words") > 0)
    texts = F.concat(F.array_repeat("text", whole.cast("int")), F.when(in_part, F.array(prefix)).otherwise(F.array()))
    columns = [F.col("_copy").alias("text") if c == "text" else F.col(c) for c in documents.columns]
    return rows.withColumn("_copy", F.explode(texts)).select(*columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes of each."""
    sizes = stored(document_sizes(read_table(spark, tables_dir, "documents")), "document-sizes")
    return mix_amounts(sizes, plan_mix(sizes)).select("doc_id", "size", "source_size", "target", "taken")
