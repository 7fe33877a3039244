"""A Merkle tree over the rows of a dataset, with a proof for every row.

Whoever keeps the root can later check any single row: folding its digest with
the digests beside its path must give the root again.

The tree is computed by time-forward processing.  Nodes are numbered so that
parents come after their children, and a priority queue ordered by number hands
every digest to its parent just when that parent's turn comes.  A second sweep
in reverse hands down, from parent to child, what the proofs have in common.
A task sweeps one block of neighbouring leaves; between blocks, Spark's sorted
shuffles carry the messages, so the queue never has to fit in one place.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.common import stored
from quarry.operators.joins import broadcast_if_small
from quarry.sources.tables import read_table

FANOUT = 3
#: Levels that one task works through: a block has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8
SPAN = FANOUT**BLOCK_LEVELS
#: Stands in a proof step for the digest that is being folded.
OWN = "*"


def digest(*parts: Column | str) -> Column:
    """SHA-256 of the parts joined, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in UTF-8 and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def sweep(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest above ``digests`` after ``levels`` levels, and each one's proof steps up to it.

    A step is the digests of a node's children in order, with ``OWN`` at the
    place of the one below.
    """
    starts, widths = [0], [len(digests)]
    for _ in range(levels):
        starts.append(starts[-1] + widths[-1])
        widths.append(-(-widths[-1] // FANOUT))
    queue = [(starts[1] + i // FANOUT, i, d) for i, d in enumerate(digests)] if levels else []
    children: dict[int, list[tuple[int, str]]] = {}
    top = digests[0]
    for level in range(1, levels + 1):
        for node in range(starts[level], starts[level] + widths[level]):
            children[node] = []
            while queue and queue[0][0] == node:
                _, child, below = heapq.heappop(queue)
                children[node].append((child, below))
            top = hashlib.sha256("".join(d for _, d in children[node]).encode()).hexdigest()
            if level < levels:
                heapq.heappush(queue, (starts[level + 1] + (node - starts[level]) // FANOUT, node, top))
    above: dict[int, list[str]] = {starts[-1]: []}
    for node in reversed(range(starts[1] if levels else 0, starts[-1] + 1 if levels else 0)):
        suffix, below = above.pop(node), children[node]
        for child, _ in below:
            above[child] = ["".join(OWN if c == child else d for c, d in below), *suffix]
    return top, [above[i] for i in range(len(digests))]


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_at``, their place from 0 within the group by ``order``, and ``_size``, the group's number of rows.

    Rows are sorted across all tasks, so a group of any size is spread over many.
    Only the numbers of rows of each group in each task are summed up.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_turn")), "sorted-leaves")
    tasks = ranged.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_in")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_turn").alias("_first"))
    everyone = Window.partitionBy("_group")
    before = F.sum("_n").over(everyone.orderBy("_in")) - F.col("_n") - F.col("_first")
    starts = stored(tasks.select("_group", "_in", before.alias("_shift"), F.sum("_n").over(everyone).alias("_size")), "leaf-starts")
    here = (F.col("_task") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group"))
    return ranged.join(broadcast_if_small(starts)[0], here).select(*rows.columns, (F.col("_turn") + F.col("_shift")).alias("_at"), "_size")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    levels = sum((F.when(F.col("_size") > FANOUT**i, 1).otherwise(0) for i in range(BLOCK_LEVELS)), F.lit(0))
    return nodes.withColumn("_block", F.floor(F.col("_at") / SPAN)).withColumn("_levels", levels)


def climb(nodes: DataFrame, group: str) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every round of blocks, leaves first, and each group's root.

    A round turns each block into one node.  A group with one node left waits for the others.
    """
    largest = nodes.agg(F.max("_size")).first()[0] or 1
    schema = StructType([nodes.schema[group], *StructType.fromDDL("_at long, _size long, digest string")])

    def upwards(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        first, (top, _) = block.slice(0, 1), sweep(block["digest"].to_pylist(), block["_levels"][0].as_py())
        size = -(-first["_size"][0].as_py() // SPAN)
        return pa.table({group: first[group], "_at": first["_block"], "_size": [size], "digest": [top]})

    rounds = []
    while True:
        rounds.append(nodes)
        nodes = stored(_in_blocks(nodes).select(group, "_block", "_at", "_size", "_levels", "digest").groupBy(
            group, "_block").applyInArrow(upwards, schema), "block-roots")
        largest = -(-largest // SPAN)
        if largest == 1:
            return rounds, nodes


def descend(rounds: list[DataFrame], above: DataFrame, group: str) -> DataFrame:
    """The leaves with their ``proof`` and ``roots``, given those of each group's root in ``above``."""
    for nodes in reversed(rounds):
        schema = StructType([*nodes.schema, *StructType.fromDDL("proof array<string>, roots array<string>")])
        names = nodes.columns

        def downwards(below: pa.Table, above: pa.Table) -> pa.Table:
            below = below.sort_by("_at")
            _, proofs = sweep(below["digest"].to_pylist(), below["_levels"][0].as_py())
            suffix, roots, texts = above["proof"][0].as_py(), above["roots"][0].as_py(), pa.list_(pa.string())
            return below.select(names).append_column("proof", pa.array([p + suffix for p in proofs], texts)).append_column(
                "roots", pa.array([roots] * len(below), texts))

        tops = above.select(group, F.col("_at").alias("_block"), "proof", "roots")
        above = _in_blocks(nodes).groupBy(group, "_block").cogroup(tops.groupBy(group, "_block")).applyInArrow(downwards, schema)
    return above


def merkle_proofs(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` and ``root``.

    ``rows`` has a ``digest`` each and no column that this adds or that starts
    with an underscore.  The rows of a group, sorted by ``order``, are the leaves
    below its subroot; the subroots, sorted by ``group`` with null first, are the
    leaves below the root.  ``FANOUT`` neighbours at a time have a common parent.
    ``fold`` leads from any row's digest and proof to the root.  Equal rows are
    leaves of their own.  A table without rows has no root.
    """
    rounds, subroots = climb(numbered(rows, group, [*order, "digest"]), group)
    groups = numbered(subroots.select(group, "digest").withColumn("_all", F.lit(0)), "_all", [group])
    group_rounds, root = climb(groups, "_all")
    start = root.select("_all", "_at", F.array().cast("array<string>").alias("proof"), F.array("digest").alias("roots"))
    tops = descend(group_rounds, start, "_all").select(
        group, F.lit(0).cast("long").alias("_at"), "proof", F.concat(F.array("digest"), "roots").alias("roots"))
    proved = descend(rounds, stored(tops, "subroot-proofs"), group)
    return proved.select(*rows.columns, "proof", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its text still leads to the root.

    To show that changes are found, half of the documents are checked with their line breaks lost.
    """
    documents = read_table(spark, tables_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", row_digest([*others, F.col("text")]).alias("digest"), row_digest([*others, lost]).alias("found"))
    proved = merkle_proofs(leaves, "source", ["doc_id"]).withColumn("folded_root", fold(F.col("found"), F.col("proof")))
    siblings = F.replace(F.array_join("proof", ""), F.lit(OWN), F.lit(""))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
