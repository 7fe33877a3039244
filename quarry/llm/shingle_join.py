"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and a document becomes a point: its number of
shingles in each group.  The sum of the smaller coordinates of two points is
never below the number of shingles they share, so most pairs fall to a few
additions, and only survivors have their whole sets compared.

Pairs are not drawn from all points.  Two sets that are similar enough share
one of their rarest shingles, a fixed share of each set, so documents meet in
the buckets of those shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import per_batch, stored
from quarry.llm.components import connect_buckets
from quarry.operators.joins import broadcast_if_small
from quarry.sources.tables import read_table

#: Fewest coordinates of a point.  Larger sets have more, so that no coordinate counts many shingles.
GROUPS = 64
#: Smaller groups of which only odd and even counts are kept; a multiple of 64.
ODD_GROUPS = 512
#: Shingles are ranked by how common the 65,536 cells of their hashes are.
CELL_BITS = 16
CELLS = 1 << CELL_BITS
NO_ID = 2**63 - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the table lasts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    Words are cut at blanks, and A-Z count as a-z.  A shorter text is one
    shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(len(codes) - size + 1, 1)
    out = np.full(count, min(len(codes), size), np.uint64)
    for i in range(min(size, len(codes))):
        out = (out ^ codes[i:i + count]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """``node`` (one number per distinct set) and ``shingles``, the sorted set, of
    every text that has a word."""
    def make():
        hashes = WordHashes()

        def convert(batch: pa.RecordBatch) -> list:
            sets = [s for s in (shingle_set(text, size, hashes) for text in batch["text"].to_pylist()) if len(s)]
            return [list(map(set_number, sets)), [s.view("i8") for s in sets]]

        return convert

    return per_batch(documents.select("text"), 500, "node long, shingles array<long>", make)


def set_number(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def group_counts(codes: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its shingles each group has.

    The number of groups is a power of two, about a fourth to an eighth of a large set's size.
    """
    groups = max(GROUPS, 1 << (len(codes) // 4).bit_length() >> 1)
    return np.bincount(codes % np.uint32(groups), minlength=groups).astype("i4")


def most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """What the smaller coordinates of two points add up to; their sets share no more shingles.

    The point with more groups is folded to as many as the other has.
    """
    groups = min(len(a), len(b))
    return int(np.minimum(a.reshape(-1, groups).sum(0), b.reshape(-1, groups).sum(0)).sum())


def cell_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each cell of their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(CELLS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = [shingle_set(text, size, hashes) for text in batch["text"].slice(start, 500).to_pylist()]
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype("i4")), pa.array(counts[cells])], ["cell", "n"])

    total = np.zeros(CELLS, np.int64)
    for row in documents.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[row["cell"]] = row["n"]
    return total


def document_points(documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """What the join knows of every document without its whole set.

    ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (one number per distinct set; null for
    an empty one), ``point`` (group counts), ``odd`` (which of many smaller
    groups have an odd count, one bit each) and ``rare``: as many of the rarest
    shingles as two similar sets cannot both lack.
    """
    common = cell_counts(documents, size)

    def make():
        hashes = WordHashes()

        def convert(batch: pa.RecordBatch) -> list:
            columns = [], [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, size, hashes)
                codes = (shingles >> np.uint64(32)).astype("u4")
                order = np.lexsort((codes, common[codes >> np.uint32(32 - CELL_BITS)]))
                rare = shingles[order[: int((1 - similarity) * len(codes) + 1e-9) + 1]]
                odd = np.bincount(codes % ODD_GROUPS, minlength=ODD_GROUPS) % 2
                for column, value in zip(columns, (
                        len(shingles), set_number(shingles) if len(shingles) else None,
                        group_counts(codes),
                        np.packbits(odd.astype(bool)).view("i8"), rare.view("i8"))):
                    column.append(value)
            return [batch["doc_id"], batch["text_hash"], *columns]

        return convert

    return per_batch(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"), 500,
                     "doc_id long, text_hash long, n_shingles long, node long, point array<int>, odd array<long>, rare array<long>", make)


def may_be_similar(percent: int):
    """Whether the sizes and odd groups of two documents allow ``percent`` of their union to be shared.

    With sizes n and m, at most (100 - percent) * (n + m) / (100 + percent)
    shingles may be in one of the sets only.  Every small group that is odd in one
    set and even in the other holds such a shingle.
    """
    def condition(a: Column, b: Column) -> Column:
        apart = sum((F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(ODD_GROUPS // 64)), F.lit(0))
        sizes = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
        return sizes & ((100 + percent) * apart <= (100 - percent) * (a["n"] + b["n"]))

    return condition


def within_minima(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs whose points allow ``percent`` of the union to be shared.

    The sets must share percent * (n + m) / (100 + percent) shingles, and the
    smaller coordinates of their points add up to at least as many.
    """
    left, right = (described.select(F.col("node").alias(x), F.col("item.n").alias(f"{x}_n"), F.col("point").alias(f"{x}_point")) for x in "ab")

    def make():
        def convert(batch: pa.RecordBatch) -> list:
            sizes = batch["a_n"].to_numpy() + batch["b_n"].to_numpy()
            points = zip(*([point.values.to_numpy() for point in batch[x]] for x in ("a_point", "b_point")))
            most = np.fromiter((most_shared(a, b) for a, b in points), np.int64, batch.num_rows)
            enough = pa.array((100 + percent) * most >= percent * sizes)
            return [batch[x].filter(enough) for x in "ab"]

        return convert

    return stored(per_batch(pairs.join(left, "a").join(right, "b"), 1000, "a long, b long", make), "pairs-within-minima")


def similar(pairs: DataFrame, documents: DataFrame, points: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union.

    Only one document of each set in question is read again.
    """
    pairs = within_minima(pairs, described, percent)
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-nodes")
    near = broadcast_if_small(wanted)[0]
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    holders = stored(points.join(near, "node").groupBy("node").agg(F.min(doc).alias("_doc")).select("_doc").distinct(), "near-documents")
    texts = documents.select(doc.alias("_doc"), "text").join(broadcast_if_small(holders)[0], "_doc", "left_semi")
    known = stored(shingle_sets(texts, size).join(near, "node", "left_semi").dropDuplicates(["node"]), "near-sets")
    left, right = (known.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * union)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``text_hash`` and ``group`` of every document.

    Documents link when their sets of ``size``-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest doc_id
    reachable through links; ``group`` is a number of the component, whatever its ids.  Documents without words link with nothing.  Rows
    that repeat an id are documents of their own; a null id never names a
    component that has another.
    """
    sets = stored(document_points(documents, size, percent / 100), "document-points")
    distinct = stored(sets.where("node IS NOT NULL").dropDuplicates(["node"]).select(
        "node", "rare", "point", F.struct(F.col("n_shingles").alias("n"), "odd").alias("item")), "distinct-points")
    labels = connect_buckets(distinct.select("node", F.explode("rare").alias("bucket")),
                             lambda nodes: distinct.select("node", "point", "item").join(nodes, "node", "left_semi"), may_be_similar(percent),
                             lambda pairs, described: similar(pairs, documents, sets, described, size, percent))
    lowest = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("low"))
    if labels is not None:
        lowest = lowest.join(labels, "node", "left").withColumn("group", F.coalesce("component", "node"))
        named = lowest.groupBy("group").agg(F.min("low").alias("component_id"))
        lowest = lowest.join(named, "group").select("node", "group", "component_id")
    else:
        lowest = lowest.select("node", F.col("node").alias("group"), F.col("low").alias("component_id"))
    return sets.select("doc_id", "text_hash", "n_shingles", "node").join(stored(lowest, "set-components"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "group")


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that of the smallest id.

    Documents without words stay.  Rows are told apart by id and text, so a text
    stays when another one under the same id goes.  Of rows equal in both, one stays.
    ``documents`` has no columns ``_doc`` and ``_hash``.
    """
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"), F.col("text_hash").alias("_hash")]
    groups = stored(near_duplicates(documents, size, percent).where("n_shingles > 0").select(*key, "group"), "document-groups")
    smallest = groups.groupBy("group").agg(F.min("_doc").alias("low"))
    first = groups.join(smallest, "group").where("_doc = low").groupBy("group", "low").agg(F.min("_hash").alias("first"))
    lost = groups.join(first, "group").where("_doc <> low OR _hash <> first").select("_doc", "_hash").distinct()
    repeated = groups.groupBy("_doc", "_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_doc", "_hash")
    keyed = documents.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_hash": F.xxhash64("text")})
    kept = keyed.join(broadcast_if_small(stored(lost, "lost-documents"))[0], ["_doc", "_hash"], "left_anti")
    repeated = stored(repeated, "repeated-documents")
    if repeated.isEmpty():
        return kept.select(documents.columns)
    side = broadcast_if_small(repeated)[0]
    once = kept.join(side, ["_doc", "_hash"], "left_semi").dropDuplicates(["_doc", "_hash"])
    return kept.join(side, ["_doc", "_hash"], "left_anti").unionByName(once).select(documents.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word shingles."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
