"""Exact search for the largest inner products with an M-tree.

Vectors get one more coordinate that brings all of them to the same length.
The largest inner products are then the smallest distances, and a metric tree
finds them: every node is a page of vectors around a center, with the radius
that covers them and the distance from the center of the node above.  The
search opens the most promising node first, and by the triangle inequality the
stored distances rule out nodes and vectors that were never compared.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PAGE, FANOUT = 128, 16
#: A task searches one tree of about this many vectors for this many queries.
TREE_SIZE, QUERIES = 8192, 4096


class MetricTree:
    """An M-tree over the rows of ``vectors`` (integers held as doubles)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(1)
        self.reach = float(squares.max(initial=0.0))
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.root = self._node(np.arange(len(ids)), None)

    def _node(self, rows: np.ndarray, above: np.ndarray | None) -> dict:
        center = self.points[rows].mean(0)
        away = np.sqrt(((self.points[rows] - center) ** 2).sum(1))
        node = {"center": center, "radius": away.max(initial=0.0),
                "from_above": 0.0 if above is None else float(np.sqrt(((center - above) ** 2).sum()))}
        if len(rows) <= PAGE:
            return node | {"rows": rows, "away": away}
        pivots = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        nearest = ((pivots**2).sum(1) - 2 * self.points[rows] @ pivots.T).argmin(1)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # copies of one vector fill pages in turn
            nearest = np.arange(len(rows)) * FANOUT // len(rows)
        return node | {"below": [self._node(rows[nearest == i], center) for i in np.unique(nearest)]}

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) other than the query itself; equal scores by smaller id."""
        q, length = np.append(query, 0.0), float((query**2).sum())
        slack = 1e-6 * (1 + math.sqrt(self.reach + length))

        def distance(point: np.ndarray) -> float:
            return float(np.sqrt(((q - point) ** 2).sum()))

        def limit() -> float:
            """No vector farther than this can be among the best."""
            return math.sqrt(max(self.reach + length - 2 * best[0][0], 0.0)) + slack if len(best) == k else math.inf

        best: list[tuple[int, int]] = []
        to_root = distance(self.root["center"])
        waiting = [(max(to_root - self.root["radius"], 0.0), 0, to_root, self.root)]
        count = 1
        while waiting:
            nearest, _, to_center, node = heapq.heappop(waiting)
            if nearest > limit():
                break
            for child in node.get("below", ()):
                if abs(to_center - child["from_above"]) - child["radius"] <= limit():
                    to_child = distance(child["center"])
                    if to_child - child["radius"] <= limit():
                        heapq.heappush(waiting, (max(to_child - child["radius"], 0.0), count, to_child, child))
                        count += 1
            if "rows" in node:
                rows = node["rows"][np.abs(to_center - node["away"]) <= limit()]
                scores = self.vectors[rows] @ query
                for score, vec_id in zip(scores.tolist(), self.ids[rows].tolist()):
                    found = (int(score), -vec_id)
                    if vec_id != query_id and (len(best) < k or found > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, found)
        return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` largest
    inner products with the vectors of other ids, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, integers whose products stay below
    2^53.  Shorter vectors count as having zeros at their end.  Vectors are dealt to trees and queries to parts
    of bounded size, every part visits every tree, and the trees' best are merged.
    """
    (n_vectors, longest), (n_queries, longest_query) = (
        df.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for df in (vectors, queries))
    trees, parts = max(1, math.ceil(n_vectors / TREE_SIZE)), max(1, math.ceil(n_queries / QUERIES))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(max(longest, longest_query, 1)) - F.size("vector"))
    vectors, queries = (df.select("vec_id", F.concat("vector", zeros).alias("vector")) for df in (vectors, queries))
    turn = F.monotonically_increasing_id()

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = vectors.select("vec_id", "vector", F.pmod(F.xxhash64(turn), F.lit(trees)).cast("int").alias("tree")).withColumn(
        "part", everywhere(parts))
    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64(turn), F.lit(parts)).cast("int").alias("part")).withColumn(
        "tree", everywhere(trees))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
            return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)

        rows = []
        if left.num_rows and right.num_rows:
            tree = MetricTree(*matrix(left))
            for query_id, query in zip(*matrix(right)):
                rows += [(int(query_id), vec_id, score) for score, vec_id in tree.search(int(query_id), query, k)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    found = indexed.groupBy("tree", "part").cogroup(asked.groupBy("tree", "part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``vector``, each component x as floor(1024 * x), and ``others``.

    Vectors that are null, or hold a null or a component that is not finite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"), *others)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
