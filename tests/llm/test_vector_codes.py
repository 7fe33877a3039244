"""Vector codes, against plain loops over Python integers."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from quarry.llm import vector_codes


def plain_codes(vectors, entries, rounds):
    """Codes, errors and codebooks of {vec_id: integers}, every entry compared each time."""
    width = len(next(iter(vectors.values()))) // 4
    books = [[vectors[i][p * width:(p + 1) * width] for i in sorted(vectors)[:entries]] for p in range(4)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for last in [False] * rounds + [True]:
        found = {v: [nearest(x[p * width:(p + 1) * width], books[p]) for p in range(4)] for v, x in vectors.items()}
        if last:
            return {v: ([i for _, i in f], sum(d for d, _ in f)) for v, f in found.items()}, books
        for p in range(4):
            members = defaultdict(list)
            for v, f in found.items():
                members[f[p][1]].append(vectors[v][p * width:(p + 1) * width])
            for i, rows in members.items():
                books[p][i] = [sum(column) // len(rows) for column in zip(*rows)]


def test_codes_equal_full_scans(spark, scratch_dir):
    draw = random.Random(0)
    rows = [(i, [draw.choice([-0.5, 0.25, 1.0]) + draw.gauss(0, 0.05) for _ in range(8)], draw.choice([None, 1, 2])) for i in range(700)]
    rows += [(700 + i, rows[3][1], 1) for i in range(40)]  # copies of one vector
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [0.0] * 7 + [None], 2), (903, [float("inf")] * 8, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    vectors = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v, _ in rows}
    codes, books = plain_codes(vectors, 256, 4)
    per_label = defaultdict(int)
    for i, _, label in rows:
        per_label[label] += codes[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, scratch_dir).collect()}
    assert found == {i: (bytes(codes[i][0]).hex(), codes[i][1], per_label[label], digest) for i, _, label in rows}


def test_vectors_of_any_length(spark):
    rows = [(1, [3, 4, 5], "x"), (2, [], "x"), (2, [], "x"), (3, [3, 4, 5, 0, 9], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, note string")
    coded, codebooks = vector_codes.compress_vectors(vectors, entries=4)
    assert codebooks.shape == (4, 4, 2) and coded.columns == ["vec_id", "vector", "note", "code", "error"]
    assert [r.error for r in coded.collect()] == [0] * 4
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0


def test_net_displacement_saves_scans():
    draw = np.random.default_rng(0)
    centers = draw.normal(0, 300, (16, 4))
    points = np.floor(np.repeat(centers, 200, 0) + draw.normal(0, 5, (3200, 4)))
    history = [centers.round() + 40, centers.round() + 3, centers.round()]
    code, bound, stamp = np.zeros(3200, int), np.full(3200, -1.0), np.zeros(3200, int)
    scans = [vector_codes.Assigner(history[:n]).assign(points, code, bound, stamp)[1] for n in (1, 2, 3)]
    assert scans[0] == 3200 and scans[2] < 320
    assert (code == vector_codes.distances(points, history[-1]).argmin(1)).all()
