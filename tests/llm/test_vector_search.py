import math
import random

import numpy as np

from quayside.llm.vector_search import nearest_vectors


def brute_force(rows, queries, k):
    def whole(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(256 * x) for x in v]

    vectors = {i: whole(v) for i, v in rows if i is not None}
    out = []
    for q in {i for i, _ in queries if i is not None}:
        if vectors[q] is None:
            continue
        scored = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if v is not None and i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    for dims, n in ((64, 900), (3, 300), (5, 4)):
        rows = [(i, [float(np.float32(x)) for x in rng.normal(size=dims) + (i % 7)]) for i in range(n)]
        rows += [(n + 50, rows[1][1]), (n + 51, None), (n + 52, [float("nan")] * dims), (n + 53, [None] + [1.0] * (dims - 1))]
        rows += [(n + 54, [0.0] * dims), (n + 55, [1.0, 2.0]), (n + 56, []), (None, rows[0][1]), rows[2], rows[2]]
        random.Random(2).shuffle(rows)
        vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
        queries = vectors.where("vec_id % 5 = 0 or vec_id = 2")
        got = nearest_vectors(vectors, queries)
        expected = brute_force(rows, [r for r in rows if r[0] is not None and (r[0] % 5 == 0 or r[0] == 2)], 5)
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
