"""The tree search on clustered vectors with many ties, and lots of unlike vectors."""

import numpy as np
from pyspark.sql import functions as F

from quaystar.llm import nearest


def brute_force(ids, vectors, row, k):
    scores = vectors @ vectors[row]
    order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[row]]
    return [(int(ids[j]), int(scores[j])) for j in order[:k]]


def test_trees_one_after_the_other():
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (30, 6))
    vectors = (centres[rng.integers(0, 30, 6000)] + rng.integers(-1, 2, (6000, 6))).astype(float)
    ids = rng.permutation(6000)
    best = nearest.Best(ids[:400], vectors[:400], 5)
    for part in np.array_split(np.arange(6000), 3):
        best.search(nearest.kd_tree(ids[part], vectors[part].astype("<i1")))
    rows = best.rows().to_pylist()
    assert len(rows) == 400 * 5
    for n in range(400):
        assert [(r["vec_id"], r["score"]) for r in rows[5 * n : 5 * n + 5]] == brute_force(ids, vectors, n, 5)


def test_several_lots(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LOT_SIZE", 2000)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (2500, 4))
    rows = [(n, (v / nearest.SCALE).tolist()) for n, v in enumerate(vectors)] + [(20_000, [1e6, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = {}
    for r in nearest.top_k(df, F.col("vec_id") % 20 == 0, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {n: brute_force(np.arange(2500), vectors, n, 3) for n in range(0, 2500, 20)}


def test_no_vectors(spark):
    assert nearest.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).count() == 0
