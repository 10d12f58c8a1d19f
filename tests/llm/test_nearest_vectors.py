import numpy as np
from pyspark.sql import functions as F

from hitlens.llm import nearest_vectors


def test_recall_against_brute_force_and_odd_rows(spark):
    chance = np.random.default_rng(1)
    centres = chance.standard_normal((12, 24)) * 2
    vectors = centres[chance.integers(0, 12, 3000)] + chance.standard_normal((3000, 24))
    vectors[100:140] = vectors[99]  # repeated vectors tie
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors.nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -score.round(9))) if i != q][:20]
        assert len(got[q]) == 20
        hits += len(set(best) & {i for i, _ in got[q]})
    assert len(got) == 150 and hits >= 0.9 * 3000
    few = nearest_vectors.nearest(rows.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3, 4]
    again = rows.where("vec_id < 3").unionByName(rows.where("vec_id < 3"))
    assert sorted((r.query_id, r.rank, r.vec_id > 2) for r in nearest_vectors.nearest(again, F.col("vec_id") == 0).collect()) == [(0, 1, False), (0, 2, False)]
    assert nearest_vectors.nearest(rows.limit(0), F.lit(True)).count() == 0
