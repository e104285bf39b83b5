"""Nearest neighbours against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from caredock.llm import neighbours


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 2, (3000, 1))
    x[100:130] = x[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3020, [0.0] * 48), (3040, [float("nan")] * 48), (3060, [None] * 48), (3080, [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = total = 0
    for q, found in got.groupby("query_id"):
        found, score = found.sort_values("rank"), x @ x[q]
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        hits, total = hits + len(set(best) & set(found.vec_id)), total + 20
        assert list(found["rank"]) == list(range(1, 21)) and np.allclose(found.score, score[found.vec_id])
        assert list(zip(-found.score, found.vec_id)) == sorted(zip(-found.score, found.vec_id))
    assert total == 150 * 20 and hits / total >= 0.9
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(df.where("vec_id < 3"), F.lit(True)).count() == 6
