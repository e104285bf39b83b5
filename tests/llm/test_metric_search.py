"""Exact largest products against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from caredock.llm import metric_search as ms


def brute(x, queries, ids, k=5):
    out = []
    for q in queries:
        score = x @ x[ids.index(q)]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out += [(q, r + 1, ids[i], int(score[i])) for r, i in enumerate(best)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12)) * 3
    x = centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 12)) * 0.1
    x[500:1900] = x[500]  # many equal vectors
    x[7] = 0
    whole = np.floor(256 * x).astype(np.int64)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(4000, None), (4050, [float("nan")] * 12), (4100, [None] * 12), (4150, [1.0] * 5), (4200, []), (4250, [1e300] * 12)]
    df = spark.createDataFrame(rows + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, tree string")
    want = brute(whole, range(0, 4000, 50), list(range(4000)))
    for tree_rows, task_queries in ((300, 30), (8192, 200_000)):
        got = ms.largest_products(ms.quantised(df), F.col("vec_id") % 50 == 0, tree_rows=tree_rows, task_queries=task_queries)
        assert sorted(map(tuple, got.collect())) == want


def test_small_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, -1.0]), (2, [3.0, -1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = ms.largest_products(ms.quantised(df), F.lit(True), k=5).collect()
    one, two = 1 * 3 * 65536 - 2 * 65536, 0
    assert sorted(map(tuple, got)) == [
        (1, 1, 2, one), (1, 2, 2, one), (1, 3, 3, two), (2, 1, 1, one), (2, 2, 3, two), (3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)
    ]
    assert ms.largest_products(ms.quantised(df.limit(0)), F.lit(True)).count() == 0
    assert ms.largest_products(ms.quantised(df.where("vec_id = 3")), F.lit(True)).count() == 0


def test_pages_far_away_are_skipped():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(2000, 8)) * 0.05 + c for c in np.eye(8) * 10])
    longest = (x**2).sum(axis=1).max()
    points = np.column_stack([x, np.sqrt(longest - (x**2).sum(axis=1))])
    tree, computed = ms.build(points, np.arange(len(x))), []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            computed.append(len(self))
            return np.asarray(self) @ other

    def count(page):
        if page.below:
            for p in page.below:
                count(p)
        else:
            page.rows = page.rows.view(Counted)

    count(tree[1])
    ids = ms.search(tree, x[:1], np.array([0]), longest, 5, np.array([-np.inf]))[0][0]
    assert list(ids) == [i for i in np.lexsort((np.arange(len(x)), -(x @ x[0]))) if i][:5]
    assert sum(computed) < len(x) / 2
