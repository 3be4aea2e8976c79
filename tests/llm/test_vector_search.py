"""Top inner products against all products."""

import numpy as np

from marketlens.llm import vector_search
from marketlens.llm.vector_search import Tree, integer_vectors, top_inner_products


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 900)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 60)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (2000, 12)) + rng.normal(0, 0.5, (8, 12))[rng.integers(0, 8, 2000)]
    vectors[100:500] = vectors[100]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [float("nan")] * 12), (3040, [float("inf")] * 12), (3060, [None] * 12), (None, rows[0][1]), (3080, []), (3100, [1.0])]
    df = integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = top_inner_products(df.filter("vec_id % 20 = 0"), df).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 2000, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(2000), -scores)).tolist() if i != q][:20]
        want += [(q, n, i, int(scores[i])) for n, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want


def test_best_scores_below_zero(spark, monkeypatch):
    """All products are negative and many are equal; pages with equal scores must be searched too."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(1)
    vectors = np.concatenate([np.tile([-1.0, -2.0, 0.5], (500, 1)), np.tile([-2.0, -1.5, 0.5], (500, 1)), rng.normal(-9, 1, (200, 3)) * [1, 1, 0]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors[rng.permutation(1200)])] + [(5000, [1.0, 2.0, 0.25]), (5001, [2.0, 1.0, 0.25])]
    df = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_inner_products(df.filter("vec_id >= 5000"), df.filter("vec_id < 5000")).orderBy("query_id", "rank").collect()
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(int)
    want = []
    for q, vector in ((5000, whole[-2]), (5001, whole[-1])):
        scores = whole[:1200] @ vector
        want += [(q, n, int(i), int(scores[i])) for n, i in enumerate(np.lexsort((np.arange(1200), -scores))[:20], 1)]
    assert max(scores) < 0 and [tuple(r) for r in got] == want


def test_few_or_no_vectors(spark):
    df = integer_vectors(spark.createDataFrame([(0, [0.5, 0.5]), (1, [0.5, -0.01])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in top_inner_products(df.filter("vec_id = 0"), df).collect()] == [(0, 1, 1, 32 * 32 - 32)]
    assert top_inner_products(df, df.limit(0)).count() == 0


def test_one_search_for_many_queries():
    """Repeated ids and equal scores keep their places, and a query may find fewer than it asks for."""
    rng = np.random.default_rng(2)
    vectors, ids = rng.integers(-9, 9, (3000, 4)), rng.integers(0, 2000, 3000)
    for n, k in ((3000, 7), (5, 7)):
        scores, found = Tree(ids[:n], vectors[:n]).search(ids[:300], vectors[:300], k)
        for q in range(300):
            want = sorted((-int(s), int(i)) for s, i in zip(vectors[:n] @ vectors[q], ids[:n]) if i != ids[q])[:k]
            assert [(-int(s), int(i)) for s, i in zip(scores[q], found[q]) if s > -np.inf] == want
