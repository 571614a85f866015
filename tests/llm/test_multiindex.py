"""The inverted multi-index against a full scan."""

import numpy as np

from cardsentry.llm import multiindex

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_pairs_are_walked_by_falling_score():
    rng = np.random.default_rng(1)
    index = multiindex.MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    walked = list(index.walk(query))
    scores = ((index.first @ query[:3])[:, None] + index.second @ query[3:]).ravel()
    assert sorted(cell for _, cell in walked) == list(range(35))
    assert np.allclose([s for s, _ in walked], np.sort(scores)[::-1])
    assert all(np.isclose(scores[cell], s) for s, cell in walked)


def test_nine_in_ten_neighbours_are_found_with_exact_scores(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)).astype("f4").astype(float)
    points[1500:1700] = points[3]  # a group of copies
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(5000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(None, points[0].tolist(), 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = multiindex.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 2000, 20))
    hits = 0
    for query_id, own in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", points, points[query_id])
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-14)
        assert query_id not in set(own["vec_id"])
        assert list(zip(-own["score"], own["vec_id"])) == sorted(zip(-own["score"], own["vec_id"]))
        scores[query_id] = -np.inf
        hits += len(set(np.lexsort((np.arange(2000), -scores))[:10]) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * 100


def test_few_vectors_are_all_returned(spark):
    vectors = spark.createDataFrame([(i, [float(i + 1), 1.0], 0) for i in range(4)], SCHEMA)
    found = multiindex.nearest_neighbours(vectors, vectors, 20).where("query_id = 0").orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(3, 5.0), (2, 4.0), (1, 3.0)]
    assert multiindex.nearest_neighbours(vectors.limit(1), vectors, 20).where("query_id = 0").isEmpty()
    assert multiindex.nearest_neighbours(vectors.limit(0), vectors, 20).isEmpty()
