import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.vector_search import IndexSettings, nearest_vectors, visited_cells

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def exact(vectors, query, count):
    scores = {i: float(np.dot(np.float64(v), np.float64(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda s: (-round(s[1], 12), s[0]))[:count]


def test_cells_come_by_rising_distance():
    rng = np.random.default_rng(5)
    a, b, sizes = rng.random(7), rng.random(9), rng.integers(0, 5, 63)
    cells = visited_cells(a, b, sizes, wanted=10 ** 6)
    assert sorted(cells) == list(range(63))
    distances = [a[c // 9] + b[c % 9] for c in cells]
    assert distances == sorted(distances)
    assert sizes[visited_cells(a, b, sizes, wanted=20)].sum() >= 20


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(20, 12))
    vectors = {i: (centers[i % 20] + 0.4 * rng.normal(size=12)).astype(np.float32).tolist() for i in range(1500)}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    settings = IndexSettings(centroids=8, share=0.3, least_visited=100, block_rows=200, query_rows=40)
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, count=10, settings=settings).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows, near = rows.sort_values("rank"), dict(exact(vectors, query, 1500))
        assert list(rows["rank"]) == list(range(1, 11))
        assert all(abs(near[i] - s) < 1e-9 for i, s in zip(rows["vec_id"], rows["score"]))
        hits += len(set(rows["vec_id"]) & set(list(near)[:10]))
    assert found["query_id"].nunique() == 75 and hits / 750 >= 0.9


def test_recall_on_vectors_of_unequal_length(spark):
    rng = np.random.default_rng(4)
    lengths = rng.lognormal(size=3000)
    directions = rng.normal(size=(3000, 16))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    vectors = dict(enumerate((directions * lengths[:, None]).astype(np.float32).tolist()))
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = nearest_vectors(df, F.col("vec_id") % 60 == 0, count=20).toPandas()
    hits = sum(len(set(rows["vec_id"]) & {i for i, _ in exact(vectors, query, 20)})
               for query, rows in found.groupby("query_id"))
    assert hits / (50 * 20) >= 0.95


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    same = {i: [1.0, 2.0, 0.5, 1.0] for i in range(10)}
    odd = [(20, None), (40, [0.0] * 4), (60, [1.0, nan, 0.0, 1.0]), (80, [inf, 0.0, 0.0, 0.0]), (100, [1.0, None, 1.0, 1.0]),
           (120, []), (140, [1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*same.items(), *odd]], SCHEMA)
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, count=5).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, i, i, 6.25) for i in range(1, 6)]
    assert len(nearest_vectors(df, F.col("vec_id") == 0, count=50).collect()) == 9
    assert nearest_vectors(df.limit(0), F.col("vec_id") == 0).count() == 0
