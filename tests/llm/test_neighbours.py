import numpy as np

import pytest

from larder.llm import neighbours
from larder.llm.neighbours import VantageTree, nearest_neighbours


def plain_neighbours(rows, query_id, query, k):
    away = [(float(np.sqrt(np.square(np.array(v) - query).sum())), i) for i, v in rows if i != query_id]
    return [(i, d) for d, i in sorted(away)[:k]]


@pytest.mark.parametrize("numbers", [neighbours.SEARCH_NUMBERS, 12])
def test_search_is_exact_with_ties_and_copies(spark, monkeypatch, numbers):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 2 * numbers)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(1200)]
    rows = [(i, v) for i, v in rows if any(v)] + [(5000 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for row in nearest_neighbours(df, df.where("vec_id % 100 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert got == {i: plain_neighbours(rows, i, np.array(v), 7) for i, v in rows if i % 100 == 0}


def test_relaxed_search_finds_nine_of_ten(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 4000)] + 0.3 * rng.normal(size=(4000, 16))
    tree = VantageTree(np.arange(4000), vectors)
    exact, loose = (tree.search(vectors[::100], 10, relax)[1] for relax in (1.0, 1.5))
    assert sum(len(set(a) & set(b)) for a, b in zip(exact, loose, strict=True)) >= 0.9 * exact.size


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], "x"), (2, [0.0, 1.0], "x"), (3, None, "x"), (4, [0.0, 0.0], "x"), (5, [nan, 1.0], "x"),
        (6, [inf, 1.0], "x"), (7, [None, 1.0], "x"), (8, [1.0], None), (9, [], None), (None, [1.0, 0.5], "x"), (2, [0.0, 1.0], "x"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard string")
    got = {(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(df, df).collect()}
    assert got == {(1, 1, 2), (2, 1, 1)}
    assert nearest_neighbours(df.where("false"), df.where("false")).count() == 0
