import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.whitening import fit_whitening, scatter, whitened

ROWS = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize("low, high", [(-3, 3), (-(1 << 62), 1 << 62), (5, 6)])
def test_scatter_is_exact(low, high):
    block = np.random.default_rng(1).integers(low, high, size=(131, 5))
    exact = block.astype(object)
    sums, products = scatter(block)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors_follow_plain_arithmetic(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "x") for i in range(200)]
    table = spark.createDataFrame(rows, ROWS)
    model = fit_whitening(table)
    found = {r.vec_id: r.w for r in table.select("vec_id", whitened(F.col("embedding"), model).alias("w")).collect()}
    whole = np.floor(256 * vectors)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.rows == 300 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    scores = (whole - whole.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(scores)) and np.allclose(got.T @ got / 300, np.eye(4))
    sums = [int(s) for s in whole.sum(axis=0)]
    exact = [sum((300 * int(x) - s) ** 2 for x, s in zip(line, sums, strict=True)) for line in whole]
    assert [int(found[i].deviation) for i in range(300)] == exact
    assert all(found[1000 + i] == found[0] for i in range(200))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0], [2.0, 1.0], [-0.001, 1e30], [0.0, -1e30]]
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(good + odd + good)] + [(None, [1.0, 2.0], None)], ROWS)
    model = fit_whitening(table)
    assert model.rows == 4
    found = table.select("vec_id", whitened(F.col("embedding"), model).alias("w")).where("w IS NOT NULL").collect()
    assert len(found) == 9
    assert fit_whitening(table.limit(0)) is None
    same = fit_whitening(table.where("vec_id = 0"))
    assert same.rows == 1 and len(same.variances) == 0
    assert [r.w.whitened for r in table.where("vec_id < 2").select(whitened(F.col("embedding"), same).alias("w")).collect()] == [[], []]
