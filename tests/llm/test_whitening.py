"""Whitening against a dense eigendecomposition; all vectors are made up for the test."""

import numpy as np
import pytest

from railpulse.llm import whitening


def dense(points, wanted=16):
    x = np.floor(64 * np.asarray(points)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T - 1_000_000.0, bias=True).reshape(len(x[0]), -1))
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    far = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for row in x]
    return len(fit), far, (x - fit.mean(0)) @ vectors / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True).reshape(len(x[0]), -1))


@pytest.mark.parametrize("rows, size, fall", [(700, 64, 0.98), (300, 5, 0.5), (900, 60, 0.7)])
def test_components_equal_a_dense_solution(spark, rows, size, fall):
    rng = np.random.default_rng(size)
    points = np.round(rng.normal(size=(rows, size)) * fall ** np.arange(size) * 3, 3)
    points[-100:] = points[0]
    odd = [(None, [0.5] * size), (5000, None), (5001, [None] * size), (5002, [float("nan")] * size), (5003, [float("-inf")] + [0.0] * (size - 1)), (5004, []), (5005, [1.0])]
    table = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    found = whitening.whitened_components(table).toPandas()
    n, far, white, explained = dense([*points, [0.5] * size])
    wanted = min(16, size)
    assert len(found) == (rows + 1) * wanted and found.identity_error.max() < 1e-9 and set(found.n) == {n}
    known = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    assert known.deviation.tolist() == np.repeat(far[:-1], wanted).tolist()
    got = known.whitened.to_numpy().reshape(rows, wanted)
    signs = np.sign((got * white[:-1]).sum(0))
    assert np.abs(got * signs - white[:-1]).max() < 1e-8
    assert np.allclose(known.explained.to_numpy()[:wanted], explained, rtol=1e-9)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>, component int, x string"
    assert whitening.whitened_components(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], 7, "a"), (2, [1.0, 2.0], 8, "b")], schema)
    assert whitening.whitened_components(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], 7, "a") for i in range(4)], schema).toDF("vec_id", "embedding", "component", "x")
    rows = whitening.whitened_components(line).collect()
    assert {r.component for r in rows} == {1} and all(abs(r.explained - 1) < 1e-12 for r in rows)
