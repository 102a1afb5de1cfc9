"""Components and whitened vectors against a plain eigendecomposition and exact sums."""

import math

import numpy as np
import pytest

from outfitry.llm.whitening import deviations, leading_components, whiten, whitened_embeddings


def plain_components(x, count):
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return values[::-1][:count], vectors[:, ::-1][:, :count]


@pytest.mark.parametrize("spectrum", [np.ones(90), np.linspace(1, 2, 120), 0.5 ** np.arange(60), [5.0] * 3 + [1.0] * 97, [2.0]])
def test_components_of_any_spectrum(spectrum):
    spectrum = np.sort(np.asarray(spectrum))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors, _ = leading_components(lambda block: matrix @ block, len(spectrum), min(8, len(spectrum)))
    assert np.allclose(values, spectrum[:8], rtol=1e-12, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    ids = [r["vec_id"] for r in table]
    x = np.array([[math.floor(1024 * v) + 100_000 for v in r["embedding"]] for r in table])
    values, vectors = plain_components(x, 8)
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    n, sums = len(x), x.sum(axis=0)
    found = whitened_embeddings(spark, small_dir).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 8 * n and set(found["n"]) == {n}
    got = found["whitened"].to_numpy().reshape(n, 8)[np.argsort(np.argsort(ids))]
    got = got * np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want, atol=1e-8)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in zip(ids, x)}
    assert all(exact[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    share = values / np.cov(x.T, bias=True).trace()
    assert np.allclose(found["explained"].to_numpy().reshape(n, 8), share) and found["identity_error"].max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [1.0, math.nan], [math.inf, 0.0], [1e30, 0.0], [1.0, 2.0, 3.0]]
    good = [[0.5, 0.25], [0.5, 0.25], [-3.0, 1.0], [2.0, 2.0]]
    rows = [(i, v, "i", "x", 1) for i, v in enumerate(odd + good)] + [(None, [9.0, -9.0], "i", "x", 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, x string, component int")
    found = whiten(vectors).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == sorted((i, c) for i in (0, 7, 8, 9, 10) for c in (1, 2))
    for c in (1, 2):
        side = [r["whitened"] for r in found if r["component"] == c]
        assert abs(sum(side)) < 1e-9 and abs(sum(w * w for w in side) / 5 - 1) < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 5.0]) for i in range(4)], schema)).collect()
    assert {r["component"] for r in line} == {1} and all(abs(r["explained"] - 1) < 1e-12 for r in line)


def test_deviations_stay_exact():
    rows = np.array([[2 ** 47, -5], [3, 2 ** 40]])
    for n in (3, 2 ** 20, 2 ** 36):
        sums = [2 ** 50 + 1, 7]
        want = [sum((int(a) * n - s) ** 2 for a, s in zip(row, sums)) for row in rows]
        if max(want) < 10 ** 38:
            assert [int(d) for d in deviations(rows, n, sums).to_pylist()] == want
