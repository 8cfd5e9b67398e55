"""Whitening against numpy's own eigenvectors, on all embeddings and on odd rows."""

import numpy as np
import pytest

from revertex.llm import whitening
from revertex.llm.spectrum import eigenvalues_above, leading_eigenpairs


@pytest.mark.parametrize("spectrum", [[5.0] * 3 + [4, 4] + [1] * 35, [3.0] + [0] * 39, [10.0**-k for k in range(40)]])
def test_leading_eigenpairs(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))
    matrix = turn * np.array(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 16)
    assert np.allclose(values, spectrum[:16], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-13)
    assert eigenvalues_above(matrix, 2.5) == sum(x > 2.5 for x in spectrum)


def expected(vectors, wanted=16):
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in vectors]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    deviation = [sum((n * c - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    return n, deviation, (np.array(x) - sums / n) @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_numpy(spark, folder, data_root):
    rows = spark.read.parquet(str(data_root / folder / "embeddings.parquet")).collect()
    rows = [r for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    n, deviation, whitened, explained = expected([r.embedding for r in rows])
    want = sorted((r.vec_id, k + 1, n, deviation[i], abs(whitened[i, k]), explained[k]) for i, r in enumerate(rows) for k in range(16))
    made = whitening.whitened_embeddings(spark, str(data_root / folder)).toPandas()
    assert made["identity_error"].max() < 1e-9
    made["whitened"] = made["whitened"].abs()
    got = sorted(made.drop(columns="identity_error").itertuples(index=False, name=None))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4:] for g in got], [w[4:] for w in want], atol=1e-8)


def test_odd_rows(spark):
    points = np.random.default_rng(2).normal(size=(30, 3)).tolist()
    bad = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    vectors = points + [points[0]] * 500 + bad
    rows = [(k % 400 if k % 7 else None, v, "own") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(6)
    made = whitening.whiten(table, wanted=2)
    got = made.collect()
    n, _, _, explained = expected(points, 2)
    assert len(got) == 530 * 2 and {r.n for r in got} == {n} and {r.document.n for r in got} == {"own"}
    assert np.allclose(sorted({r.explained for r in got}, reverse=True), explained)
    for some in (table.limit(0), table.where("embedding is null"), spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, embedding array<double>")):
        none = whitening.whiten(some)
        assert none.count() == 0 and none.columns == made.columns
