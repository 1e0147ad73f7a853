"""Whitened embeddings against plain numpy on made-up vectors, odd rows included."""

from fractions import Fraction

import numpy as np
import pytest

from txnscope.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def made_up(rows: int, size: int) -> list[list[float]]:
    draw = np.random.default_rng(7)
    return (draw.normal(size=(rows, size)) @ draw.normal(size=(size, size)) + 3).astype(np.float32).tolist()


def test_matches_numpy(spark):
    good = made_up(300, 6)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = list(enumerate(good + [good[0]]))
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + [(900 + k, v) for k, v in enumerate(odd)]], SCHEMA).repartition(5)
    fit = whitening.fit_whitening(df)
    x = np.floor(64 * np.array([v for _, v in rows], np.float64)) + 1_000_000
    n = len(x)
    assert (fit.n, fit.sums.tolist()) == (n, x.sum(axis=0).tolist())
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fit.explained, values[::-1] / values.sum(), rtol=1e-9)
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    found = {r.vec_id: r for r in whitening.whiten(df, fit).collect()}
    assert sorted(found) == [i for i, _ in rows]
    white = np.array([found[i].whitened for i, _ in rows])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-7)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert [int(found[i].deviation) for i, _ in rows] == exact
    assert whitening.identity_error(df, fit) < 1e-9


@pytest.mark.parametrize("scale", [1.0, 3e7])
def test_sums_stay_exact_for_large_entries(spark, scale):
    vectors = [[scale, 1.0], [0.5, 2.0], [0.25, 4.0]]
    fit = whitening.fit_whitening(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA))
    x = [[int(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    means = [Fraction(sum(c), 3) for c in zip(*x, strict=True)]
    cov = [[float(sum((r[a] - means[a]) * (r[b] - means[b]) for r in x) / 3) for b in (0, 1)] for a in (0, 1)]
    variance = np.linalg.eigvalsh(np.array(cov))[::-1]
    assert np.allclose(fit.explained, variance / variance.sum(), rtol=1e-9)


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)], SCHEMA)
    fit = whitening.fit_whitening(same)
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in whitening.whiten(same, fit).collect()] == [(1, 0, [None, None])] * 2
    assert whitening.identity_error(same, fit) is None
    assert whitening.fit_whitening(same.limit(0)) is None
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0) for i in range(4)], SCHEMA)
    fit = whitening.fit_whitening(line)
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in whitening.whiten(line, fit).collect())
    assert whitening.identity_error(line, fit) < 1e-9


def test_every_embedding_gets_its_components(spark, sf001, odd):
    for folder in (sf001, odd):
        found = whitening.whitened_embeddings(spark, folder).collect()
        assert {r.component for r in found} == set(range(1, 33))
        assert max(r.identity_error for r in found) < 1e-4
