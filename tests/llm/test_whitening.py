"""Whitening against plain numpy, and spectrum slicing against a full decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geolens.llm.whitening import (
    eigenvalues_above, fit_whitening, identity_error, leading_components, tridiagonal, whiten,
)

SCHEMA = "vec_id long, embedding array<float>, v string"


def matrices():
    random = np.random.default_rng(5)
    full = random.standard_normal((40, 40))
    low = random.standard_normal((30, 4))
    turned, _ = np.linalg.qr(random.standard_normal((20, 20)))
    return {
        "one": np.array([[2.0]]), "zero": np.zeros((6, 6)), "full": full @ full.T, "low rank": low @ low.T,
        "equal": 3 * np.eye(8), "close": turned @ np.diag(1 + 1e-13 * np.arange(20)) @ turned.T,
        "groups": turned @ np.diag([9.0] * 5 + [9 + 1e-9] * 5 + [1.0] * 10) @ turned.T,
        "wide": turned @ np.diag(10.0 ** np.arange(-10, 10)) @ turned.T,
    }


@pytest.mark.parametrize("name", matrices())
def test_leading_components(name):
    matrix = matrices()[name]
    values, vectors = leading_components(matrix, 12)
    count, scale = min(12, len(matrix)), max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-11 * scale)


def test_counts_above_a_shift():
    matrix = matrices()["full"]
    values = np.linalg.eigvalsh(matrix)
    shifts = np.r_[values - 1e-6, values + 1e-6, 0.0]
    assert (eigenvalues_above(*tridiagonal(matrix), shifts) == [(values > s).sum() for s in shifts]).all()


def test_whitened_vectors(spark):
    random = np.random.default_rng(9)
    good = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6)) + [5, -3, 0, 0, 100, 0]).astype("float32")
    good[10:150] = good[10]  # one vector holds a third of the rows
    # Made-up faulty vectors: null, empty, short, long, with null, not a number, infinite and immense entries.
    odd = [None, [], [1.0], [1.0] * 9, [None] + [1.0] * 5, [math.nan] * 6, [1.0] * 5 + [math.inf], [3e38] * 6]
    rows = [(k if k % 9 else None, v.tolist(), "clash") for k, v in enumerate(good)] + [(-1, v, "clash") for v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(df, components=4)

    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    mean = x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - mean).T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert model.rows == 400 and list(model.sums) == x.sum(axis=0).tolist()
    assert np.allclose(model.values, values) and np.allclose(np.abs(np.diag(model.vectors.T @ vectors)), 1)

    found = whiten(df, model)
    plain = (x - mean) @ model.vectors / np.sqrt(model.values)
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    key = lambda r: (r[1], np.round(r[2], 6).tolist())
    have = sorted([(r.id, r.deviation, np.array(r.v)) for r in found.collect()], key=key)
    want = sorted([(k if k % 9 else None, int(deviation[k]), plain[k]) for k in range(400)], key=key)
    assert [(r[1]) for r in have] == [r[1] for r in want]
    assert np.allclose([r[2] for r in have], [r[2] for r in want], atol=1e-9)
    assert sorted(map(str, (r[0] for r in have))) == sorted(map(str, (r[0] for r in want)))
    assert identity_error(found, 4) < 1e-9


def test_tables_without_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None
    assert fit_whitening(spark.createDataFrame([(1, None, "a"), (2, [None], "a")], SCHEMA)) is None
    same = spark.createDataFrame([(k, [1.0, 2.0], "a") for k in range(3)], SCHEMA)
    assert len(fit_whitening(same).values) == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 7.0], "a") for k in range(9)], SCHEMA)
    assert len(fit_whitening(line).values) == 1
