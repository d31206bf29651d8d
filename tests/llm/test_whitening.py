"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from pulseframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def embeddings(spark, values, first=0):
    return spark.createDataFrame([(first + i, [float(c) for c in row], 1, "own") for i, row in enumerate(values)], SCHEMA).repartition(3)


@pytest.mark.parametrize("dimensions,scale", [(5, 1), (48, 1), (48, 3)])
def test_components_equal_a_full_decomposition(spark, dimensions, scale):
    draw = np.random.default_rng(dimensions)
    values = (draw.standard_normal((400, dimensions)) * np.linspace(1, scale, dimensions)).astype(np.float32)
    odd = [(900, None, 1, ""), (901, [], 1, ""), (902, [None, 1.0], 1, ""), (903, [float("nan")] * dimensions, 1, ""), (904, [float("inf")] * dimensions, 1, ""), (905, [1.0], 1, "")]
    df = embeddings(spark, values).union(spark.createDataFrame(odd, SCHEMA))
    got = whitening.whiten(whitening.fixed_point(df), components=6).collect()
    count = min(6, dimensions)
    assert len(got) == 400 * count

    x = np.floor(values.astype(float) * 1024).astype(np.int64) + 100_000
    variance, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    for number in range(1, count + 1):
        own = {row.vec_id: row for row in got if row.component == number}
        found = np.array([own[i].whitened for i in range(400)])
        e, q = variance[-number], directions[:, -number]
        wanted = (x - x.mean(axis=0)) @ q / np.sqrt(e)
        assert np.allclose(found * np.sign(found @ wanted), wanted, atol=1e-9)
        assert abs(own[0].explained - e / variance.sum()) < 1e-10 and own[0].identity_error < 1e-10
        assert [own[i].deviation for i in range(400)] == np.square(400 * x - x.sum(axis=0)).sum(axis=1).tolist()


def test_equal_variances_and_repeated_rows(spark):
    # All directions are alike, so any orthogonal ones will do.
    values = np.vstack([np.eye(40), -np.eye(40), np.eye(40), -np.eye(40)])
    got = whitening.whiten(whitening.fixed_point(embeddings(spark, values))).collect()
    table = np.zeros((160, 8))
    for row in got:
        table[row.vec_id, row.component - 1] = row.whitened
    assert np.allclose(table.T @ table / 160, np.eye(8), atol=1e-9) and np.allclose(table[:80], table[80:])


def test_few_directions_or_none(spark):
    draw = np.random.default_rng(1)
    flat = draw.standard_normal((50, 2)) @ draw.integers(-3, 4, (2, 40))
    whole = whitening.fixed_point(embeddings(spark, flat), scale=1 << 20)
    assert {row.component for row in whitening.whiten(whole, components=2).collect()} == {1, 2}
    assert whitening.whiten(whitening.fixed_point(embeddings(spark, [[1, 2], [1, 2]]))).collect() == []
    assert whitening.whiten(whitening.fixed_point(embeddings(spark, np.zeros((0, 2))))).collect() == []
