"""Whitening against numpy on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from corpfacts.llm.whitening import whiten
from tests.conftest import rows_of

SCHEMA = "vec_id long, embedding array<float>, id string, x int, number string"


def frame(spark, vectors):
    return spark.createDataFrame([(at, vector, "a", 1, "b") for at, vector in vectors], SCHEMA)


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(4)
    known = (draw.normal(size=(300, 6)) * [3, 2, 1, .5, .2, 0] + 5).astype("float32")
    known = np.concatenate([known, known[:40], known[:1].repeat(90, axis=0)])
    vectors = list(enumerate(known.tolist()))
    odd = [None, [1.0, None, 3.0, 4.0, 5.0, 6.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0], []]
    found = whiten(frame(spark, vectors + [(1000 + at, one) for at, one in enumerate(odd)]), 4).toPandas()

    x = np.floor(known.astype("float64") * 64).astype("int64") + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    table = found.pivot(index="id", columns="component", values="whitened").sort_index()
    assert list(table.index) == list(range(len(known))) and list(table.columns) == [1, 2, 3, 4]
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert found.groupby("component")["explained"].first().to_numpy() == pytest.approx(
        values[:4] / values.sum(), rel=1e-9)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert (found.groupby("id")["deviation"].first().sort_index().to_numpy() == deviation).all()
    # Whitened lengths do not depend on the signs of the components.
    _, axes = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[:4])
    assert np.abs(table.to_numpy()) == pytest.approx(np.abs(expected), abs=1e-6)


def test_vectors_that_do_not_vary_have_no_components(spark):
    assert rows_of(whiten(frame(spark, []))) == []
    assert rows_of(whiten(frame(spark, [(1, None)]))) == []
    assert rows_of(whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))) == []
