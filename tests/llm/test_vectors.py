"""Whitening and hard negatives against plain numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import hard_negatives
from playlog.llm.hard_negatives import mine_hard_negatives
from playlog.llm.whitening import fit_whitening, whiten

NAN, INF = float("nan"), float("inf")
BROKEN = [None, [], [1.0, None, 2.0], [NAN, 1.0, 1.0], [1.0, INF, 1.0], [1.0, 2.0]]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors)], "id long, vector array<double>, whitened string")


@pytest.mark.parametrize("scales", [[1.0, 5.0, 0.1], [1.0, 1e6, 1e-2]])
def test_whitened_vectors_are_uncorrelated_and_ordered(spark, scales):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(400, 3)) * scales @ np.linalg.qr(rng.normal(size=(3, 3)))[0] + 1000
    vectors = frame(spark, [*data.tolist(), *BROKEN])
    fitted = fit_whitening(vectors, "vector", components=2)
    values = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert fitted.rows == 400 and fitted.identity_error < 1e-8
    assert np.allclose(fitted.explained, values[:2] / values.sum())
    rows = whiten(vectors, fitted, "vector").orderBy("id").collect()
    assert len(rows) == 406 and all(row.whitened is None for row in rows[400:])
    found = np.array([row.whitened for row in rows[:400]])
    assert np.allclose(found.T @ found / 400, np.eye(2), atol=1e-8)


def test_constant_directions_have_no_component(spark):
    line = frame(spark, [[float(i), 2.0 * i, 7.0] for i in range(20)])
    fitted = fit_whitening(line, "vector")
    assert fitted.components.shape == (1, 3) and fitted.identity_error < 1e-8
    same = frame(spark, [[1.0, 2.0]] * 5)
    assert len(fit_whitening(same, "vector").variance) == 0
    assert [r.whitened for r in whiten(same, fit_whitening(same, "vector"), "vector").collect()] == [[]] * 5


def test_no_usable_vector(spark):
    for vectors in (frame(spark, BROKEN[:5]), frame(spark, BROKEN).where("false")):
        fitted = fit_whitening(vectors, "vector")
        assert fitted.rows == 0
        assert all(row.whitened is None for row in whiten(vectors, fitted, "vector").collect())


def plain_negatives(rows, anchors, count, least, most):
    found = []
    for id_, label, vector in rows:
        if id_ not in anchors:
            continue
        order = sorted((-int(np.dot(vector, v)), i, lab) for i, lab, v in rows if i != id_)
        for score, positive, _ in [row for row in order if row[2] == label][:count]:
            hard = [row for row in order if row[2] != label and least * -score <= 100 * -row[0] <= most * -score]
            found += [(id_, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(hard[:count])]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(1 << 16, 1 << 15, 1 << 21), (40, 7, 50)])
def test_hard_negatives_match_plain_search(spark, monkeypatch, blocks):
    for name, value in zip(("ROWS_PER_BLOCK", "ANCHORS_PER_BLOCK", "PAIRS"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    # Few different values, so that many scores are equal; some vectors occur many times.
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 6, size=5).tolist()) for i in range(250)]
    rows += [(i, i % 2, [3, 3, 3, 3, 3]) for i in range(250, 300)] + [(300, 99, [1, 1, 1, 1, 1])]
    odd = [(400, None, [1] * 5), (None, 1, [1] * 5), (401, 1, None), (402, 1, [1, None, 1, 1, 1]), (403, 1, [1] * 4), rows[0], rows[10]]
    vectors = spark.createDataFrame([(*row, "kept out") for row in rows + odd], "id long, label int, vector array<int>, rank string")
    got = mine_hard_negatives(spark, vectors, F.col("id") % 10 == 0, positives=3, negatives=3)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 400, 10)), 3, 80, 100)


def test_no_rows_no_negatives(spark):
    vectors = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert mine_hard_negatives(spark, vectors, F.lit(True)).count() == 0
