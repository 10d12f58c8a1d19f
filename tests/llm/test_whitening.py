"""Rank-one eigenvalue updates and whitening against plain linear algebra on made-up vectors."""

import numpy as np
import pytest

from hitlens.llm import whitening as wh


def same_matrix(values, vectors, want, scale=1e-12):
    assert np.abs(vectors @ np.diag(values) @ vectors.T - want).max() <= scale * max(1, np.abs(want).max())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11


def test_updates_with_equal_and_untouched_directions():
    chance = np.random.default_rng(4)
    values, vectors = np.zeros(9), np.eye(9)
    want = np.zeros((9, 9))
    added = [np.eye(9)[2], np.eye(9)[2], np.eye(9)[5], np.zeros(9), np.ones(9), *chance.standard_normal((40, 9)), np.ones(9) * 1e-9, chance.standard_normal(9) * 1e4]
    for a in added:
        values, vectors = wh.updated(values, vectors, a)
        want = want + np.outer(a, a)
        assert (np.diff(values) >= 0).all()
        same_matrix(values, vectors, want)


@pytest.mark.parametrize("rows", [3, 500])
def test_spectra_of_parts_equal_that_of_the_whole(rows):
    x = np.random.default_rng(6).standard_normal((rows, 12)) * np.arange(1, 13) + 50
    total = wh.Spectrum.empty(12)
    for part in np.array_split(x, 3):
        own = wh.Spectrum.empty(12)
        for block in np.array_split(part, min(2, len(part))):
            own.add(block)
        total.merge(own)
    same_matrix(total.values, total.vectors, (x - x.mean(0)).T @ (x - x.mean(0)))
    assert total.n == rows and np.allclose(total.mean, x.mean(0))


def test_whitened_rows_equal_plain_components(spark, monkeypatch):
    monkeypatch.setattr(wh, "FAN", 2)
    chance = np.random.default_rng(8)
    x = np.rint(chance.standard_normal((300, 6)) @ chance.standard_normal((6, 6)) * 300 + 100_000).astype(int)
    rows = [(i, [float(c) for c in r], "x") for i, r in enumerate(x)]
    odd = [(900, None, "x"), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0], "x"), (902, [float("nan")] * 6, "x"), (903, [1.0], "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, component string").repartition(7)
    got = wh.whiten(table, 4).collect()
    assert len(got) == 300 * 4
    n, sums = 300, x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == c}
        plain = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        found = np.array([own[i].whitened for i in range(300)])
        assert np.abs(found * np.sign(found @ plain) - plain).max() < 1e-9
        assert own[0].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9) and own[0].identity_error < 1e-9
        assert all(int(own[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(300))


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<double>"
    assert wh.whiten(spark.createDataFrame([], schema)).collect() == []
    assert wh.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema)).collect() == []
    line = wh.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [4.0, 3.0]), (None, [6.0, 3.0])], schema)).collect()
    assert [r.component for r in line] == [1, 1, 1] and {r.vec_id for r in line} == {1, 2, None}


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 40, 0], [0, 5]])
    assert wh.deviation(x, 1 << 20, [7, 9]) == [((1 << 60) - 7) ** 2 + 81, 49 + (5 * (1 << 20) - 9) ** 2]
