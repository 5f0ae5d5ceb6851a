import numpy as np
import pytest

from reclaim.llm import whitening
from reclaim.llm.spectrum import Spectrum

PICK = np.random.default_rng(4)
SETS = {
    "spread": np.floor(PICK.normal(size=(200, 6)) * [1, 3, 9, 9, 30, 90]) + 1e6,
    "equal": np.full((40, 4), 7.0),
    "few different": PICK.normal(size=(3, 8))[PICK.integers(0, 3, 90)],
    "one line": np.outer(np.arange(30.0), np.ones(5)),
    "unit steps": np.eye(5)[[0] * 9 + [1] * 9 + [2] * 3],
    "bits": PICK.integers(0, 2, (300, 6)).astype(float),
}


@pytest.mark.parametrize("name", SETS)
def test_updates_equal_the_scatter_matrix(name):
    rows = SETS[name]
    size, off = rows.shape[1], rows - rows.mean(0)
    merged = Spectrum.of(rows[:17], size)
    merged.merge(Spectrum.of(rows[17:], size))
    for found in (Spectrum.of(rows, size), merged):
        built = found.vectors @ np.diag(found.values) @ found.vectors.T
        assert np.allclose(built, off.T @ off, atol=1e-9 * max(1, np.abs(off.T @ off).max()))
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-12)
        assert found.count == len(rows) and np.allclose(found.mean, rows.mean(0))


def table(spark, rows):
    return spark.createDataFrame([(i, r, "own") for i, r in enumerate(rows)], "id int, vector array<double>, whitened string").repartition(11)


@pytest.mark.parametrize("name", SETS)
def test_axes_equal_a_direct_decomposition(spark, name):
    rows = SETS[name]
    odd = [None, [], [None] + [1.0] * (rows.shape[1] - 1), [float("nan")] * rows.shape[1], [float("inf")] * rows.shape[1]]
    df = table(spark, [*rows.tolist(), *odd])
    fitted = whitening.fit(df, "vector", components=4)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    some = min(4, int((values > 1e-9 * max(1e-9, values[0])).sum()))
    assert len(fitted.variances) == some and np.allclose(fitted.variances, values[:some], rtol=1e-10)
    assert np.isclose(fitted.total, values.sum()) and fitted.identity_error < 1e-10
    out = whitening.whiten(df, fitted, "vector").orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(len(rows)))
    white = np.array([r["whitened"] for r in out]).reshape(len(rows), some)
    alone = [k for k in range(some) if np.min(np.abs(np.delete(values, k) - values[k])) > 1e-6 * values[0]]
    direct = (rows - rows.mean(0)) @ vectors[:, :some] / np.sqrt(values[:some])
    for k in alone:
        assert np.allclose(np.abs(white[:, k]), np.abs(direct[:, k]), atol=1e-8)


def test_no_rows_and_mixed_lengths(spark):
    none = table(spark, [[1.0, 2.0]]).limit(0)
    assert whitening.whiten(none, whitening.fit(none, "vector"), "vector").count() == 0
    single = table(spark, [[1.0, 2.0]])
    assert whitening.whiten(single, whitening.fit(single, "vector"), "vector").first()["whitened"] == []
    with pytest.raises(ValueError):
        whitening.fit(table(spark, [[1.0], [1.0, 2.0]]), "vector")
