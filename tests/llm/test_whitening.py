"""Whitening against a plain eigendecomposition of all rows at once, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm.queries import whitened_embeddings
from lakeprep.llm.whitening import Spectrum, fit_whitening, identity_error, updated_spectrum, whitened


@pytest.mark.parametrize("kind", ["any", "equal values", "untouched directions", "tiny row", "wide range"])
def test_spectrum_after_a_row(kind):
    rng = np.random.default_rng(3)
    for dims in (1, 2, 7, 64):
        for _ in range(20):
            values, row = np.sort(rng.random(dims) * 1000), rng.normal(size=dims)
            if kind == "equal values":
                values = np.sort(np.round(values / 300) * 300)
            elif kind == "untouched directions":
                row[::3] = 0
            elif kind == "tiny row":
                row *= 1e-9
            elif kind == "wide range":
                row *= 10 ** rng.uniform(-12, 3, dims)
            whole = np.diag(values) + np.outer(row, row)
            new, vectors = updated_spectrum(values, row)
            assert (np.diff(new) >= 0).all()
            assert np.abs(vectors.T @ vectors - np.eye(dims)).max() < 1e-13
            assert np.abs(vectors * new @ vectors.T - whole).max() < 1e-13 * np.abs(whole).max()


def test_spectra_combine():
    rows = np.random.default_rng(5).normal(size=(400, 12)) * np.arange(1, 13) + 1000
    parts = []
    for part in np.split(rows, [1, 3, 150]):
        parts.append(Spectrum(12, 12))
        for row in part:
            parts[-1].take(1, row, rows[:0])
    for part in parts[1:]:
        parts[0].take(part.number, part.mean, (part.vectors * np.sqrt(np.maximum(part.values, 0))).T)
    expected = np.linalg.eigvalsh(np.cov(rows.T, bias=True)) * len(rows)
    assert parts[0].number == len(rows) and np.allclose(parts[0].mean, rows.mean(axis=0), rtol=1e-13)
    assert np.allclose(parts[0].values, expected, rtol=1e-10)


def compare(spark, rows, components, tolerance, **options):
    """Each component against the plain ones: same variance, and same places up to the sign."""
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], "id long, v array<double>, number string").repartition(7)
    model = fit_whitening(table, "v", components, **options)
    found = {r["id"]: r["w"] for r in table.select("id", whitened(F.col("v"), model).alias("w")).collect()}
    found = np.array([found[i] for i in range(len(rows))])
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    expected = centred @ vectors / np.sqrt(values)
    assert np.allclose(model.variances, values, rtol=1e-11) and np.isclose(model.total_variance, (centred**2).sum() / len(rows))
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=tolerance)
    assert identity_error(table, model, "v") < 1e-9


def test_components_of_short_vectors(spark):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(3000, 20)) * np.linspace(5, 50, 20)) + 1_000_000
    rows[::3] = rows[0]
    compare(spark, rows, 16, 1e-10)


def test_components_of_vectors_longer_than_a_spectrum(spark):
    rng = np.random.default_rng(2)
    compare(spark, rng.normal(size=(1500, 90)) * np.linspace(1, 6, 90) + 50, 4, 1e-8, rank=16)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [3.0, 2.0]), (7, [1.0]), (8, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    model = fit_whitening(table, "v")
    found = {r["id"]: r["w"] for r in table.select("id", whitened(F.col("v"), model).alias("w")).collect()}
    assert sorted(abs(x) for w in found.values() if w for x in w) == [1, 1] and [i for i, w in found.items() if w] == [1, 6]
    assert fit_whitening(table.filter("id between 2 and 5"), "v") is None
    equal = fit_whitening(table.filter("id = 1").union(table.filter("id = 1")), "v")
    assert equal.number == 2 and not len(equal.variances) and identity_error(table, equal, "v") == 0
    assert [r["w"] for r in table.filter("id < 3").select(whitened(F.col("v"), equal).alias("w")).collect()] == [[], None]


def test_embeddings_of_a_folder(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    vectors[::4] = vectors[1]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(300, None, 1), (301, [float("nan")] * 24, 1), (302, [3e38] * 24, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    steps = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    different = np.unique(steps, axis=0)
    n, values = len(different), np.linalg.eigvalsh(np.cov(different.T, bias=True))[::-1]
    deviation = ((n * steps - different.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 300 * 16 and {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in range(300) for c in range(1, 17)}
    for r in found:
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]]) and 0 <= r["identity_error"] < 1e-9
        assert np.isclose(r["explained"], values[r["component"] - 1] / values.sum())
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
