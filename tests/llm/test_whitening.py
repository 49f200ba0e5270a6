"""Tests that whitening matches a dense decomposition, including for degenerate and ill-conditioned spectra."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factatlas.llm import bidiagonal, whitening
from factatlas.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import collect_column


def rotation(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


def make_embeddings_df(spark, vectors):
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


SPECTRA = {
    "spread": lambda rng, size: rng.uniform(0.1, 1, size),
    "graded": lambda rng, size: np.logspace(0, -10, size),
    "all equal": lambda rng, size: np.ones(size),
    "three levels": lambda rng, size: rng.choice([1, 0.5, 1e-3], size),
    "nearly equal": lambda rng, size: 1
    + rng.normal(size=size) * 10.0 ** -rng.integers(6, 16),
    "half zero": lambda rng, size: np.arange(size, 0, -1)
    * (np.arange(size) % 2 == 0)
    / size,
}


@pytest.mark.parametrize("spectrum", SPECTRA)
@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_svd_returns_all_singular_values_and_orthonormal_vectors(spectrum, size):
    rng = np.random.default_rng(size)
    for trial in range(12):
        expected = np.sort(SPECTRA[spectrum](rng, size))[::-1]
        matrix = np.diag(rng.permutation(expected))
        if trial:
            matrix = rotation(rng, size) @ matrix @ rotation(rng, size)
        bidiagonal_form = bidiagonal.bidiagonalise(matrix)
        values = bidiagonal.compute_singular_values(bidiagonal_form)
        assert values == pytest.approx(expected, abs=1e-13)
        positive_values = values[values > 1e-12]
        vectors = bidiagonal.compute_singular_vectors(bidiagonal_form, positive_values)
        assert vectors.T @ vectors == pytest.approx(
            np.eye(len(positive_values)), abs=1e-12
        )
        assert matrix.T @ matrix @ vectors == pytest.approx(
            vectors * positive_values**2, abs=1e-11
        )


def test_tiny_singular_values_retain_relative_accuracy():
    rng = np.random.default_rng(1)
    diagonal, superdiagonal = (10.0 ** rng.uniform(-12, 0, size) for size in (20, 19))
    values = bidiagonal.compute_singular_values(
        bidiagonal.Bidiagonal(diagonal, superdiagonal, np.eye(20))
    )
    assert values.min() < 1e-20
    # The singular values multiply to the determinant, which is equally sensitive to relative error in each.
    assert np.log(values).sum() == pytest.approx(np.log(diagonal).sum(), abs=1e-12)


def test_tree_aggregation_matches_dense_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 9)) * np.arange(9, 0, -1) @ rotation(rng, 9) + 1e6
    vectors[:200] = vectors[0]
    df = make_embeddings_df(spark, vectors).repartition(7, "vec_id")
    model = fit_whitening(df, components=4)

    centred = vectors - 1e6 - (vectors - 1e6).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / 600)
    variances = variances[::-1]
    eigenvectors = eigenvectors[:, ::-1][:, :4]
    eigenvectors *= np.sign((eigenvectors * model.directions).sum(axis=0))
    assert model.count == 600
    assert model.explained == pytest.approx(variances[:4] / variances.sum(), rel=1e-10)
    actual = np.array(collect_column(whiten(df, model).orderBy("vec_id"), "whitened"))
    assert actual == pytest.approx(
        centred @ eigenvectors / np.sqrt(variances[:4]), abs=1e-8
    )


def test_whitens_components_below_covariance_matrix_precision(spark):
    rng = np.random.default_rng(3)
    df = make_embeddings_df(
        spark, rng.normal(size=(400, 6)) * np.logspace(0, -9, 6) @ rotation(rng, 6)
    )
    model = fit_whitening(df)
    assert len(model.variances) == 6 and identity_error(df, model) < 1e-5

    scaled_df = df.withColumn("embedding", F.transform("embedding", lambda x: 2 * x))
    assert identity_error(scaled_df, model) == pytest.approx(3, abs=1e-4)


def test_whitens_equal_variances_and_drops_zero_variance_components(spark):
    axes = np.eye(8)[:5] @ rotation(np.random.default_rng(4), 8)
    df = make_embeddings_df(spark, np.vstack([axes, -axes]) + 3)
    model = fit_whitening(df)
    assert model.variances == pytest.approx([0.2] * 5)
    assert identity_error(df, model) < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_become_null(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 100_000,
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [[0.0, 5.0], [4.0, 5.0], *invalid_vectors])
    )
    df = df.withColumns({"whitened": F.lit("clash"), "vector": F.lit("clash")})
    whitened_df = whiten(df, fit_whitening(df)).orderBy("vec_id")
    assert whitened_df.columns == df.columns
    assert collect_column(whitened_df, "whitened") == [
        pytest.approx([-1]),
        pytest.approx([1]),
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 7.3]] * 7, [[]] * 7)]
)
def test_zero_variance_input_yields_no_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert len(model.explained) == 0 and identity_error(df, model) == 0
    assert collect_column(whiten(df, model), "whitened") == expected
