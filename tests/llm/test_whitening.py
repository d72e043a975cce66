"""Test spectrum slicing and whitening against NumPy's dense eigensolver."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from somnigrid.llm.spectrum import count_eigenvalues_above, leading_eigenpairs
from somnigrid.llm.whitening import (
    Moments,
    Whitening,
    fit_whitening,
    identity_error,
    load_whitening,
    refit_whitening,
    save_whitening,
    whiten,
    compute_whitened_components,
)
from tests.llm.support import collect_sorted_by_id
from tests.support import to_pandas, get_physical_plan, collect_sorted_tuples

SPECTRA = st.lists(
    st.sampled_from([0, 1e-9, 1, 1 + 1e-15, 1 + 1e-12, 1 + 1e-7, 2, -3, 1e4]),
    min_size=1,
    max_size=12,
)


def table(spark, vectors, element_type="DOUBLE"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


@given(st.integers(1, 9), st.integers(0, 1000))
def test_inertia_counts_eigenvalues_with_zero_diagonal(size, seed):
    upper = np.triu(np.random.default_rng(seed).integers(-2, 3, (size, size)), 1)
    eigenvalues = np.linalg.eigvalsh(matrix := upper + upper.T)
    for shift in (
        shift
        for shift in (0, 1e-3, -0.7, 2.2)
        if np.abs(eigenvalues - shift).min() > 1e-9
    ):
        assert count_eigenvalues_above(matrix, shift) == (eigenvalues > shift).sum()


@settings(deadline=None, max_examples=300)
@given(SPECTRA, st.integers(0, 3))
@example([1, 1, 1, -3, -3, -3, 1e-9, 1e4, 0, 0, 1, 1e4], 0)
def test_eigenpairs_are_accurate_and_sorted_for_clustered_and_repeated_eigenvalues(
    spectrum, seed
):
    size = len(spectrum)
    basis = (
        np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
        if seed
        else np.eye(size)
    )
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(
        matrix := (matrix + matrix.T) / 2, size
    )
    tolerance = 1e-13 * max(np.linalg.norm(matrix), 1e-9)
    assert np.abs(eigenvalues - sorted(spectrum, reverse=True)).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(size)).max() <= 1e-13


def test_components_are_accurate_for_integer_vectors_with_large_offset(spark):
    rng = np.random.default_rng(0)
    samples = (
        rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) * 30
    ).astype(np.int64)
    samples[200:] = samples[0]
    actual = to_pandas(
        compute_whitened_components(table(spark, (samples + 10**9).tolist(), "BIGINT"))
    ).sort_values("vec_id")
    centred = samples - samples.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert sorted(set(actual["component"])) == list(range(1, 9))
    for component, rows in actual.groupby("component"):
        expected = centred @ axes[:, -component] / math.sqrt(variances[-component])
        assert np.allclose(
            rows["whitened"], expected * np.sign(expected @ rows["whitened"]), atol=1e-7
        )
        assert np.allclose(
            rows["explained"], variances[-component] / variances.sum(), rtol=1e-10
        )
        assert (
            list(rows["deviation"])
            == ((300 * samples - samples.sum(axis=0)) ** 2).sum(axis=1).tolist()
        )
    assert (
        set(actual["n"]) == {300}
        and actual["identity_error"].nunique() == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid_vectors = [
        [2.0, 0.0, 5.0],
        [-2.0, 0.0, 5.0],
        [0.0, 2.0, 5.0],
        [0.0, -2.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0] * 4,
    ]
    vectors_df = table(spark, valid_vectors + invalid_vectors).selectExpr(
        "*", "'clash' AS whitened", "1 AS vector", "2 AS entry", "3 AS n"
    )
    whitening = fit_whitening(vectors_df.union(vectors_df))
    assert (whitening.moments.count, list(whitening.variances)) == (
        8,
        pytest.approx([2, 2]),
    )
    whitened_df = whiten(vectors_df, whitening)
    assert (
        whitened_df.columns == vectors_df.columns
        and "Exchange" not in get_physical_plan(whitened_df)
    )
    squared_norms = [
        row["whitened"] and round(math.hypot(*row["whitened"]) ** 2, 9)
        for row in collect_sorted_by_id(whitened_df, "vec_id")
    ]
    assert squared_norms == [2] * 4 + [None] * len(invalid_vectors)
    assert collect_sorted_tuples(
        compute_whitened_components(vectors_df).select("vec_id", "deviation")
    ) == sorted([(n, 64) for n in range(4)] * 2)


def test_identity_error_is_computed_from_input_rows(spark):
    assert (
        identity_error(
            table(spark, [[2.0, 1.0], [-2.0, -1.0]]).toDF("vec_id", "whitened")
        )
        == 3
    )


def test_deviation_is_null_on_int64_overflow(spark):
    result_df = compute_whitened_components(table(spark, [[0], [2**40]], "BIGINT"))
    assert collect_sorted_tuples(
        result_df.select("vec_id", "deviation", "whitened", "explained")
    ) == [(0, None, -1, 1), (1, None, 1, 1)]
    assert [row["wide_deviation"] for row in result_df.collect()] == [2**80] * 2


@settings(deadline=None)
@given(
    st.sampled_from([3, 10**7, 10**12]),
    st.sampled_from([1, 2**10, 2**29, 2**62]),
    st.integers(0, 1000),
)
def test_deviations_are_exact_for_any_row_count(row_count, max_offset, seed):
    rng = np.random.default_rng(seed)
    vectors = 10**5 + rng.integers(-max_offset, max_offset, (5, 16))
    sums = (row_count * 10**5 + rng.integers(-row_count, row_count, 16)).tolist()
    expected = [
        sum((row_count * entry - total) ** 2 for entry, total in zip(row, sums))
        for row in vectors.tolist()
    ]
    actual = Moments(
        row_count, sums, np.array(sums) / row_count, np.eye(16)
    ).deviations(vectors)
    assert actual.to_pylist() == [
        deviation if deviation < 10**38 else None for deviation in expected
    ]


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.1, 0.7]] * 3])
def test_zero_variance_produces_no_components(spark, vectors):
    assert compute_whitened_components(table(spark, vectors)).collect() == []


def test_incremental_refit_of_saved_model_matches_full_fit(spark, tmp_path):
    samples = np.random.default_rng(0).normal(size=(300, 4)) * [900, 300, 100, 30]
    int_vectors = (
        samples.astype(np.int64) + 10**9 + 200 * (np.arange(300) >= 200)[:, None]
    )
    initial = fit_whitening(table(spark, int_vectors[:200].tolist(), "BIGINT"), 3)
    save_whitening(spark, initial, path := f"{tmp_path}/fit")
    loaded = load_whitening(spark, path)
    assert (
        np.array_equal(loaded.axes, initial.axes)
        and loaded.moments.sums == initial.moments.sums
    )

    flipped = Whitening(
        loaded.moments, loaded.variances, loaded.axes * [[1], [-1], [1]]
    )
    refitted = refit_whitening(
        flipped,
        table(spark, [*int_vectors[200:].tolist(), None, [1, None, 3, 4]], "BIGINT"),
        3,
    )
    eigenvalues, axes = np.linalg.eigh(np.cov((int_vectors - 10**9).T, bias=True))
    assert (refitted.moments.count, refitted.moments.sums) == (
        300,
        int_vectors.sum(axis=0).tolist(),
    )
    assert refitted.variances == pytest.approx(eigenvalues[:0:-1], rel=1e-8)
    assert np.abs(refitted.axes @ axes[:, :0:-1]) == pytest.approx(np.eye(3), abs=1e-7)
    assert ((refitted.axes * flipped.axes).sum(axis=1) > 0).all()


def test_refit_handles_empty_input_dimension_mismatch_and_sum_overflow(spark, tmp_path):
    save_whitening(spark, fit_whitening(table(spark, [])), path := f"{tmp_path}/fit")
    fitted = refit_whitening(
        load_whitening(spark, path), table(spark, [[1.0, 0.0], [3.0, 0.0]])
    )
    assert refit_whitening(fitted, table(spark, [])).variances == pytest.approx([1])
    with pytest.raises(ValueError, match="widths 2 and 1"):
        refit_whitening(fitted, table(spark, [[1.0]]))
    large_moments = Moments(1, [2**62, 1], np.array([2.0**62, 1]), np.zeros((2, 2)))
    assert large_moments.merged(large_moments).sums == [None, 2]
