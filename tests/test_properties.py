"""Property-based tests that check invariants on generated inputs."""

import math
import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from statloom.models.moments import Moments, pseudo_inverse
from statloom.operators.columns import normalise_names
from statloom.operators.splits import _allocate_largest_remainder

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
matrix_strategy = arrays(
    float, st.tuples(st.integers(0, 12), st.just(3)), elements=st.integers(-50, 50)
)


@deterministic_settings
@given(st.lists(st.text("aA_2 .é", max_size=4), max_size=12))
def test_normalise_names_is_idempotent_and_returns_unique_names(names):
    normalised = normalise_names(names)
    assert (
        len(set(normalised)) == len(names) and normalise_names(normalised) == normalised
    )
    assert all(re.fullmatch("[a-z][a-z0-9_]*", name) for name in normalised)


@deterministic_settings
@given(
    st.lists(st.integers(1, 10**13), max_size=6),
    st.fractions(0, 1, max_denominator=100),
)
def test_stratified_allocation_is_proportional_within_one_row(
    sizes, fraction: Fraction
):
    counts = _allocate_largest_remainder(dict(enumerate(sizes)), float(fraction))
    assert sum(counts.values()) == math.ceil(fraction * sum(sizes))
    assert all(
        abs(counts[stratum] - fraction * size) < 1 for stratum, size in enumerate(sizes)
    )


@deterministic_settings
@given(matrix_strategy, matrix_strategy)
def test_merged_moments_match_moments_of_concatenated_data(top, bottom):
    merged = Moments.of("abc", top) + Moments.of("abc", bottom)
    expected = Moments.of("abc", np.vstack([top, bottom]))
    np.testing.assert_allclose(
        np.vstack([merged.mean, merged.scatter]),
        np.vstack([expected.mean, expected.scatter]),
        atol=1e-8,
    )


@deterministic_settings
@given(matrix_strategy)
def test_pseudo_inverse_is_robust_to_column_scaling(matrix):
    scale = np.outer(*[[1e-6, 1, 1e9]] * 2)
    gram = matrix.T @ matrix
    inverse, rank = pseudo_inverse(gram * scale)
    assert rank == np.linalg.matrix_rank(gram)
    np.testing.assert_allclose(gram @ (inverse * scale) @ gram, gram, atol=1e-4)
