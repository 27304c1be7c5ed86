"""Test distribution functions against the standard library, closed forms and numerical integration."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from statloom.functions import probability
from tests.support import evaluate_expression


def integrated_t_tails(t: float, degrees: float) -> float:
    """Compute the two-sided t tail probability by Gauss-Legendre quadrature over the angle atan(t / sqrt(degrees))."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    max_angle = math.atan(t / math.sqrt(degrees))
    scale = math.exp(
        math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    ) / math.sqrt(math.pi)
    return 1 - scale * max_angle * weights @ np.cos(max_angle * nodes) ** (degrees - 1)


def test_normal_quantile_matches_stdlib_in_centre_and_tails(spark):
    probabilities = [
        1e-300,
        1e-30,
        1e-12,
        1e-9,
        1e-4,
        0.02,
        0.075,
        0.3,
        0.5,
        0.9,
        0.99,
        1 - 1e-13,
    ]
    df = spark.createDataFrame(list(zip(probabilities)), "p double")
    actual = [z for _, z in probability.with_normal_quantile(df, "p", "z").collect()]
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )


@pytest.mark.parametrize("degrees", [1, 2, 7, 60, 199, 200, 5_000, 600_000])
def test_t_tails_and_quantiles_match_numerical_integration(degrees):
    for t in (0.001, 0.5, 1.7, 1.75, 2.5, 4.0):
        assert probability.t_two_sided(t, degrees) == pytest.approx(
            integrated_t_tails(t, degrees), abs=2e-9
        )
    for level in (0.5, 0.95, 0.999):
        assert integrated_t_tails(
            probability.t_critical(degrees, level), degrees
        ) == pytest.approx(1 - level, abs=2e-9)


def test_t_converges_to_normal_for_large_degrees_of_freedom():
    for t in (1e-4, 1.0, 1.8, 3.0):
        assert probability.t_two_sided(t, 1e12) == pytest.approx(
            probability.normal_two_sided(t), rel=1e-5
        )


def test_t_critical_column_matches_scalar_function(spark):
    degrees = [1, 2, 199, 200, 10**12]
    actual = evaluate_expression(
        spark, probability.t_critical_column("x"), degrees, "bigint"
    )
    assert actual == pytest.approx([probability.t_critical(d) for d in degrees])


def test_f_tail_matches_closed_form_for_two_numerator_degrees():
    assert probability.f_upper_tail(3.0, 2, 10) == pytest.approx(
        (1 + 2 * 3.0 / 10) ** -5
    )
    assert probability.f_upper_tail(0.0, 2, 10) == 1
    assert math.isnan(probability.f_upper_tail(1.0, 2, 0))
