"""Test histograms, densities, normality checks and smoothers against NumPy reference implementations."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from statloom.functions.probability import t_critical
from statloom.operators import normality, smoothing
from tests.support import to_sorted_pandas, rows


def create_grouped_df(spark, **groups):
    records = [
        (name, None if value is None else float(value))
        for name, values in groups.items()
        for value in values
    ]
    return spark.createDataFrame(records, "g string, v double")


def reference_kde(values: np.ndarray, grid: np.ndarray, bandwidth: float) -> np.ndarray:
    return np.exp(-np.square((grid[:, None] - values) / bandwidth) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )


def reference_loess_weights(
    x: np.ndarray, centre: float, span: float = 0.75
) -> np.ndarray:
    distances = np.abs(x - centre)
    bandwidth = np.sort(distances)[int(span * len(x)) - 1]
    sqrt_weights = np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 1.5
    return (
        np.linalg.pinv(
            np.vander(x - centre, 3, increasing=True) * sqrt_weights[:, None]
        )[0]
        * sqrt_weights
    )


def test_qq_points(spark, any_slicing):
    values = np.random.default_rng(1).integers(20, size=101)
    result = to_sorted_pandas(
        normality.qq_points(
            create_grouped_df(spark, a=[*values, None], one=[5]), "v", ["g"]
        ),
        "g",
        "position",
    )
    probabilities = (np.arange(1, 102) - 0.3175) / 101.365
    probabilities[[0, -1]] = 1 - 0.5 ** (1 / 101), 0.5 ** (1 / 101)
    z_scores = [NormalDist().inv_cdf(p) for p in probabilities]
    assert result.value.tolist() == [*sorted(values), 5]
    np.testing.assert_allclose(result.theoretical, [*z_scores, 0], atol=1e-12)
    assert result.theoretical[50] == 0
    np.testing.assert_allclose(
        result.loc[0, ["slope", "intercept"]].astype(float),
        np.polyfit(z_scores, sorted(values), 1),
    )
    assert result.loc[101, ["slope", "intercept"]].isna().all()


def test_shapiro_wilk(spark, any_slicing):
    # Body weights of eleven men, from the worked example in Shapiro and Wilk (1965).
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    rng = np.random.default_rng(2)
    samples = {
        "men": weights,
        "moved": 1e6 - weights / 7,
        "three": [1, 2, 4],
        "two": [1, 2],
        "flat": [1] * 9,
    }
    result = to_sorted_pandas(
        normality.shapiro_wilk(
            create_grouped_df(spark, **samples, long=rng.random(5_001)), "v", ["g"]
        )
    ).set_index("g")
    assert (result.w["men"], result.p_value["men"]) == pytest.approx(
        (0.78881, 0.006704), abs=1e-5
    )
    assert result.w["moved"] == pytest.approx(result.w["men"])
    assert (result.w["three"], result.p_value["three"]) == pytest.approx(
        (27 / 28, 0.6369), abs=1e-4
    )
    assert result.w[["two", "flat"]].isna().all()
    assert (result.p_value["long"], set(result.index[result.p_reliable])) == (
        0,
        {"men", "moved", "three"},
    )


def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark):
    rng = np.random.default_rng(3)
    samples = {f"s{i}": rng.normal(size=(4, 5, 9, 40)[i % 4]) for i in range(2_000)}
    for _, results in to_sorted_pandas(
        normality.shapiro_wilk(create_grouped_df(spark, **samples), "v", ["g"])
    ).groupby("n"):
        np.testing.assert_allclose(
            results.p_value.quantile([0.1, 0.5, 0.9]), [0.1, 0.5, 0.9], atol=0.06
        )


@pytest.fixture(scope="module")
def curved() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    x = rng.lognormal(1, 0.5, 500).round(1)
    nonlinear = pd.DataFrame(
        {"g": "bent", "x": x, "y": 10 * np.sqrt(x) + rng.normal(size=500)}
    )
    discrete = pd.DataFrame(
        {"g": "steps", "x": [0.0, 0, 1, 1, 2, 2], "y": [1.0, 2, 3, 4, 5, 7]}
    )
    degenerate = pd.DataFrame(
        {"g": ["flat"] * 3 + ["pair"] * 3, "x": [1.0, 1, 1, 1, 2, np.nan], "y": 1.0}
    )
    return pd.concat([nonlinear, discrete, degenerate])


def test_linear_trend(spark, curved):
    result = to_sorted_pandas(
        smoothing.linear_trend(
            spark.createDataFrame(curved), "x", "y", ["g"], points=5
        ),
        "step",
    )
    assert set(result.g) == {"bent", "steps"}
    for name, trend in result.groupby("g"):
        group = curved[curved.g == name]
        coefficients, covariance = np.polyfit(group.x, group.y, 1, cov=True)
        design = np.vander(np.linspace(group.x.min(), group.x.max(), 5), 2)
        std_errors = np.sqrt((design @ covariance * design).sum(axis=1))
        np.testing.assert_allclose(trend.std_error, std_errors)
        np.testing.assert_allclose(
            trend.ci_high,
            design @ coefficients + t_critical(len(group) - 2) * std_errors,
        )


def test_loess(spark, curved, any_slicing):
    result = to_sorted_pandas(
        smoothing.loess(spark.createDataFrame(curved), "x", "y", ["g"]), "step"
    )
    x, y = curved[curved.g == "bent"][["x", "y"]].to_numpy().T
    smoother_matrix = np.array(
        [
            reference_loess_weights(x, centre)
            for centre in np.linspace(x.min(), x.max(), 80)
        ]
    )
    sigma = np.sqrt(
        np.mean(
            [
                (target - reference_loess_weights(x, centre) @ y) ** 2
                for centre, target in zip(x, y)
            ]
        )
    )
    nonlinear = result[result.g == "bent"]
    np.testing.assert_allclose(nonlinear.fit, smoother_matrix @ y, rtol=1e-8)
    np.testing.assert_allclose(
        nonlinear.std_error, sigma * np.linalg.norm(smoother_matrix, axis=1), rtol=1e-3
    )
    assert len(result) == 4 * 80
    assert result[result.g != "bent"][["fit", "std_error"]].isna().all(axis=None)
