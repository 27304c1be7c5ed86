"""Test moments, least squares, ridge and lasso with collinear, constant and badly scaled columns."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.models.linear import LeastSquares, screen_predictors
from statloom.models.metrics import regression_metrics
from statloom.models.moments import Moments, compute_moments, compute_moments_by_part
from statloom.models.penalised import PenalisedRegression
from tests.support import to_sorted_pandas, rows

FULL_RANK_FEATURES = ["a", "offset", "flag"]
ALL_FEATURES = [*FULL_RANK_FEATURES, "other_flag", "constant"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    a = rng.normal(size=60)
    b = rng.normal(size=60)
    flag = rng.integers(2, size=60).astype(float)
    columns = {
        "a": a * 1e-3,
        "offset": 1e8 + b,
        "flag": flag,
        "other_flag": 1 - flag,
        "constant": 0.1,
    }
    return pd.DataFrame(columns | {"y": 3 * a - b + 2 * flag + rng.normal(size=60)})


@pytest.fixture(scope="module")
def data(table) -> Moments:
    return Moments.of(table.columns, table.to_numpy())


def test_moments_merge_across_partitions_and_groups(spark, table):
    df = spark.createDataFrame(table).repartition(7)
    unflagged, flagged, empty = compute_moments_by_part(
        df, table.columns, F.col("flag"), 3
    )
    merged = unflagged + empty + flagged
    assert (merged.n, empty.n, flagged.n) == (60, 0, table.flag.sum())
    np.testing.assert_allclose(merged.scatter, table.cov() * 59, atol=1e-5)
    assert merged.select(["constant"]).scatter.item() == 0
    assert compute_moments(df.limit(0), ["a"]).n == 0


def test_collinear_predictors_do_not_change_fit_or_rank(table, data):
    full_rank_fit = LeastSquares(data, FULL_RANK_FEATURES, "y")
    collinear_fit = LeastSquares(data, ALL_FEATURES, "y")
    assert collinear_fit.rank == full_rank_fit.rank == 4
    assert collinear_fit.statistics() == pytest.approx(full_rank_fit.statistics())
    np.testing.assert_allclose(
        collinear_fit.model.predict(table[ALL_FEATURES].to_numpy()),
        full_rank_fit.model.predict(table[FULL_RANK_FEATURES].to_numpy()),
        atol=1e-6,
    )


def test_undefined_statistics_are_null(spark, table, data):
    assert math.isnan(
        LeastSquares(data, FULL_RANK_FEATURES, "constant").statistics()["r2"]
    )
    for n in (0, 1, 2):
        report = to_sorted_pandas(
            LeastSquares(
                Moments.of(table.columns, table.to_numpy()[:n]), ["a"], "y"
            ).report(spark)
        )
        assert len(report) == 2 and report[
            ["std_error", "p_value", "ci_low", "adj_r2"]
        ].isna().all(axis=None)


def test_screening_uses_pairwise_complete_observations(spark):
    input_rows = [
        (2.0 * i + 1, float(i) if i else math.nan, 7.0, float(i) if i < 4 else None)
        for i in range(6)
    ]
    df = spark.createDataFrame(
        input_rows, "y double, line double, flat double, sparse double"
    )
    constant_row, linear_row = rows(screen_predictors(df, df.columns[1:], "y"))
    assert constant_row == ("flat", 6, 0.0, 0.0, None, None, 2)
    assert linear_row[1:] == pytest.approx((5, 1, 1, 2, 1, 1))


def test_leave_one_out_error_equals_refitting_without_each_row(spark, table, data):
    regression = PenalisedRegression(data, ALL_FEATURES, "y")
    alphas = [0.01, 30.0]
    matrix = table.to_numpy()
    expected = np.zeros(2)
    for held_out_index, row in enumerate(matrix):
        fold_regression = PenalisedRegression(
            Moments.of(table.columns, np.delete(matrix, held_out_index, 0)),
            ALL_FEATURES,
            "y",
            regression.scale,
        )
        expected += [
            (fold_regression.ridge(alpha).predict(row[:-1]) - row[-1]) ** 2
            for alpha in alphas
        ]
    np.testing.assert_allclose(
        regression.ridge_leave_one_out(spark.createDataFrame(table), alphas),
        expected,
        rtol=1e-6,
    )


@pytest.mark.parametrize("n", [3, 60])
def test_lasso_satisfies_kkt_conditions(table, n):
    table, alphas = table[:n], np.logspace(-4, 1, 30)
    regression = PenalisedRegression(
        Moments.of(table.columns, table.to_numpy()), ALL_FEATURES, "y"
    )
    scaled = (
        (table[ALL_FEATURES] - table[ALL_FEATURES].mean()) / regression.scale
    ).to_numpy()
    path = regression.lasso_path(alphas)
    for alpha, model in zip(alphas, path):
        negative_gradient = (
            scaled.T @ (table.y - model.predict(table[ALL_FEATURES].to_numpy())) / n
        )
        active = model.coefficients != 0
        np.testing.assert_allclose(
            negative_gradient[active],
            alpha * np.sign(model.coefficients[active]),
            atol=1e-6,
        )
        assert (np.abs(negative_gradient) <= alpha + 1e-6).all() and not active[-1]
    assert not path[-1].coefficients.any()


def test_regression_metrics_match_fit_statistics(spark, table, data):
    fit = LeastSquares(data, FULL_RANK_FEATURES, "y")
    actual = regression_metrics(
        spark.createDataFrame(table), "y", fit.model.margin(), 3
    ).first()
    for name in ("r", "r2", "adj_r2", "rmse"):
        assert actual[name] == pytest.approx(fit.statistics()[name])
    z = (
        table.y - fit.model.predict(table[FULL_RANK_FEATURES].to_numpy())
    ) / actual.rmse
    assert actual.jarque_bera == pytest.approx(
        10 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4), rel=1e-5
    )
