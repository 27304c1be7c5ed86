"""Regressions of total pay on experience, education and personal traits."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.values import double
from statloom.jobs.salaries.population import (
    FOLDS,
    PAY,
    PREDICTORS,
    load_complete_reports,
    make_pay_split,
)
from statloom.models.linear import LeastSquares, LinearModel
from statloom.models.moments import Moments, compute_moments, compute_moments_by_part
from statloom.models.penalised import PenalisedRegression
from statloom.plans.placement import create_small_df

# Log-spaced search grids for the regularisation penalty.
RIDGE_PENALTIES = np.logspace(-3, 3, 100)
LASSO_PENALTIES = np.logspace(-4, 2, 200)


def _compute_all_moments(spark: SparkSession, data_dir: str) -> Moments:
    return compute_moments(load_complete_reports(spark, data_dir), [*PREDICTORS, PAY])


def salary_ols_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS of pay on all predictors and report significance tests, confidence intervals and information criteria."""
    return (
        LeastSquares(_compute_all_moments(spark, data_dir), PREDICTORS, PAY)
        .report(spark)
        .drop("r", "rmse", "f_p_value")
    )


def _compute_r_squared(moments: Moments, predictors: list[str]) -> float:
    return LeastSquares(moments, predictors, PAY).statistics()["r"] ** 2


def _rank_by_univariate_fit(moments: Moments) -> list[tuple[str, float]]:
    r2_scores = [(name, _compute_r_squared(moments, [name])) for name in PREDICTORS]
    return sorted(r2_scores, key=lambda entry: (-entry[1], entry[0]))


def salary_best_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors of pay by univariate R-squared and report the full model's gain over each."""
    moments = _compute_all_moments(spark, data_dir)
    r2_full = _compute_r_squared(moments, list(PREDICTORS))
    rows = [
        (name, moments.n, r2, rank, r2_full, max(r2_full - r2, 0.0))
        for rank, (name, r2) in enumerate(_rank_by_univariate_fit(moments), 1)
    ]
    return create_small_df(
        spark,
        rows,
        "predictor string, n bigint, r2_single double, r2_rank int, r2_full double, r2_gain double",
    )


def salary_best_predictor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pay on its best single predictor and report standard errors and significance tests."""
    moments = _compute_all_moments(spark, data_dir)
    best_predictor, _ = _rank_by_univariate_fit(moments)[0]
    return LeastSquares(moments, [best_predictor], PAY).report(spark)


class _HoldoutStudy:
    """Moments of the test set and of each fold, computed in a single pass and shared by all penalised fits."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int) -> None:
        reports = load_complete_reports(spark, data_dir)
        split = make_pay_split(reports, seed)
        self.spark = spark
        self.training_rows = reports.filter(~split.is_test)
        self.test, *self.folds = compute_moments_by_part(
            reports, [*PREDICTORS, PAY], F.coalesce(split.fold, F.lit(0)), 1 + FOLDS
        )
        self.train = reduce(add, self.folds)
        self.regression = PenalisedRegression(self.train, PREDICTORS, PAY)

    def by_size(self, model: LinearModel) -> list[tuple[str, float]]:
        """Return the standardised coefficients sorted by descending absolute value."""
        standardised = zip(model.names, model.coefficients * self.regression.scale)
        return sorted(standardised, key=lambda entry: (-abs(entry[1]), entry[0]))

    def report(self, model: LinearModel, alpha: float) -> DataFrame:
        """Return the ranked coefficients with the penalty and goodness-of-fit metrics."""
        rows = [
            (name, value, rank)
            for rank, (name, value) in enumerate(self.by_size(model), start=1)
        ]
        return create_small_df(
            self.spark, rows, "predictor string, coefficient double, size_rank int"
        ).withColumns(
            {
                "alpha": double(alpha),
                "n_zero": F.lit(int((model.coefficients == 0).sum())),
                "n_train": F.lit(self.train.n).cast("bigint"),
                "n_test": F.lit(self.test.n).cast("bigint"),
                "r2_train": double(model.r2(self.train, PAY)),
                "r2_test": double(model.r2(self.test, PAY)),
                "rmse_test": double(model.rmse(self.test, PAY)),
            }
        )

    def tuned_lasso(self) -> tuple[LinearModel, float]:
        """Return the lasso model with the lowest cross-validation error, and its penalty."""
        best_index = self.regression.lasso_cross_validation(
            self.folds, LASSO_PENALTIES
        ).argmin()
        return (
            self.regression.lasso_path(LASSO_PENALTIES)[best_index],
            LASSO_PENALTIES[best_index],
        )


def salary_ridge(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit a ridge model of pay, tuned by leave-one-out cross-validation.

    ``r2_single`` is the test R-squared after refitting on only the predictor with the largest absolute standardised
    coefficient.
    """
    study = _HoldoutStudy(spark, data_dir, seed)
    alpha = RIDGE_PENALTIES[
        study.regression.ridge_leave_one_out(
            study.training_rows, RIDGE_PENALTIES
        ).argmin()
    ]
    model = study.regression.ridge(alpha)
    top_predictor, _ = study.by_size(model)[0]
    univariate_model = PenalisedRegression(study.train, [top_predictor], PAY).ridge(
        alpha
    )
    report = study.report(model, alpha).drop("n_zero", "rmse_test")
    return report.withColumn("r2_single", double(univariate_model.r2(study.test, PAY)))


def salary_lasso(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit a lasso model of pay, tuned by 5-fold cross-validation. Dropped predictors have a coefficient of exactly 0."""
    study = _HoldoutStudy(spark, data_dir, seed)
    return study.report(*study.tuned_lasso()).drop("size_rank")


def salary_lasso_single_line(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compare the test R-squared of the tuned lasso with that of a univariate OLS fit on its top predictor."""
    study = _HoldoutStudy(spark, data_dir, seed)
    model, _ = study.tuned_lasso()
    top_predictor, _ = study.by_size(model)[0]
    univariate_model = LeastSquares(study.train, [top_predictor], PAY).model
    rows = [
        (top_predictor, univariate_model.r2(study.test, PAY), model.r2(study.test, PAY))
    ]
    return create_small_df(
        spark, rows, "predictor string, r2_test_single double, r2_test_lasso double"
    )


def salary_lasso_path(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the standardised lasso coefficients at each penalty, showing the order in which predictors drop out."""
    regression = _HoldoutStudy(spark, data_dir, seed).regression
    rows = [
        (step, name, alpha, coefficient)
        for step, (alpha, model) in enumerate(
            zip(LASSO_PENALTIES, regression.lasso_path(LASSO_PENALTIES))
        )
        for name, coefficient in zip(model.names, model.coefficients * regression.scale)
    ]
    return create_small_df(
        spark, rows, "step int, predictor string, alpha double, coefficient double"
    )
