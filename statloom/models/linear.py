"""Linear models and ordinary least squares with classical inference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.aggregates import correlation
from statloom.functions.numeric import linear_combination
from statloom.functions.probability import (
    f_upper_tail,
    reported_p_value,
    t_critical,
    t_two_sided,
)
from statloom.functions.values import double, nan_to_null
from statloom.models.moments import Moments, pseudo_inverse
from statloom.operators.ordering import report_rank
from statloom.operators.reshape import pivot_longer
from statloom.plans.placement import create_small_df


def safe_divide(numerator: float, denominator: float) -> float:
    """Return the quotient, or NaN (reported as null) if the denominator is not positive."""
    return float(numerator / denominator) if denominator > 0 else math.nan


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per named feature."""

    names: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float

    def margin(self) -> Column:
        """Return the linear predictor as an expression over the columns in ``names``."""
        return linear_combination(
            dict(zip(self.names, self.coefficients, strict=True)), self.intercept
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the linear predictor for each row of a feature matrix."""
        return features @ self.coefficients + self.intercept

    def squared_error(self, data: Moments, target: str) -> float:
        """Compute the residual sum of squares on any dataset from its moments alone."""
        data = data.select([*self.names, target])
        weights = np.append(-self.coefficients, 1.0)
        bias = data.mean @ weights - self.intercept
        return (
            max(float(weights @ data.scatter @ weights), 0.0)
            + data.n * float(bias) ** 2
        )

    def r2(self, data: Moments, target: str) -> float:
        """Return R-squared on ``data``, or NaN if the target is constant."""
        return 1 - safe_divide(
            self.squared_error(data, target), data.select([target]).scatter.item()
        )

    def rmse(self, data: Moments, target: str) -> float:
        """Return the root mean squared error on ``data``."""
        return math.sqrt(safe_divide(self.squared_error(data, target), data.n))


def model_from_coefficients(data: Moments, coefficients: np.ndarray) -> LinearModel:
    """Build a model whose intercept makes the mean residual zero. The last column of ``data`` must be the target."""
    return LinearModel(
        data.names[:-1],
        coefficients,
        float(data.mean[-1] - data.mean[:-1] @ coefficients),
    )


class LeastSquares:
    """Ordinary least squares with an intercept. With collinear predictors, one of the equivalent solutions is used."""

    def __init__(self, data: Moments, predictors: Sequence[str], target: str) -> None:
        self._data = data.select([*predictors, target])
        self._target = target
        self._inverse, rank = pseudo_inverse(self._data.scatter[:-1, :-1])
        self.model = model_from_coefficients(
            self._data, self._inverse @ self._data.scatter[:-1, -1]
        )
        self.n, self.rank = data.n, rank + 1
        self._squared_error = self.model.squared_error(data, target)
        self._noise = safe_divide(self._squared_error, self.n - self.rank)

    def statistics(self) -> dict[str, float]:
        """Return ``r``, ``r2``, ``adj_r2``, ``rmse``, ``f_value``, ``f_p_value``, ``aic``, ``bic``; NaN if undefined."""
        n, k = self.n, self.rank
        r2 = self.model.r2(self._data, self._target)
        f_value = safe_divide(
            safe_divide(self._data.scatter[-1, -1] - self._squared_error, k - 1),
            self._noise,
        )
        deviance = (
            n * (math.log(2 * math.pi * self._squared_error / n) + 1)
            if self._squared_error
            else math.nan
        )
        return {
            "r": math.sqrt(r2) if r2 > 0 else 0.0,
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * safe_divide(n - 1, n - k),
            "rmse": self.model.rmse(self._data, self._target),
            "f_value": f_value,
            "f_p_value": reported_p_value(f_upper_tail(f_value, k - 1, n - k)),
            "aic": deviance + 2 * k,
            "bic": deviance + k * math.log(max(n, 1)),
        }

    def report(self, spark: SparkSession, confidence_level: float = 0.95) -> DataFrame:
        """Return one row per ``term`` with its t-test and confidence interval, plus ``n`` and :meth:`statistics`."""
        means = self._data.mean[:-1]
        dof = self.n - self.rank
        variance_factors = [
            safe_divide(1, self.n) + means @ self._inverse @ means,
            *np.diag(self._inverse),
        ]
        t_crit = t_critical(dof, confidence_level) if dof > 0 else math.nan
        estimates = np.append(self.model.intercept, self.model.coefficients) * (
            1 if self.n else math.nan
        )
        rows = []
        for term, estimate, factor in zip(
            ("intercept", *self.model.names), estimates, variance_factors
        ):
            std_error = math.sqrt(self._noise * factor)
            t = safe_divide(estimate, std_error)
            p = reported_p_value(t_two_sided(t, dof))
            rows.append(
                (
                    term,
                    estimate,
                    std_error,
                    t,
                    p,
                    estimate - t_crit * std_error,
                    estimate + t_crit * std_error,
                    self.n,
                )
            )
        schema = """term string, coefficient double, std_error double, t_value double, p_value double, ci_low double,
            ci_high double, n bigint"""
        return create_small_df(spark, rows, schema).withColumns(
            {k: double(v) for k, v in self.statistics().items()}
        )


def screen_predictors(
    df: DataFrame, predictors: Sequence[str], target: str, min_pairs: int = 5
) -> DataFrame:
    """Fit a univariate regression per predictor on pairwise-complete rows and rank the predictors by R-squared.

    Output columns: ``predictor``, ``n``, ``r``, ``r2``, ``slope``, ``intercept``, ``r2_rank``.
    """
    x, y = nan_to_null("_value"), nan_to_null(target)
    return (
        pivot_longer(df, predictors, "predictor", "_value", keep=[target])
        .groupBy("predictor")
        .agg(
            F.regr_count(y, x).alias("n"),
            correlation(x, y).alias("r"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
        )
        .filter(F.col("n") >= min_pairs)
        .selectExpr("predictor", "n", "r", "r * r AS r2", "slope", "intercept")
        .withColumn("r2_rank", report_rank(F.desc("r2"), "predictor"))
    )
