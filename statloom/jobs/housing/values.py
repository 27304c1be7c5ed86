"""Regression analysis of census block house values. All models use the output of :func:`housing_clean`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numeric import per_unit
from statloom.functions.values import all_of
from statloom.models.linear import LeastSquares, screen_predictors
from statloom.models.metrics import regression_metrics
from statloom.models.moments import compute_moments
from statloom.operators.cleaning import coerce_numbers, filter_numeric_rows
from statloom.operators.smoothing import linear_trend, loess
from statloom.sources.catalog import load_table

TARGET = "median_house_value"
FIELDS = (
    "median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "ocean_prox",
    TARGET,
)
PREDICTORS = (
    "median_age",
    "rooms_per_household",
    "bedrooms_per_household",
    "population",
    "households",
    "median_income",
    "ocean_prox",
)


def housing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep blocks whose fields are all numeric and add rooms and bedrooms per household.

    Totals mostly reflect block size, so they are normalised by household count to describe the homes themselves.
    """
    blocks = filter_numeric_rows(load_table(spark, data_dir, "housing"), FIELDS).select(
        "block_id", *FIELDS
    )
    return blocks.withColumns(
        {
            f"{room_type}_per_household": per_unit(f"total_{room_type}", "households")
            for room_type in ("rooms", "bedrooms")
        }
    )


def housing_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, loaded and skipped by :func:`housing_clean`."""
    is_valid = all_of(*(F.col(name).isNotNull() for name in FIELDS))
    return coerce_numbers(load_table(spark, data_dir, "housing"), FIELDS).agg(
        F.count("*").alias("n_read"),
        F.count_if(is_valid).alias("n_loaded"),
        F.count_if(~is_valid).alias("n_skipped"),
    )


def housing_predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predictor's univariate regression and correlation with house value, ranked by explained variance."""
    return screen_predictors(housing_clean(spark, data_dir), PREDICTORS, TARGET)


def _fit_full_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LeastSquares]:
    blocks = housing_clean(spark, data_dir).filter(F.col("households") > 0)
    return blocks, LeastSquares(
        compute_moments(blocks, [*PREDICTORS, TARGET]), PREDICTORS, TARGET
    )


def housing_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress house value on all seven predictors over inhabited blocks; return OLS coefficients and fit metrics."""
    _, ols = _fit_full_model(spark, data_dir)
    n, n_terms = F.col("n"), 1 + len(PREDICTORS)
    adjusted_r2 = F.when(
        n > n_terms, 1 - (1 - F.col("r2")) * (n - 1) / (n - n_terms)
    ).alias("adj_r2")
    return ols.report(spark).select(
        "term", "coefficient", "n", "r", "r2", adjusted_r2, "rmse"
    )


def housing_residuals_by_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled model's fit metrics and residual skewness, grouped by ocean proximity."""
    blocks, ols = _fit_full_model(spark, data_dir)
    return regression_metrics(
        blocks, TARGET, ols.model.margin(), len(PREDICTORS), ["ocean_prox"]
    )


def housing_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of house value on income for each ocean proximity level, with a 95% confidence band."""
    trend_lines = linear_trend(
        housing_clean(spark, data_dir), "median_income", TARGET, ["ocean_prox"]
    )
    return trend_lines.withColumnRenamed("x", "income")


def housing_loess_curve(
    spark: SparkSession, data_dir: str, span: float = 0.75
) -> DataFrame:
    """Fit a LOESS curve of house value on income to show where the relationship is non-linear."""
    return loess(
        housing_clean(spark, data_dir), "median_income", TARGET, span=span
    ).withColumnRenamed("x", "income")
