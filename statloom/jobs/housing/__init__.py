"""Jobs that analyse house values by census block."""

from statloom.jobs.housing.values import (
    housing_clean,
    housing_load_counts,
    housing_loess_curve,
    housing_predictor_screen,
    housing_residuals_by_coast,
    housing_trend_lines,
    housing_value_regression,
)

__all__ = [
    "housing_clean",
    "housing_load_counts",
    "housing_loess_curve",
    "housing_predictor_screen",
    "housing_residuals_by_coast",
    "housing_trend_lines",
    "housing_value_regression",
]
