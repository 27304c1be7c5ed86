"""Salary survey jobs: distributions, sampling and regression models."""

from statloom.jobs.salaries.answers import (
    salary_by_company_title,
    salary_densities,
    salary_histograms,
    salary_normality_test,
    salary_qq_points,
    salary_title_company_table,
    survey_group_comparison,
    survey_most_common_answers,
)
from statloom.jobs.salaries.gender import (
    salary_female_share_by_pay,
    salary_gender_classes,
    salary_gender_logit,
    salary_gender_report,
    salary_gender_response_curve,
)
from statloom.jobs.salaries.pay_models import (
    salary_best_predictor,
    salary_best_predictor_report,
    salary_lasso,
    salary_lasso_path,
    salary_lasso_single_line,
    salary_ols_report,
    salary_ridge,
)
from statloom.jobs.salaries.population import (
    salary_sample,
    salary_sampling_distribution,
    salary_split,
)

__all__ = [
    "salary_best_predictor",
    "salary_best_predictor_report",
    "salary_by_company_title",
    "salary_densities",
    "salary_female_share_by_pay",
    "salary_gender_classes",
    "salary_gender_logit",
    "salary_gender_report",
    "salary_gender_response_curve",
    "salary_histograms",
    "salary_lasso",
    "salary_lasso_path",
    "salary_lasso_single_line",
    "salary_normality_test",
    "salary_ols_report",
    "salary_qq_points",
    "salary_ridge",
    "salary_sample",
    "salary_sampling_distribution",
    "salary_split",
    "salary_title_company_table",
    "survey_group_comparison",
    "survey_most_common_answers",
]
