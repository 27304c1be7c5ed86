"""Diabetes risk models for health survey data."""

from statloom.jobs.health.linear_models import (
    diabetes_baseline_logit,
    diabetes_logistic,
    diabetes_logistic_coefficients,
    diabetes_logistic_curves,
    diabetes_logistic_importance,
    diabetes_logistic_report,
    diabetes_partial_dependence,
    diabetes_svm_calibrated,
    diabetes_svm_report,
    diabetes_svm_weights,
)
from statloom.jobs.health.neural_models import (
    bmi_net_regression,
    diabetes_deep_net,
    diabetes_deep_net_correlations,
    diabetes_deep_net_report,
    diabetes_net_sweep,
    diabetes_net_sweep_report,
    diabetes_perceptron,
    diabetes_perceptron_report,
)
from statloom.jobs.health.risk_score import (
    risk_model_confusion,
    risk_model_curves,
    risk_model_report,
    risk_model_scores,
)
from statloom.jobs.health.study import (
    health_feature_names,
    health_features,
    health_split,
)

__all__ = [
    "bmi_net_regression",
    "diabetes_baseline_logit",
    "diabetes_deep_net",
    "diabetes_deep_net_correlations",
    "diabetes_deep_net_report",
    "diabetes_logistic",
    "diabetes_logistic_coefficients",
    "diabetes_logistic_curves",
    "diabetes_logistic_importance",
    "diabetes_logistic_report",
    "diabetes_net_sweep",
    "diabetes_net_sweep_report",
    "diabetes_partial_dependence",
    "diabetes_perceptron",
    "diabetes_perceptron_report",
    "diabetes_svm_calibrated",
    "diabetes_svm_report",
    "diabetes_svm_weights",
    "health_feature_names",
    "health_features",
    "health_split",
    "risk_model_confusion",
    "risk_model_curves",
    "risk_model_report",
    "risk_model_scores",
]
