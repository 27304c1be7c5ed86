"""Scoring and evaluation jobs for a pre-trained logistic diabetes model."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from statloom.functions.numeric import inverse_logit
from statloom.jobs.health.study import KEY, LABEL, filter_labelled, load_respondents
from statloom.models.classifiers import with_logistic_scores
from statloom.models.linear import LinearModel
from statloom.models.metrics import (
    classification_report,
    confusion_matrix,
    mark_thresholds,
    roc_auc,
    roc_curve,
)
from statloom.operators.joins import join_group_summary

# Scorecard coefficients for the raw survey columns. One point equals 1/16 on the log-odds scale.
RISK_MODEL = {
    "intercept": -115 / 16,
    "bmi": 1 / 16,
    "high_bp": 12 / 16,
    "high_chol": 9 / 16,
    "general_health": 9 / 16,
    "age_bracket": 2 / 16,
    "heavy_drinker": -10 / 16,
}


def _score_respondents(
    spark: SparkSession, data_dir: str, model: Mapping[str, float]
) -> DataFrame:
    weights = {name: weight for name, weight in model.items() if name != "intercept"}
    linear_model = LinearModel(
        tuple(weights), np.array(list(weights.values())), model.get("intercept", 0.0)
    )
    return with_logistic_scores(load_respondents(spark, data_dir), linear_model)


def risk_model_scores(
    spark: SparkSession, data_dir: str, model: Mapping[str, float] = RISK_MODEL
) -> DataFrame:
    """Return each respondent's log-odds, probability and class. Missing inputs are not imputed and yield nulls."""
    return _score_respondents(spark, data_dir, model).select(
        KEY, "margin", "probability", "predicted"
    )


def risk_model_report(
    spark: SparkSession, data_dir: str, model: Mapping[str, float] = RISK_MODEL
) -> DataFrame:
    """Return per-class and average precision, recall and F1, plus accuracy and AUC, for labelled respondents."""
    scored_df = filter_labelled(_score_respondents(spark, data_dir, model))
    return join_group_summary(
        classification_report(scored_df, LABEL, "predicted"),
        roc_auc(scored_df, LABEL, "margin"),
    )


def risk_model_confusion(
    spark: SparkSession, data_dir: str, model: Mapping[str, float] = RISK_MODEL
) -> DataFrame:
    """Return the model's confusion matrix for labelled respondents."""
    return confusion_matrix(
        _score_respondents(spark, data_dir, model), LABEL, "predicted"
    )


def risk_model_curves(
    spark: SparkSession, data_dir: str, model: Mapping[str, float] = RISK_MODEL
) -> DataFrame:
    """Return the full ROC and precision-recall curves, marking the points nearest five candidate thresholds."""
    curve = roc_curve(
        filter_labelled(_score_respondents(spark, data_dir, model)), LABEL, "margin"
    )
    curve = curve.withColumn("score", inverse_logit("score")).withColumnRenamed(
        "score", "threshold"
    )
    return mark_thresholds(curve, "threshold")
