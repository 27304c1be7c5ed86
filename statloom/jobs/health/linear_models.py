"""Linear diabetes classifiers: logit models, regularised logistic regression and a linear SVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.binning import equal_width_edges
from statloom.functions.numeric import inverse_logit
from statloom.functions.values import double
from statloom.jobs.health.study import (
    FOLDS,
    KEY,
    LABEL,
    Study,
    build_evaluation_tables,
    filter_labelled,
    load_respondents,
    build_score_table,
)
from statloom.models.classifiers import (
    CalibratedModel,
    fit_calibrated_svm,
    fit_logistic,
    fit_logits,
    fit_svm,
)
from statloom.models.explain import (
    partial_dependence,
    rank_coefficients,
    roll_up_coefficients,
)
from statloom.models.features import prediction
from statloom.models.linear import LinearModel
from statloom.models.metrics import accuracy, auc_value, roc_auc, roc_curve
from statloom.models.permutation import permutation_importance
from statloom.operators.cleaning import union_by_name
from statloom.operators.quantiles import trimmed_range
from statloom.operators.reshape import pivot_longer
from statloom.plans.lineage import truncate_lineage

CONFUSION_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
GRID_POINTS = 50


def diabetes_baseline_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample estimates, confusion counts and accuracy for a BMI logit and an intercept-only baseline."""
    respondents = filter_labelled(load_respondents(spark, data_dir)).dropna(
        subset="bmi"
    )
    logits = fit_logits(respondents, KEY, LABEL, {"baseline": [], "bmi": ["bmi"]})
    predictions = respondents.select(
        LABEL,
        *(
            (logit.model.margin() >= 0).cast("int").alias(name)
            for name, logit in logits.items()
        ),
    )
    confusion_counts = [
        F.count_if((F.col(LABEL) == actual) & (F.col("predicted") == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_OUTCOMES.items()
    ]
    by_model = pivot_longer(predictions, list(logits), "model", "predicted").groupBy(
        "model"
    )
    return (
        union_by_name(
            logit.report(spark).withColumn("model", F.lit(name))
            for name, logit in logits.items()
        )
        .select("model", "term", "coefficient", "std_error", "z_value", "p_value")
        .join(
            by_model.agg(
                *confusion_counts, accuracy(LABEL, "predicted").alias("accuracy")
            ),
            "model",
            "left",
        )
        .fillna(0, list(CONFUSION_OUTCOMES))
    )


def _with_risk(encoded_df: DataFrame, model: LinearModel) -> DataFrame:
    probability = inverse_logit(prediction(model.predict)).alias("probability")
    return truncate_lineage(encoded_df.select(KEY, LABEL, "is_test", probability))


def _compute_logistic_scores(study: Study, model: LinearModel) -> DataFrame:
    scores = _with_risk(study.encoded(), model)
    test_auc, test_accuracy = roc_auc(
        scores.filter("is_test"), LABEL, "probability", cutoff=0.5
    ).first()
    predicted = (F.col("probability") >= 0.5).cast("int")
    return scores.withColumns(
        {
            "predicted": predicted,
            "test_auc": double(test_auc),
            "test_accuracy": double(test_accuracy),
        }
    )


def diabetes_logistic(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Score labelled respondents with a regularised logistic regression and add its test AUC and accuracy."""
    study = Study.classic(spark, data_dir, seed)
    return _compute_logistic_scores(study, fit_logistic(study.train))


def diabetes_logistic_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Return the logistic model's scores, test confusion matrix, class report, curves and ranked coefficients."""
    study = Study.classic(spark, data_dir, seed)
    model = fit_logistic(study.train)
    tables = build_evaluation_tables(
        _compute_logistic_scores(study, model), "probability"
    )
    return tables | {"coefficients": rank_coefficients(spark, study.encoder, model)}


def diabetes_logistic_curves(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the logistic model's ROC and precision-recall curves, with one point per distinct test probability."""
    study = Study.classic(spark, data_dir, seed)
    test_scores = _with_risk(study.test.rows, fit_logistic(study.train))
    curves = roc_curve(test_scores, LABEL, "probability").withColumnRenamed(
        "score", "threshold"
    )
    return curves.withColumn(
        "test_auc", double(auc_value(test_scores, LABEL, "probability"))
    )


def diabetes_logistic_coefficients(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the logistic model's coefficients, ranked by absolute value."""
    study = Study.classic(spark, data_dir, seed)
    return rank_coefficients(spark, study.encoder, fit_logistic(study.train))


def diabetes_logistic_importance(
    spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 0
) -> DataFrame:
    """Rank the logistic model's encoded features by permutation importance, measured as the drop in test AUC."""
    study = Study.classic(spark, data_dir, seed)
    model = fit_logistic(study.train)
    feature_groups = {name: [index] for index, name in enumerate(study.encoder.names)}
    importances = permutation_importance(
        study.test, {"logistic": model.predict}, feature_groups, repeats, seed
    )
    features = study.encoder.describe(spark, model.coefficients).drop("position")
    return features.join(importances.drop("model", "baseline_auc"), "feature")


def fit_study_calibrated_svm(study: Study) -> CalibratedModel:
    """Fit an SVM and calibrate its margins to probabilities using the study's cross-validation folds."""
    return fit_calibrated_svm(study.train, study.split.fold, FOLDS)


def diabetes_svm_calibrated(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score labelled respondents with a calibrated linear SVM and add its test AUC."""
    study = Study.classic(spark, data_dir, seed)
    scored_df = study.encoded().withColumn(
        "probability", prediction(fit_study_calibrated_svm(study).predict)
    )
    return build_score_table(scored_df, "probability", F.col("probability") > 0.5)


def diabetes_svm_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Return the calibrated SVM's scores, test confusion matrix, classification report and curves."""
    return build_evaluation_tables(
        diabetes_svm_calibrated(spark, data_dir, seed), "probability"
    )


def _compute_svm_coefficients(study: Study) -> DataFrame:
    return roll_up_coefficients(study.spark, study.encoder, fit_svm(study.train))


def diabetes_svm_weights(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Fit a single SVM on the full training set and aggregate its coefficients by source column."""
    return _compute_svm_coefficients(Study.classic(spark, data_dir, seed))


def diabetes_partial_dependence(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute the calibrated SVM's test-set partial dependence on BMI and the top two source columns by weight."""
    study = Study.classic(spark, data_dir, seed)
    feature_spec = study.encoder.spec

    def build_grid(column: str) -> list[float]:
        if column in feature_spec.numeric:
            return equal_width_edges(
                trimmed_range(study.test_rows, column), GRID_POINTS - 1
            )
        return (
            study.encoder.levels[column]
            if column in feature_spec.categorical
            else [0, 1]
        )

    top_columns = [
        row.parent
        for row in _compute_svm_coefficients(study)
        .filter(F.col("size_rank") <= 2)
        .collect()
    ]
    grids = {
        column: build_grid(column) for column in dict.fromkeys([*top_columns, "bmi"])
    }
    return partial_dependence(
        study.test.rows, study.encoder, fit_study_calibrated_svm(study).predict, grids
    )
