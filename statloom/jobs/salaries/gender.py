"""Logistic regressions of gender on pay alone (model A) and with all other predictors as controls (model B)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numeric import inverse_logit
from statloom.jobs.salaries.population import (
    KEY,
    PAY,
    PREDICTORS,
    load_complete_reports,
    make_gender_split,
    is_female,
)
from statloom.models.classifiers import fit_logits
from statloom.models.explain import response_curve
from statloom.models.metrics import (
    accuracy,
    classification_report,
    confusion_matrix,
    roc_auc,
)
from statloom.operators.cleaning import union_by_name
from statloom.operators.distributions import binned_response
from statloom.operators.quantiles import collect_quantiles, exact_quantiles
from statloom.operators.reshape import pivot_longer
from statloom.plans.lineage import truncate_lineage

LABEL = "is_female"
PREDICTOR_SETS = {"A": (PAY,), "B": (PAY, *PREDICTORS)}


def _load_reports_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_complete_reports(spark, data_dir)
        .withColumn(LABEL, is_female())
        .dropna(subset=LABEL)
    )


class _GenderStudy:
    """Fits both logit models on the gender split's training set. Reports are parsed once and reused across passes."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int) -> None:
        self.spark = spark
        self.reports = truncate_lineage(_load_reports_with_gender(spark, data_dir))
        self.split = make_gender_split(self.reports, seed)
        self.train = self.reports.filter(~self.split.is_test)
        self.logits = fit_logits(self.train, KEY, LABEL, PREDICTOR_SETS)

    def test_scores(self) -> DataFrame:
        """Return the margin and predicted class for each test row and model."""
        margins = {name: logit.model.margin() for name, logit in self.logits.items()}
        scored = self.reports.filter(self.split.is_test).withColumns(margins)
        by_model = pivot_longer(
            scored, list(PREDICTOR_SETS), "model", "margin", keep=[LABEL]
        )
        return by_model.withColumn("predicted", (F.col("margin") >= 0).cast("int"))

    def estimates(self) -> DataFrame:
        """Return one row per model and term, with fit statistics and test metrics."""
        scores = self.test_scores()
        accuracies = scores.groupBy("model").agg(
            accuracy(LABEL, "predicted").alias("test_accuracy")
        )
        return (
            union_by_name(
                logit.report(self.spark).withColumn("model", F.lit(name))
                for name, logit in self.logits.items()
            )
            .join(roc_auc(scores, LABEL, "margin", ["model"]), "model", "left")
            .join(accuracies, "model", "left")
            .selectExpr(
                *("model", "term", "coefficient", "std_error", "p_value", "odds_ratio"),
                *(
                    f"{self.split.n_train}L AS n_train",
                    f"{self.split.n_test}L AS n_test",
                ),
                *("aic", "bic", "pseudo_r2", "auc AS test_auc", "test_accuracy"),
            )
        )


def salary_gender_logit(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return coefficients, p-values and odds ratios for both models, with AIC, BIC, test AUC and test accuracy."""
    return _GenderStudy(spark, data_dir, seed).estimates()


def salary_gender_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> dict[str, DataFrame]:
    """Return both models' estimates, test confusion matrices and per-class precision, recall and F1."""
    study = _GenderStudy(spark, data_dir, seed)
    scores = study.test_scores()
    return {
        "estimates": study.estimates(),
        "confusion": confusion_matrix(scores, LABEL, "predicted", ["model"]),
        "classes": classification_report(scores, LABEL, "predicted", ["model"]),
    }


def salary_gender_classes(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return both models' test precision, recall and F1 for men (0) and women (1)."""
    return classification_report(
        _GenderStudy(spark, data_dir, seed).test_scores(), LABEL, "predicted", ["model"]
    )


def salary_gender_response_curve(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the predicted probability that a respondent is female as a function of pay.

    Model A covers the full pay range. Model B covers the 1st to 99th percentile, with the controls fixed at their
    training medians.
    """
    study = _GenderStudy(spark, data_dir, seed)
    min_pay, p01, p99, max_pay = (
        collect_quantiles(study.reports, PAY, [0, 0.01, 0.99, 1]) or [None] * 4
    )
    controls = exact_quantiles(
        pivot_longer(study.train, PREDICTORS, keep=[]),
        "value",
        {"median": 0.5},
        ["name"],
    )
    medians = dict.fromkeys(PREDICTORS) | {
        row["name"]: row["median"] for row in controls.collect()
    }
    return union_by_name(
        response_curve(
            spark, study.logits[name].model, PAY, pay_range, fixed_values
        ).select(
            F.lit(name).alias("model"),
            "step",
            PAY,
            inverse_logit("margin").alias("probability"),
        )
        for name, pay_range, fixed_values in (
            ("A", (min_pay, max_pay), {}),
            ("B", (p01, p99), medians),
        )
    )


def salary_female_share_by_pay(
    spark: SparkSession, data_dir: str, bins: int = 24
) -> DataFrame:
    """Return the observed share of women in equal-frequency pay bins, for comparison with the fitted curves."""
    shares = binned_response(
        _load_reports_with_gender(spark, data_dir), PAY, LABEL, bins
    )
    return shares.withColumnsRenamed(
        {"mean_value": "mean_comp", "event_rate": "female_share"}
    )
