"""Shared data loading, train/test splits, feature encoding and evaluation for the diabetes models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.values import double
from statloom.models.features import FEATURES, Examples, FeatureSpec
from statloom.models.metrics import (
    auc_value,
    classification_report,
    confusion_matrix,
    mark_thresholds,
    roc_curve,
)
from statloom.operators.splits import SplitPlan, plan_split
from statloom.plans.lineage import truncate_lineage
from statloom.plans.placement import ensure_parallelism
from statloom.sources.catalog import load_table

KEY = "respondent_id"
LABEL = "diabetes"
FOLDS = 5
UNHEALTHY_DAYS_COLUMNS = ("mental_health_days", "physical_health_days")
BRACKET_COLUMNS = ("age_bracket", "education_bracket", "income_bracket")
# Binary (yes/no) survey columns, in schema order.
FLAG_COLUMNS = (
    "high_bp",
    "high_chol",
    "smoker",
    "stroke",
    "heart_attack",
    "phys_active",
    "fruit_daily",
    "veg_daily",
    "heavy_drinker",
    "has_healthcare",
    "not_afford_doctor",
    "hard_climb_stairs",
)
CLASSIC_FEATURES = FeatureSpec(
    ("bmi", *UNHEALTHY_DAYS_COLUMNS),
    ("sex", "general_health", *BRACKET_COLUMNS),
    FLAG_COLUMNS,
)
# The perceptron and neural networks treat general_health as numeric rather than categorical.
NET_FEATURES = FeatureSpec(
    ("bmi", "general_health", *UNHEALTHY_DAYS_COLUMNS),
    ("sex", *BRACKET_COLUMNS),
    FLAG_COLUMNS,
)


def load_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full health survey table."""
    return load_table(spark, data_dir, "health_survey")


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Keep respondents whose diabetes label is 0 or 1."""
    return rows.filter(F.col(LABEL).isin(0, 1))


def make_classic_split(rows: DataFrame, seed: int) -> SplitPlan:
    """Plan a stratified 80/20 train/test split with cross-validation folds for the linear and tree models."""
    return plan_split(rows, KEY, 1 / 5, seed, stratify=LABEL, folds=FOLDS)


def make_net_split(rows: DataFrame, seed: int) -> SplitPlan:
    """Plan an independent, stratified 75/25 train/test split for the perceptron and neural networks."""
    return plan_split(rows, KEY, 1 / 4, seed, stratify=LABEL, purpose="nets")


class Study:
    """A train/test split with a feature encoder fitted on the training set only."""

    def __init__(
        self,
        rows: DataFrame,
        split: SplitPlan,
        feature_spec: FeatureSpec,
        label: str = LABEL,
    ) -> None:
        self.spark = rows.sparkSession
        self.split = split
        self.label = label
        self.rows = rows.select(
            KEY, label, split.is_test.alias("is_test"), *feature_spec.parents
        )
        self.train_rows, self.test_rows = self.rows.filter(
            "NOT is_test"
        ), self.rows.filter("is_test")
        self.encoder = feature_spec.fit(self.train_rows)
        self._vector = self.encoder.vector().alias(FEATURES)

    @classmethod
    def classic(cls, spark: SparkSession, data_dir: str, seed: int) -> Study:
        """Create the study used by the logistic regression, SVM, decision tree and random forest."""
        respondents = filter_labelled(load_respondents(spark, data_dir))
        return cls(respondents, make_classic_split(respondents, seed), CLASSIC_FEATURES)

    @classmethod
    def for_nets(cls, spark: SparkSession, data_dir: str, seed: int) -> Study:
        """Create the study used by the perceptron and neural network classifiers."""
        respondents = filter_labelled(load_respondents(spark, data_dir))
        return cls(respondents, make_net_split(respondents, seed), NET_FEATURES)

    def encoded(self, rows: DataFrame | None = None) -> DataFrame:
        """Add the ``features`` column to ``rows``, which defaults to all rows in the study."""
        return (ensure_parallelism(self.rows) if rows is None else rows).select(
            "*", self._vector
        )

    @cached_property
    def train(self) -> Examples:
        """The encoded training set."""
        return Examples(
            self.encoded(self.train_rows),
            KEY,
            self.label,
            self.encoder.names,
            self.split.n_train,
        )

    @cached_property
    def test(self) -> Examples:
        """The encoded test set."""
        return Examples(
            self.encoded(self.test_rows),
            KEY,
            self.label,
            self.encoder.names,
            self.split.n_test,
        )

    @property
    def numeric_places(self) -> list[int]:
        """The indices of the numeric (non-indicator) features in the feature vector."""
        return self.encoder.places(*self.encoder.spec.numeric)


def build_score_table(
    scored_df: DataFrame, score_col: str, is_positive: Column | None = None
) -> DataFrame:
    """Return each respondent's label, ``is_test`` flag, score and optional 0/1 prediction, with the test AUC."""
    prediction_cols = (
        [] if is_positive is None else [is_positive.cast("int").alias("predicted")]
    )
    scores = truncate_lineage(
        scored_df.select(KEY, LABEL, "is_test", score_col)
    ).select("*", *prediction_cols)
    return scores.withColumn(
        "test_auc", double(auc_value(scores.filter("is_test"), LABEL, score_col))
    )


def build_evaluation_tables(scores: DataFrame, score_col: str) -> dict[str, DataFrame]:
    """Return :func:`build_score_table` output with its test confusion matrix, class report and ROC/PR curves."""
    test_scores = scores.filter("is_test")
    curves = roc_curve(test_scores, LABEL, score_col)
    return {
        "scores": scores,
        "confusion": confusion_matrix(test_scores, LABEL, "predicted"),
        "classes": classification_report(test_scores, LABEL, "predicted"),
        "curves": (
            mark_thresholds(curves, "score") if score_col == "probability" else curves
        ),
    }


def health_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each labelled respondent's assignment in both splits, with class weights for network training rows."""
    respondents = filter_labelled(load_respondents(spark, data_dir))
    classic_split = make_classic_split(respondents, seed)
    net_split = make_net_split(respondents, seed)
    return respondents.select(KEY, LABEL).withColumns(
        {
            "is_test": classic_split.is_test,
            "fold": classic_split.fold,
            "is_net_test": net_split.is_test,
            "class_weight": net_split.class_weight,
        }
    )


def health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardise and dummy-encode all respondents' answers, using an encoder fitted on the labelled rows."""
    respondents = load_respondents(spark, data_dir)
    feature_spec = CLASSIC_FEATURES
    encoder = feature_spec.fit(filter_labelled(respondents))
    return respondents.select(
        KEY,
        *(
            encoder.vector([name])[0].alias(f"{name}_z")
            for name in feature_spec.numeric
        ),
        encoder.vector(feature_spec.categorical).cast("array<int>").alias("dummies"),
        encoder.vector(feature_spec.flags).cast("array<int>").alias("flags"),
    )


def health_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name and source column of each feature in :func:`health_features`."""
    return CLASSIC_FEATURES.fit(
        filter_labelled(load_respondents(spark, data_dir))
    ).describe(spark)
