"""Exact evaluation metrics for scored rows. Rows with a missing label or prediction are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.aggregates import correlation
from statloom.functions.values import ColumnLike, as_column, nan_to_null
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import with_running_totals

BINARY_CLASSES = (0, 1)
# Commonly used probability thresholds for classification.
CANDIDATE_THRESHOLDS = (0.1, 0.25, 0.5, 0.75, 0.9)


def accuracy(label: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((as_column(label) == as_column(predicted)).cast("int"))


def confusion_matrix(
    df: DataFrame,
    label: str,
    predicted: str,
    by: Sequence[str] = (),
    classes: Sequence = BINARY_CLASSES,
) -> DataFrame:
    """Return the row count ``n`` for each pair of ``actual`` and ``predicted`` classes, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual_class).alias("actual"),
            F.lit(predicted_class).alias("predicted"),
            F.count_if(
                (F.col(label) == actual_class) & (F.col(predicted) == predicted_class)
            ).alias("n"),
        )
        for actual_class in classes
        for predicted_class in classes
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*cells).alias("cells"))
        .select(*by, F.inline("cells"))
    )


def classification_report(
    df: DataFrame,
    label: str,
    predicted: str,
    by: Sequence[str] = (),
    classes: Sequence = BINARY_CLASSES,
) -> DataFrame:
    """Return per-class counts, ``precision``, ``recall`` and ``f1``, along with overall ``accuracy``.

    The ``macro`` and ``weighted`` averages are included as extra rows. A ratio of 0/0 is treated as 0.
    """
    label_col = F.col(label)
    predicted_col = F.col(predicted)
    class_counts = [
        F.struct(
            F.lit(str(name)).alias("name"),
            F.count_if(label_col == name).alias("support"),
            F.count_if(predicted_col == name).alias("n_predicted"),
            F.count_if((label_col == name) & (predicted_col == name)).alias(
                "n_correct"
            ),
        )
        for name in classes
    ]
    metric_operands = {
        "precision": "n_correct, n_predicted",
        "recall": "n_correct, support",
        "f1": "2 * n_correct, support + n_predicted",
    }
    window = Window.partitionBy(*by)
    return (
        df.dropna(subset=[label, predicted])
        .groupBy(*by)
        .agg(F.array(*class_counts).alias("tallies"))
        .select(*by, F.inline("tallies"))
        .withColumn(
            "accuracy",
            F.try_divide(
                F.sum("n_correct").over(window), F.sum("support").over(window)
            ),
        )
        # Each class contributes to its own row and to the macro and weighted averages.
        .selectExpr(
            "*",
            "stack(3, name, 1L, 'macro', 1L, 'weighted', support) AS (label, weight)",
        )
        .groupBy(*by, "label")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("support", "n_predicted", "n_correct")
            ),
            *(
                F.expr(
                    f"coalesce(try_divide(sum(weight * try_divide({operands})), sum(weight)), 0)"
                ).alias(name)
                for name, operands in metric_operands.items()
            ),
            F.max("accuracy").alias("accuracy"),
        )
    )


def _cumulative_counts_by_score(
    df: DataFrame, label: str, score: ColumnLike, by: Sequence[str]
) -> DataFrame:
    """Return running totals of ``point``, ``positive`` and ``negative`` per distinct score, in descending order."""
    counts_df = (
        df.select(*by, F.col(label).alias("_label"), nan_to_null(score).alias("score"))
        .dropna(subset=["_label", "score"])
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("_label") == 1).alias("positive"),
            F.count_if(F.col("_label") != 1).alias("negative"),
        )
        .withColumn("point", F.lit(1))
    )
    return with_running_totals(
        counts_df, ["point", "positive", "negative"], [F.desc("score")], by
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: ColumnLike,
    by: Sequence[str] = (),
    cutoff: float | None = None,
) -> DataFrame:
    """Compute ``auc``, the probability that a positive row scores higher than a negative one.

    Ties count as half, and the result is null unless both classes are present. If ``cutoff`` is given, the same pass
    also computes the ``accuracy`` of classifying rows with ``score >= cutoff`` as positive.
    """
    concordant_pairs = "sum(negative * (positive_through - positive / 2))"
    agg_exprs = [
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(positive)) * sum(negative))"
        ).alias("auc")
    ]
    if cutoff is not None:
        n_correct = F.sum(
            F.when(F.col("score") >= cutoff, F.col("positive")).otherwise(
                F.col("negative")
            )
        )
        agg_exprs.append(
            (n_correct / F.expr("sum(positive + negative)")).alias("accuracy")
        )
    return (
        _cumulative_counts_by_score(df, label, score, by).groupBy(*by).agg(*agg_exprs)
    )


def auc_value(df: DataFrame, label: str, score: ColumnLike) -> float | None:
    """Return the :func:`roc_auc` of the whole DataFrame as a scalar."""
    return roc_auc(df, label, score).first().auc


def roc_curve(
    df: DataFrame, label: str, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one ``point`` per distinct ``score`` in descending order.

    ``tp`` and ``fp`` count the rows at or above that score; ``tpr`` is also the recall.
    """
    return _cumulative_counts_by_score(df, label, score, by).selectExpr(
        *by,
        "point_through AS point",
        "score",
        "positive_through AS tp",
        "negative_through AS fp",
        "try_divide(positive_through, positive_total) AS tpr",
        "try_divide(negative_through, negative_total) AS fpr",
        "positive_through / (positive_through + negative_through) AS precision",
    )


def mark_thresholds(
    curve_df: DataFrame,
    threshold: str,
    targets: Sequence[float] = CANDIDATE_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_marked`` to a :func:`roc_curve`, flagging the point nearest each target. Ties go to the higher score."""
    nearest_points = [
        F.min(F.struct(F.abs(F.col(threshold) - target), "point")).point
        for target in targets
    ]
    marks_df = curve_df.groupBy(*by).agg(F.array(*nearest_points).alias("_marks"))
    return join_group_summary(curve_df, marks_df, by).selectExpr(
        *curve_df.columns, "array_contains(_marks, point) AS is_marked"
    )


def regression_metrics(
    df: DataFrame,
    target: ColumnLike,
    predicted: ColumnLike,
    n_predictors: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``r``, ``r2``, ``adj_r2``, ``mse`` and ``rmse``, along with residual diagnostics.

    The diagnostics are skewness, excess kurtosis and the Jarque-Bera normality test.
    """
    pairs_df = df.select(
        *by, nan_to_null(target).alias("y"), nan_to_null(predicted).alias("fit")
    )
    pairs_df = pairs_df.dropna(subset=["y", "fit"])
    residual = F.col("y") - F.col("fit")
    stats_df = pairs_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        correlation("y", "fit").alias("r"),
        F.avg(residual * residual).alias("mse"),
        F.var_pop("y").alias("variance"),
        F.skewness(residual).alias("skewness"),
        F.kurtosis(residual).alias("excess_kurtosis"),
    )
    unexplained = "try_divide(mse, variance)"
    jarque_bera = "n / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4)"
    return stats_df.selectExpr(
        *by,
        "n",
        "r",
        f"1 - {unexplained} AS r2",
        f"if(n > {n_predictors + 1}, 1 - {unexplained} * (n - 1) / (n - {n_predictors + 1}), NULL) AS adj_r2",
        "mse",
        "sqrt(mse) AS rmse",
        "skewness",
        "excess_kurtosis",
        f"{jarque_bera} AS jarque_bera",
        f"exp(-({jarque_bera}) / 2) AS jarque_bera_p",
    )
