"""Exact and approximate quantiles, and the box-plot statistics built on them.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. This module computes
value counts first and accumulates them over a distributed sort, so it scales to groups of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, nan_to_null
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def select_non_missing(
    df: DataFrame, value: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Select the group columns and ``value`` as a double, dropping rows where the value is null or NaN."""
    return df.select(*by, nan_to_null(value).alias("value")).filter(
        F.col("value").isNotNull()
    )


def value_counts(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and non-missing ``value``, with its count ``n``."""
    return (
        select_non_missing(df, value, by)
        .groupBy(*by, "value")
        .agg(F.count("*").alias("n"))
    )


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the cumulative count ``n_through`` and the group total ``n_total`` to the output of :func:`value_counts`."""
    return with_running_totals(counts, ["n"], ["value"], by)


def quantile_from_counts(probability: float) -> Column:
    """Build an aggregate expression for a quantile over the output of :func:`with_cumulative_counts`.

    The quantile is linearly interpolated at position p(n - 1).
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}.")
    # Use integer arithmetic: in floating point, a position such as 7/24 * 24 can land just below the exact index.
    numer, denom = Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
    scaled_remainder = f"((n_total - 1) % {denom} * {numer})"
    index = f"((n_total - 1) div {denom} * {numer} + {scaled_remainder} div {denom})"
    low, high = (
        f"min(CASE WHEN n_through > {index} + {offset} THEN value END)"
        for offset in (0, 1)
    )
    weight = f"(max({scaled_remainder} % {denom}) / {denom})"
    return F.expr(
        f"CASE WHEN {weight} = 0 OR {low} = {high} THEN {low} ELSE {low} + ({high} - {low}) * {weight} END"
    )


def _named_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        quantile_from_counts(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def exact_quantiles(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and one exact quantile per entry of ``probabilities`` for each group that has values."""
    cumulative_df = with_cumulative_counts(value_counts(df, value, by), by)
    return cumulative_df.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *_named_quantiles(probabilities)
    )


def collect_quantiles(
    df: DataFrame, value: ColumnLike, probabilities: Sequence[float]
) -> list[float]:
    """Collect exact quantiles of a column to the driver. Return an empty list if the column has no values."""
    n, *values = exact_quantiles(
        df, value, {f"q{i}": p for i, p in enumerate(probabilities)}
    ).first()
    return values if n else []


def quantile_edges(df: DataFrame, value: ColumnLike, bins: int) -> list[float]:
    """Return the edges of equal-frequency bins, for use with ``cut(..., include_lowest=True)``."""
    return collect_quantiles(df, value, [i / bins for i in range(bins + 1)])


def trimmed_range(df: DataFrame, value: ColumnLike, trim: float = 0.01) -> list[float]:
    """Return the bounds that exclude the fraction ``trim`` from each tail, or an empty list if there are no values."""
    return collect_quantiles(df, value, [trim, 1 - trim])


def approximate_quantiles(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in a single pass using mergeable sketches.

    Returns one row per group and ``probability``, with ``n`` and ``value``. The rank of each estimate is off by at
    most ``rank_error`` times the group's row count.
    """
    probs_col = F.lit([float(probability) for probability in probabilities])
    sketch = F.percentile_approx("value", probs_col, round(2 / rank_error))
    summary = (
        select_non_missing(df, value, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n"), sketch.alias("value"))
    )
    return summary.withColumn("probability", probs_col).select(
        *by, "n", F.inline(F.arrays_zip("probability", "value"))
    )


def describe_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary and box-plot statistics for each group in the output of :func:`value_counts`.

    Columns: ``n``, ``n_distinct``, ``mean``, ``sd``, ``min``, ``q1``, ``median``, ``q3``, ``max``, ``whisker_low`` and
    ``whisker_high`` (the most extreme values within 1.5 IQR of the box) and ``n_outliers``.
    """
    cumulative_df = with_cumulative_counts(counts, by)
    quartiles = cumulative_df.groupBy(*by).agg(*_named_quantiles(QUARTILES))
    is_inlier = f"value BETWEEN q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AND q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    # Centre the moments on the median to avoid catastrophic cancellation when values are large and close together.
    sum_dev = "sum(n * (value - median))"
    sum_sq_dev = "sum(n * (value - median) * (value - median))"
    statistics = {
        "n": "coalesce(sum(n), 0)",
        "n_distinct": "count(*)",
        "mean": f"max(median) + {sum_dev} / sum(n)",
        "sd": f"sqrt(try_divide({sum_sq_dev} - {sum_dev} * {sum_dev} / sum(n), sum(n) - 1))",
        "min": "min(value)",
        **{name: f"max({name})" for name in QUARTILES},
        "max": "max(value)",
        "whisker_low": f"min(value) FILTER (WHERE {is_inlier})",
        "whisker_high": f"max(value) FILTER (WHERE {is_inlier})",
        "n_outliers": f"coalesce(sum(n) FILTER (WHERE NOT {is_inlier}), 0)",
    }
    return (
        join_group_summary(cumulative_df.select(*by, "value", "n"), quartiles, by)
        .groupBy(*by)
        .agg(*(F.expr(sql_expr).alias(name) for name, sql_expr in statistics.items()))
    )


def describe(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`describe_counts` statistics for the non-missing values of a column."""
    return describe_counts(value_counts(df, value, by), by)
