"""Aggregate expressions. Each uses a fixed-size buffer, so Spark can partially aggregate before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column, nan_to_null


def strict_sum(value: ColumnLike) -> Column:
    """Return the sum, or null if any value is null."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def strict_mean(value: ColumnLike) -> Column:
    """Return the mean, or null if any value is null or NaN."""
    value = nan_to_null(value)
    return F.when(F.count(value) == F.count("*"), F.avg(value))


def sum_or_zero(value: ColumnLike) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def rate(condition: Column) -> Column:
    """Return the fraction of rows that meet a condition. Rows where it is null still count in the denominator."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def count_distinct_with_null(value: ColumnLike) -> Column:
    """The number of different values, null being one of them if it occurs."""
    return F.count_distinct(F.struct(value))


def best(score: ColumnLike, label: ColumnLike) -> Column:
    """Return a struct with the ``label`` and ``score`` of the highest-scoring row, breaking ties by smallest label.

    Rows with a null score are ignored.
    """
    score = as_column(score)
    candidate = F.struct(
        (-score).alias("order"), as_column(label).alias("label"), score.alias("score")
    )
    return F.min(F.when(score.isNotNull(), candidate))


def first_by(value: ColumnLike, *order_by: ColumnLike) -> Column:
    """Return the value of the first row in ascending order, even if it is null."""
    return F.min_by(value, F.struct(*order_by))


def last_by(value: ColumnLike, *order_by: ColumnLike) -> Column:
    """Return the value of the last row in ascending order, even if it is null."""
    return F.max_by(value, F.struct(*order_by))


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation over pairwise-complete rows, or 0 if either column is constant on those rows."""
    x, y = nan_to_null(x), nan_to_null(y)
    r = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    return F.greatest(F.least(F.coalesce(r, F.lit(0.0)), F.lit(1.0)), F.lit(-1.0))
