"""Normality diagnostics: Q-Q plot points and the Shapiro-Wilk test, computed without sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.probability import reported_p_value, with_normal_quantile
from statloom.functions.values import ColumnLike
from statloom.operators.apply import vectorize
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import with_row_number
from statloom.operators.quantiles import select_non_missing

MAX_RELIABLE_SAMPLE_SIZE = 5_000

# Polynomial coefficients from Royston (1992, algorithm AS R94), lowest power first: corrections to the two outermost
# weights in 1 / sqrt(n), then the normalising transform of W in n (for n <= 11) and in ln n (for n >= 12).
_OUTER_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _with_normal_scores(
    df: DataFrame, value: ColumnLike, by: Sequence[str], lower_tail_expr: str
) -> DataFrame:
    """Rank values and add each rank's normal ``score``. ``lower_tail_expr`` is SQL in terms of ``depth`` and ``n``.

    ``depth`` is the rank from the nearer end, which makes the scores exactly symmetric and the middle score 0.
    """
    ranked = with_row_number(select_non_missing(df, value, by), ["value"], by, size="n")
    return (
        ranked.withColumn("depth", F.expr("least(position, n + 1 - position)"))
        .withColumn("tail", F.expr(lower_tail_expr))
        .transform(with_normal_quantile, "tail", "score")
        .withColumn("score", F.expr("sign(2 * position - n - 1) * abs(score)"))
    )


def qq_points(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Return each value with its ``position``, its ``theoretical`` normal quantile and the least-squares fit.

    Plotting positions are Filliben's (1975) estimates of the order statistic medians.
    """
    filliben_expr = "CASE WHEN depth = 1 THEN -expm1(ln(0.5D) / n) ELSE (depth - 0.3175D) / (n + 0.365D) END"
    points = _with_normal_scores(df, value, by, filliben_expr).select(
        *by, "position", "value", F.col("score").alias("theoretical")
    )
    fit_lines = points.groupBy(*by).agg(
        F.regr_slope("value", "theoretical").alias("slope"),
        F.regr_intercept("value", "theoretical").alias("intercept"),
    )
    return join_group_summary(points, fit_lines, by)


def shapiro_wilk(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Run the Shapiro-Wilk test on each group with values, returning ``n``, ``w``, ``p_value`` and ``p_reliable``.

    The test requires at least three values that are not all equal. Its p-value is calibrated for up to 5,000 values.
    """
    scored = _with_normal_scores(df, value, by, "(depth - 0.375D) / (n + 0.25D)")
    sums = F.expr("""named_struct(
            'n', count(*),
            'score_squares', regr_sxx(value, score),
            'products', regr_sxy(value, score),
            'value_squares', regr_syy(value, score),
            'outer_ranges', array(
                sum(sign(score) * value) FILTER (WHERE depth = 1),
                sum(sign(score) * value) FILTER (WHERE depth = 2)))""")
    shapiro_udf = vectorize(
        lambda group_sums: _shapiro_wilk_from_sums(**group_sums),
        "w double, p_value double",
    )
    results = (
        scored.groupBy(*by)
        .agg(sums.alias("sums"))
        .select(*by, "sums.n", shapiro_udf("sums").alias("test"))
    )
    is_reliable = F.col("test.w").isNotNull() & (F.col("n") <= MAX_RELIABLE_SAMPLE_SIZE)
    return results.select(*by, "n", "test.*", is_reliable.alias("p_reliable"))


def _shapiro_wilk_from_sums(
    n: int,
    score_squares: float,
    products: float,
    value_squares: float,
    outer_ranges: list[float],
) -> tuple[float, float] | None:
    """Compute W and its p-value. A few sums suffice because all but the outermost weights are scaled normal scores."""
    if n < 3 or not value_squares > 0:
        return None
    if n == 3:
        w = min(outer_ranges[0] ** 2 / 2 / value_squares, 1.0)
        return w, reported_p_value(
            6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3)
        )
    weighted_sum = 0.0
    inner_score_squares = score_squares
    inner_weight_squares = 1.0
    for depth in (1, 2) if n > 5 else (1,):
        score = -NormalDist().inv_cdf((depth - 0.375) / (n + 0.25))
        outer_range = outer_ranges[depth - 1]
        weight = score / math.sqrt(score_squares) + polyval(
            n**-0.5, _OUTER_CORRECTIONS[depth - 1]
        )
        weighted_sum += weight * outer_range
        products -= score * outer_range
        inner_score_squares -= 2 * score**2
        inner_weight_squares -= 2 * weight**2
    weighted_sum += products * math.sqrt(inner_weight_squares / inner_score_squares)
    w = min(float(weighted_sum) ** 2 / value_squares, 1.0)
    return w, reported_p_value(_p_value(w, n))


def _p_value(w: float, n: int) -> float:
    if w >= 1:
        return 1.0
    y = math.log1p(-w)
    if n > 11:
        mean = polyval(math.log(n), _LARGE_N_MEAN_COEFFS)
        log_sd = polyval(math.log(n), _LARGE_N_LOG_SD_COEFFS)
    elif y < polyval(n, _SMALL_N_GAMMA_COEFFS):
        y = -math.log(polyval(n, _SMALL_N_GAMMA_COEFFS) - y)
        mean = polyval(n, _SMALL_N_MEAN_COEFFS)
        log_sd = polyval(n, _SMALL_N_LOG_SD_COEFFS)
    else:
        return 0.0
    return math.erfc((y - mean) / math.exp(log_sd) / math.sqrt(2)) / 2
