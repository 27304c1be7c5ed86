"""Normal, Student t and F distributions: column expressions for DataFrames, scalar functions for model summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column, quoted

MIN_P_VALUE = 1e-9
_SERIES_DF_THRESHOLD = 200

# Coefficients of the normal quantile function, lowest power first (Wichura 1988, algorithm AS 241):
# one (numerator, denominator) pair each for the central region, the near tail and the far tail.
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _horner(coeffs: Sequence[float]) -> str:
    return f"{coeffs[0]!r}D" + (
        f" + _x * ({_horner(coeffs[1:])})" if coeffs[1:] else ""
    )


def with_normal_quantile(df: DataFrame, probability: str, name: str) -> DataFrame:
    """Add the standard normal quantile of a column of probabilities strictly between 0 and 1.

    Uses intermediate columns because a single expression would repeat its argument until the generated code is too
    large for the JVM to compile.
    """
    p = quoted(probability)
    central, near_tail, far_tail = (
        f"({_horner(num)}) / ({_horner(denom)})"
        for num, denom in (_CENTRAL_COEFFS, _NEAR_TAIL_COEFFS, _FAR_TAIL_COEFFS)
    )

    def piecewise(*formulas: str) -> Column:
        return F.expr(
            "CASE WHEN abs(_offset) <= 0.425D THEN {} WHEN _depth <= 5 THEN {} ELSE {} END".format(
                *formulas
            )
        )

    return (
        df.selectExpr(
            "*", f"{p} - 0.5D AS _offset", f"sqrt(-ln(least({p}, 1 - {p}))) AS _depth"
        )
        .withColumn(
            "_x",
            F.coalesce(
                piecewise("0.180625D - pow(_offset, 2)", "_depth - 1.6D", "_depth - 5"),
                F.lit(0),
            ),
        )
        .withColumn(
            name,
            piecewise(
                f"_offset * {central}",
                f"sign(_offset) * {near_tail}",
                f"sign(_offset) * {far_tail}",
            ),
        )
        .drop("_offset", "_depth", "_x")
    )


def t_critical_column(dof: ColumnLike, level: float = 0.95) -> Column:
    """Compute :func:`t_critical` for a column of positive integer degrees of freedom."""
    dof = as_column(dof)
    lookup_table = F.expr(
        "array("
        + ", ".join(
            f"{t_critical(d, level)!r}D" for d in range(1, _SERIES_DF_THRESHOLD)
        )
        + ")"
    )
    return F.when(
        dof < _SERIES_DF_THRESHOLD, F.get(lookup_table, (dof - 1).cast("int"))
    ).otherwise(_t_series(dof, level))


def _t_series(dof, level: float):
    """Approximate the t quantile by a series expansion in powers of 1 / dof (Abramowitz and Stegun 26.7.5)."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return z + (g1 + (g2 + (g3 + g4 / dof) / dof) / dof) / dof


def t_critical(dof: float, level: float = 0.95) -> float:
    """Return the two-sided Student t critical value for the given degrees of freedom and confidence level."""
    t = _t_series(dof, level)
    if dof >= _SERIES_DF_THRESHOLD:
        return t
    log_norm_const = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    for _ in range(100):
        density = math.exp(log_norm_const - (dof + 1) / 2 * math.log1p(t * t / dof))
        step = (t_two_sided(t, dof) - (1 - level)) / (2 * density)
        t += step
        if abs(step) < 1e-12 * t:
            break
    return t


def normal_two_sided(z: float) -> float:
    """Return the two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2))


def t_two_sided(t: float, dof: float) -> float:
    """Return the two-sided p-value of a Student t statistic."""
    return f_upper_tail(t * t, 1, dof)


def f_upper_tail(f: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper-tail probability (survival function) of the F distribution at ``f``."""
    if math.isnan(f) or min(numerator_dof, denominator_dof) <= 0:
        return math.nan
    # Beyond this cap, the distribution changes by less than the numerical error of the log-gamma terms.
    denominator_dof = min(denominator_dof, 1e8)
    x = denominator_dof / (denominator_dof + numerator_dof * f)
    return _incomplete_beta(x, denominator_dof / 2, numerator_dof / 2)


def reported_p_value(p: float) -> float:
    """Return the p-value for reporting. Values below ``MIN_P_VALUE`` are too small to be meaningful and become 0."""
    return 0.0 if p < MIN_P_VALUE else p


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by continued fraction (Abramowitz and Stegun 26.5.8)."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)
    tail = 0.0
    for m in range(200, 0, -1):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = (
            -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        tail = odd_term / (1 + even_term / (1 + tail))
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    return math.exp(log_prefactor) / (a * (1 + tail))
