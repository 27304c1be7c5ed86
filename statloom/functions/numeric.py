"""Numeric expressions that return null for inputs outside their domain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column, nan_to_null, quoted


def safe_ratio(
    numerator: ColumnLike, denominator: ColumnLike, on_zero: float | None = None
) -> Column:
    """Divide two columns, returning ``on_zero`` where the denominator is 0."""
    ratio = F.try_divide(numerator, denominator)
    return (
        ratio
        if on_zero is None
        else F.when(as_column(denominator) == 0, on_zero).otherwise(ratio)
    )


def per_unit(amount: ColumnLike, units: ColumnLike) -> Column:
    """Return the amount per unit, or null unless ``units`` is positive."""
    return F.when(as_column(units) > 0, F.try_divide(amount, units))


def floored_mod(value: ColumnLike, divisor: Column | float) -> Column:
    """Return the remainder with the sign of the divisor, so -7 modulo 60 is 53."""
    return as_column(value) - F.lit(divisor) * F.floor(
        F.try_divide(value, F.lit(divisor))
    )


def round_half_even(value: ColumnLike, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places, with ties to even (banker's rounding)."""
    return F.bround(value, digits) if digits else F.rint(value)


def real_sqrt(value: ColumnLike) -> Column:
    """Return the square root, or null for a negative number."""
    return nan_to_null(F.sqrt(value))


def inverse_logit(log_odds: ColumnLike) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def linear_combination(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus the intercept, or null if any column is null or NaN."""
    terms = [
        f"{quoted(name)} * double('{float(weight)!r}')"
        for name, weight in weights.items()
    ]
    terms.append(f"double('{float(intercept)!r}')")
    while (
        len(terms) > 1
    ):  # Sum pairwise to keep the expression tree shallow for models with many features.
        terms = [
            "(" + " + ".join(terms[i : i + 2]) + ")" for i in range(0, len(terms), 2)
        ]
    return nan_to_null(F.expr(terms[0]))


def grid_point(
    low: ColumnLike, high: ColumnLike, index: ColumnLike, points: int
) -> Column:
    """Return the value at a 0-based index among ``points`` evenly spaced values from ``low`` to ``high`` inclusive."""
    return as_column(low) + as_column(index) * (as_column(high) - as_column(low)) / (
        points - 1
    )


def steps(count: int, start: int = 0) -> Column:
    """Return an array of ``count`` consecutive integers, to be exploded into grid rows."""
    return F.sequence(F.lit(start), F.lit(start + count - 1))


def seeded_hash(seed: int, *keys: ColumnLike) -> Column:
    """Return a uniform 64-bit hash of the seed and keys, deterministic across task retries and repartitioning."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def seeded_uniform(seed: int, *keys: ColumnLike) -> Column:
    """Map :func:`seeded_hash` to a uniform value in (0, 1]."""
    return (F.shiftrightunsigned(seeded_hash(seed, *keys), 11) + 1) / float(2**53)
