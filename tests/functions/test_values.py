"""Tests for type coercion, conditionals, arithmetic, binning, array access and aggregate expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.functions import aggregates, arrays, conditional, numeric, values
from tests.support import evaluate_expression, rows

NAN = float("nan")


def test_numeric_parsing_accepts_only_decimal_literals(spark):
    valid = {"12": 12.0, " 3.0 ": 3.0, "1e+05": 1e5, "-.5": -0.5, "+7.": 7.0}
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "1,204",
        "8d",
        "1f",
        "0x1A",
        "5'9\"",
        "1\n",
        "\t1",
        "1e",
        "\u0661",
    ]
    assert evaluate_expression(
        spark, values.to_number("x"), [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]
    assert evaluate_expression(
        spark, values.to_integer("x"), ["3.9", "-3.9", "1e3", "1e30", "x"], "string"
    ) == [3, -3, 1000, None, None]


def test_null_handling_in_conditionals(spark):
    x = F.col("x")
    assert evaluate_expression(
        spark, values.nan_to_null("x"), [1.0, NAN, None], "double"
    ) == [1.0, None, None]
    assert evaluate_expression(
        spark, conditional.if_else(x > 0, "up", "down"), [1, 0, None], "int"
    ) == ["up", "down", None]
    first_match = conditional.case_when((x < 5, "a"), (x < 9, "b"), default="c")
    assert evaluate_expression(spark, first_match, [1, 6, 9, None], "int") == [
        "a",
        "b",
        "c",
        "c",
    ]
    assert evaluate_expression(
        spark, conditional.recode("x", {1: "one"}), [1, 2, None], "int"
    ) == ["one", None, None]
    assert evaluate_expression(
        spark, conditional.level_code("x", ["lo", "hi"]), ["hi", "lo", "?"], "string"
    ) == [2, 1, None]


def test_is_in_never_returns_null(spark):
    assert evaluate_expression(
        spark, conditional.is_in("x", [1]), [1, 2, None], "int"
    ) == [True, False, False]
    assert evaluate_expression(
        spark, conditional.is_in("x", [1, None]), [1, 2, None], "int"
    ) == [True, False, True]


def test_arithmetic_returns_null_for_out_of_domain_inputs(spark):
    assert evaluate_expression(
        spark, numeric.safe_ratio(F.lit(6), "x"), [3, 0, None], "int"
    ) == [2.0, None, None]
    assert evaluate_expression(
        spark, numeric.safe_ratio(F.lit(6), "x", on_zero=0.0), [0, None], "int"
    ) == [0.0, None]
    assert evaluate_expression(
        spark, numeric.per_unit(F.lit(6), "x"), [3, 0, -1], "int"
    ) == [2.0, None, None]
    assert evaluate_expression(
        spark, numeric.real_sqrt("x"), [4.0, -1.0], "double"
    ) == [2.0, None]
    assert evaluate_expression(
        spark, numeric.floored_mod("x", 60), [-7, 67], "int"
    ) == [53, 7]
    assert evaluate_expression(
        spark, numeric.floored_mod(F.lit(7), F.col("x")), [-2, 0], "int"
    ) == [-1, None]
    assert evaluate_expression(
        spark, numeric.round_half_even("x"), [0.5, 1.5, 2.5, -2.5], "double"
    ) == [0, 2, 2, -2]
    assert evaluate_expression(
        spark, numeric.round_half_even("x", 1), [0.25, 0.75], "double"
    ) == [0.2, 0.8]
    probabilities = evaluate_expression(
        spark, numeric.inverse_logit("x"), [-1e6, -1.154, 1e6], "double"
    )
    assert probabilities == pytest.approx([0, 0.2398, 1], abs=1e-4)


def test_linear_combination_supports_dotted_column_names(spark):
    df = spark.createDataFrame([(1.0, 2), (NAN, 2), (1.0, None)], "`a.b` double, c int")
    result_df = df.select(
        numeric.linear_combination({"a.b": 2, "c": np.float64(-1e-3)}, 5)
    )
    assert [row[0] for row in result_df.collect()] == [pytest.approx(6.998), None, None]


def test_out_of_bounds_array_access(spark):
    int_arrays = [[1, 2, 3], [1], [], None]
    assert evaluate_expression(
        spark, arrays.element("x", 2), int_arrays, "array<int>"
    ) == [2, None, None, None]
    assert evaluate_expression(
        spark, arrays.slice_inclusive("x", 2, 5), int_arrays, "array<int>"
    ) == [[2, 3], [], [], None]
    vectors = [[1.0, 2.0], [1.0], [1.0, None], [1.0, NAN], [1.0, -math.inf], None]
    assert (
        evaluate_expression(
            spark, arrays.is_finite_vector("x", 2), vectors, "array<double>"
        )
        == [True] + [False] * 5
    )


def test_null_handling_in_aggregates(spark):
    data = [
        ("a", 1, 10.0),
        ("a", 2, 15.0),
        ("a", 3, 15.0),
        ("b", 1, None),
        ("b", 2, 20.0),
        ("c", 1, None),
    ]
    result_df = (
        spark.createDataFrame(data, "g string, t int, v double")
        .groupBy("g")
        .agg(
            aggregates.strict_sum("v"),
            aggregates.strict_mean("v"),
            aggregates.sum_or_zero("v"),
            aggregates.rate(F.col("v") > 12),
            aggregates.count_distinct_with_null("v"),
            aggregates.best("v", "t").label,
            aggregates.first_by("v", "t"),
            aggregates.last_by("v", "t"),
            F.round(aggregates.correlation("t", "v"), 3),
        )
    )
    assert rows(result_df) == [
        ("a", 40.0, 40 / 3, 40.0, 2 / 3, 2, 2, 10.0, 15.0, 0.866),
        ("b", None, None, 20.0, 0.5, 2, 2, None, 20.0, 0.0),
        ("c", None, None, 0.0, 0.0, 1, None, None, None, 0.0),
    ]
