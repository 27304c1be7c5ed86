"""Test applying user-defined functions to column values and groups."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.jobs.flights.delays import delay_moments
from statloom.operators import apply
from tests.support import evaluate_expression, to_sorted_pandas, rows, settings


def test_vectorize_skips_null_and_nan_values(spark):
    repeat_udf = apply.vectorize(lambda x: "#" * int(x), "string")
    assert evaluate_expression(
        spark, repeat_udf("x"), [2.0, None, math.nan, 2.0, 0.0], "double"
    ) == ["##", None, None, "##", ""]
    assert evaluate_expression(
        spark, apply.vectorize(sum, "long")("x"), [[1, 2], None, []], "array<int>"
    ) == [3, None, 0]


def test_flat_map_column_explodes_values_into_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id int, text string")
    words_df = apply.flat_map_column(
        df, "text", lambda text: enumerate(text.split()), "place int, word string"
    )
    assert rows(words_df) == [(1, 0, "a"), (1, 1, "b")]


def pool_moments(pieces: pd.DataFrame) -> pd.DataFrame:
    pooled = []
    for measure, partials in pieces.groupby("measure"):
        n = partials.n.sum()
        mean = (partials.n * partials.mean_value).sum() / n if n else math.nan
        sum_of_squares = ((partials.n - 1) * partials.sd_value**2).sum() + (
            partials.n * (partials.mean_value - mean) ** 2
        ).sum()
        pooled.append(
            (
                measure,
                n,
                mean,
                math.sqrt(sum_of_squares / (n - 1)) if n > 1 else math.nan,
            )
        )
    return pd.DataFrame(pooled, columns=pieces.columns)


@pytest.fixture(scope="module")
def routes(spark):
    return spark.range(3_000, numPartitions=6).select(
        F.expr(
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 11) END"
        ).alias("route"),
        F.sin("id").alias("dep_delay"),
        F.when(F.col("id") == 3, 1.0).alias("arr_delay"),
    )


@pytest.mark.parametrize("batch_rows", [30, 10_000])
def test_map_reduce_groups_matches_apply_to_groups(spark, routes, batch_rows):
    schema = "measure string, n long, mean_value double, sd_value double"
    expected = to_sorted_pandas(
        apply.apply_to_groups(routes, ["route"], delay_moments, schema),
        "route",
        "measure",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = to_sorted_pandas(
            apply.map_reduce_groups(
                routes, ["route"], delay_moments, pool_moments, schema
            ),
            "route",
            "measure",
        )
    assert len(expected) == 24
    pd.testing.assert_frame_equal(expected, actual)


def test_map_reduce_groups_never_materialises_entire_skewed_group(routes):
    max_batch_sizes_df = apply.map_reduce_groups(
        routes,
        ["route"],
        apply.as_table_function(len, "n"),
        lambda counts: counts.nlargest(1, "n"),
        "n long",
    )
    assert to_sorted_pandas(max_batch_sizes_df).n.max() < 200


def test_reduce_groups_receives_entire_group_regardless_of_size(spark):
    df = spark.range(80_010).select((F.col("id") < 10).alias("is_small"), "id")
    assert rows(apply.reduce_groups(df, ["is_small"], len, "long")) == [
        (False, 80_000),
        (True, 10),
    ]
