"""Test row numbers, running totals and quantiles on data skewed towards one group and one value."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from statloom.operators import ordering, quantiles
from tests.support import to_sorted_pandas, get_executed_plan, rows, settings


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    x = np.where(rng.random(3_000) < 0.35, 1.0, rng.standard_cauchy(3_000).round(1))
    x[::50] = np.nan
    groups = rng.choice(
        np.array(["hot", "a", "b", None]), 3_000, p=[0.7, 0.1, 0.1, 0.1]
    )
    return pd.DataFrame(
        {
            "id": np.arange(3_000),
            "g": np.append(groups[:-1], "lone"),
            "x": x,
            "w": rng.integers(9, size=3_000),
        }
    )


@pytest.fixture(scope="module")
def df(spark, table):
    return spark.createDataFrame(table).repartition(5)


def test_row_numbers_and_running_totals(df, table, any_slicing):
    order_by = [F.desc_nulls_last("x"), "id"]
    groups = table.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "g", dropna=False
    )
    numbered = to_sorted_pandas(
        ordering.with_row_number(df, order_by, ["g"], size="n"), "id"
    )
    assert numbered.position.tolist() == (groups.cumcount() + 1).sort_index().tolist()
    assert numbered.n.tolist() == groups.w.transform("size").sort_index().tolist()
    running_totals = to_sorted_pandas(
        ordering.with_running_totals(df, ["w"], order_by, ["g"]), "id"
    )
    assert running_totals.w_through.tolist() == groups.w.cumsum().sort_index().tolist()
    assert (
        running_totals.w_total.tolist()
        == groups.w.transform("sum").sort_index().tolist()
    )


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        (F.col("id") * 0).alias("x")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = to_sorted_pandas(
            ordering.with_row_number(duplicates_df, ["x"]).withColumn(
                "task", F.spark_partition_id()
            ),
            "position",
        )
    assert numbered.position.tolist() == list(range(1, 8_001))
    assert numbered.task.value_counts().max() <= 3_000


def test_row_ranges_from_both_ends(spark, any_slicing):
    ids = spark.range(20).repartition(3)
    assert (
        rows(ordering.first_rows(ids, [F.desc("id")], 2))
        == rows(ordering.last_rows(ids, ["id"], 2))
        == [(18,), (19,)]
    )
    assert (
        rows(ordering.select_row_range(ids, ["id"], 3, 4))
        == rows(ordering.select_row_range(ids, ["id"], 3, -17))
        == [(2,), (3,)]
    )
    assert (
        rows(ordering.first_rows(ids, ["id"], 0))
        == rows(ordering.last_rows(ids, ["id"], 0))
        == []
    )


def test_top_k_applies_limit_before_shuffle(df, table):
    top_df = ordering.top_k_per_group(df, 3, ["x", "id"], ["g"])
    assert get_executed_plan(top_df).count("WindowGroupLimit") == 2
    for k, result in (
        (3, top_df),
        (1_500, ordering.top_k_per_group(df, 1_500, ["x", "id"], ["g"])),
    ):
        assert set(to_sorted_pandas(result).id) == set(
            table.sort_values(["x", "id"]).groupby("g", dropna=False).head(k).id
        )


def test_group_extremes_keep_ties(df, table):
    expected = table[table.w == table.groupby("g", dropna=False).w.transform("max")]
    assert set(
        to_sorted_pandas(ordering.filter_group_extremes(df, "w", ["g"])).id
    ) == set(expected.id)
    assert set(
        to_sorted_pandas(ordering.filter_group_extremes(df, "w", largest=False)).id
    ) == set(table.id[table.w == 0])


def test_lag_and_bind_columns(spark, df, table, any_slicing):
    lagged = to_sorted_pandas(ordering.with_lag(df, ["w"], ["id"], ["g"]), "id")
    np.testing.assert_array_equal(
        lagged.previous_w, table.groupby("g", dropna=False).w.shift()
    )
    assert rows(
        ordering.bind_columns(spark.range(3), spark.range(3), ["id"], [F.desc("id")])
    ) == [(1, 0, 2), (2, 1, 1), (3, 2, 0)]
    with pytest.raises(ValueError, match="3 rows beside 4"):
        ordering.bind_columns(spark.range(3), spark.range(4), ["id"], ["id"])


def test_quantiles_and_boxplot_statistics_are_exact(df, table, any_slicing):
    probabilities = [0, 0.01, 1 / 3, 0.5, 0.99, 1]
    assert quantiles.collect_quantiles(df, "x", probabilities) == pytest.approx(
        np.nanquantile(table.x, probabilities)
    )
    result = quantiles.describe(df, "x", ["g"]).collect()
    assert len(result) == 5
    for group, *statistics in result:
        x = table.x[table.g.isna() if group is None else table.g == group].dropna()
        q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
        inliers = x[x.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        summary_stats = [len(x), x.nunique(), x.mean(), x.std() if len(x) > 1 else None]
        boxplot_stats = [
            x.min(),
            q1,
            median,
            q3,
            x.max(),
            inliers.min(),
            inliers.max(),
            len(x) - len(inliers),
        ]
        assert statistics == pytest.approx(summary_stats + boxplot_stats)
