"""Test splits, sampling and the bootstrap for exact sizes, reproducibility and correct variance."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.operators import bootstrap, sampling, splits
from tests.support import to_sorted_pandas, get_executed_plan, rows


def collect_split_assignments(df, split) -> pd.DataFrame:
    return to_sorted_pandas(
        df.withColumns(
            {"is_test": split.is_test, "fold": split.fold, "weight": split.class_weight}
        ),
        "id",
    )


@pytest.mark.parametrize("n", [0, 1, 7, 1_003])
def test_split_sizes_are_exact(spark, n):
    result = collect_split_assignments(
        spark.range(n), splits.plan_split(spark.range(n), "id", 0.2, seed=1, folds=5)
    )
    fold_sizes = [(result.fold == fold).sum() for fold in range(1, 6)]
    assert result.is_test.sum() == math.ceil(n / 5) == n - sum(fold_sizes)
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_large_multi_pass_split_is_exact_without_shuffle(spark):
    ids = spark.range(3_000_001)
    split = splits.plan_split(ids, "id", 0.25, seed=2, folds=2)
    assert rows(ids.groupBy(split.fold).count()) == [
        (1, 1_125_000),
        (2, 1_125_000),
        (None, 750_001),
    ]
    assert "Exchange" not in get_executed_plan(ids.select(split.is_test, split.fold))


def test_stratified_split_preserves_proportions_for_any_partitioning(spark):
    df = spark.range(2_003).withColumn(
        "c",
        F.expr(
            "CASE WHEN id < 3 THEN 'rare' WHEN id % 9 = 0 THEN 'b' WHEN id % 50 > 0 THEN 'a' END"
        ),
    )
    result, repartitioned, other_purpose = (
        collect_split_assignments(
            df,
            splits.plan_split(
                input_df, "id", 0.2, 3, stratify="c", folds=5, purpose=purpose
            ),
        )
        for input_df, purpose in ((df, "one"), (df.repartition(7), "one"), (df, "two"))
    )
    pd.testing.assert_frame_equal(result, repartitioned)
    assert result.is_test.isna().equals(result.c.isna())
    result, other_purpose = (
        pdf.dropna(subset="c").astype({"is_test": float})
        for pdf in (result, other_purpose)
    )
    assert result.is_test.sum() == math.ceil(len(result) / 5)
    assert (
        abs(result.is_test.corr(other_purpose.is_test)) < 0.1
        and abs(result.is_test.corr(result.id)) < 0.1
    )
    for _, stratum in result.groupby("c"):
        assert abs(stratum.is_test.sum() - len(stratum) / 5) < 1
        assert np.ptp([(stratum.fold == fold).sum() for fold in range(1, 6)]) <= 1
        assert stratum.weight.sum() == pytest.approx((1 - result.is_test).sum() / 3)
    with pytest.raises(ValueError, match="stratify"):
        splits.plan_split(df, "id", 0.2, 3, stratify="id")


@pytest.mark.parametrize("merge_limit", [10, 100_000])
def test_samples_have_exact_size_and_expected_duplicate_rate(
    spark, monkeypatch, merge_limit
):
    monkeypatch.setattr(sampling, "MAX_MERGED_ROWS", merge_limit)
    ids = spark.range(1_000)
    without_replacement = to_sorted_pandas(
        sampling.sample_rows(ids, "id", 300, seed=1), "draw"
    )
    assert (without_replacement.draw.tolist(), without_replacement.id.nunique()) == (
        list(range(1, 301)),
        300,
    )
    assert without_replacement.equals(
        to_sorted_pandas(
            sampling.sample_rows(ids.repartition(3), "id", 300, seed=1), "draw"
        )
    )
    assert sampling.sample_rows(ids, "id", 2_000, seed=1).count() == 1_000
    with_replacement = to_sorted_pandas(
        sampling.sample_rows(ids, "id", 1_000, seed=1, replace=True), "draw"
    )
    assert with_replacement.draw.tolist() == list(range(1, 1_001))
    assert with_replacement.id.nunique() == pytest.approx(
        1_000 * (1 - 1 / math.e), abs=40
    )
    assert (
        sampling.sample_rows(spark.range(0), "id", 50, seed=1, replace=True).count()
        == 0
    )


def test_repeated_samples_draw_uniformly_without_replacement(spark):
    samples = to_sorted_pandas(
        sampling.repeated_samples(spark.range(30), "id", 20, 500, seed=1)
    )
    assert samples.groupby("replicate").id.nunique().to_dict() == dict.fromkeys(
        range(1, 501), 20
    )
    np.testing.assert_allclose(samples.id.value_counts(), 500 * 20 / 30, rtol=0.15)
    sparse_samples = to_sorted_pandas(
        sampling.repeated_samples(spark.range(20_000), "id", 20, 500, seed=1)
    )
    assert sparse_samples.groupby("replicate").id.nunique().tolist() == [20] * 500
    assert sparse_samples.id.nunique() == pytest.approx(
        20_000 * (1 - math.exp(-0.5)), rel=0.02
    )
    assert sparse_samples.id.mean() == pytest.approx(10_000, rel=0.03)
    full_population_df = sampling.sampling_distribution(
        spark.range(5), "id", F.avg("id"), 100, 3, seed=1
    )
    assert rows(full_population_df) == [
        (replicate, 5, 2.0, 2.0, 0.0) for replicate in (1, 2, 3)
    ]
    assert sampling.repeated_samples(spark.range(0), "id", 20, 5, seed=1).count() == 0


@pytest.fixture(scope="module")
def samples() -> dict:
    rng = np.random.default_rng(5)
    return {
        "several blocks": rng.lognormal(size=20_000),
        "many copies": rng.poisson(30, 2_001).astype(float),
        "four": np.array([1.0, 2, 4, 9]),
        "five": np.array([1.0, 2, 2, 5, 9]),
        None: np.array([0.1] * 3),
    }


@pytest.fixture(scope="module")
def sample_table(spark, samples):
    records = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    return spark.createDataFrame(
        [*records, ("none", None), ("none", math.nan), ("four", None)],
        "g string, v double",
    )


def test_bootstrap_mean(sample_table, samples):
    result = {
        row.g: row
        for row in bootstrap.bootstrap_mean(sample_table, "v", ["g"]).collect()
    }
    assert tuple(result["none"]) == ("none", 0, None, None, None, None)
    for name, values in samples.items():
        std_error = values.std() / math.sqrt(len(values))
        assert (result[name].n, result[name].estimate) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert result[name].std_error == pytest.approx(std_error, rel=0.03, abs=1e-15)
        if len(values) > 50:
            ci_offsets = (
                np.array([result[name].ci_low, result[name].ci_high]) - values.mean()
            )
            np.testing.assert_allclose(
                ci_offsets, [-1.96 * std_error, 1.96 * std_error], rtol=0.08
            )
    for row in bootstrap.bootstrap_mean(
        sample_table.repartition(3), "v", ["g"]
    ).collect():
        assert row.n == 0 or row[1:] == pytest.approx(result[row.g][1:], rel=1e-12)


def bootstrap_median_distribution(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return resample medians and their probabilities, by enumeration for small samples or else from binomial tails."""
    n = len(values)
    if n < 6:
        return np.median(list(itertools.product(values, repeat=n)), axis=1), np.full(
            n**n, float(n) ** -n
        )
    log_factorials = np.append(0, np.log(np.arange(1, n + 1)).cumsum())
    k = np.arange((n + 1) // 2, n + 1)
    log_binomials = log_factorials[n] - log_factorials[k] - log_factorials[n - k]
    candidates = np.unique(np.sort(values)[n // 2 - 600 : n // 2 + 600])
    ecdf = [(values <= candidate).mean() for candidate in candidates]
    median_cdf = [
        np.exp(log_binomials + k * math.log(p) + (n - k) * math.log1p(-p)).sum()
        for p in ecdf
    ]
    return candidates, np.diff(median_cdf, prepend=0)


def test_bootstrap_median(sample_table, samples, any_slicing):
    result = {
        row.g: row
        for row in bootstrap.bootstrap_median(sample_table, "v", ["g"]).collect()
    }
    assert tuple(result["none"]) == ("none", 0, None, None, None, None)
    for name, values in samples.items():
        medians, probabilities = bootstrap_median_distribution(values)
        squared_deviations = np.square(medians - probabilities @ medians)
        variance = probabilities @ squared_deviations
        sampling_error = math.sqrt(
            probabilities @ np.square(squared_deviations - variance) / 10_000
        )
        assert (result[name].n, result[name].estimate) == (
            len(values),
            pytest.approx(np.median(values)),
        )
        assert result[name].std_error ** 2 == pytest.approx(
            variance, abs=3.5 * sampling_error + 1e-20
        )
