"""Tests that need larger datasets: minimum model quality, and embeddings with far more wines than cells."""

import numpy as np
import pandas as pd
import pytest

from statloom.jobs import health, wines
from tests.support import reference_auc, to_sorted_pandas, read_table

N_WINES = 9_000


def standardise(features: pd.DataFrame) -> np.ndarray:
    return ((features - features.mean()) / features.std(ddof=0)).to_numpy()


def affinities(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute pairwise t-SNE joint probabilities in batches of 100 rows."""
    probabilities = np.zeros_like(sq_distances)
    for start in range(0, len(sq_distances), 100):
        batch_distances = (
            sq_distances[start : start + 100]
            + np.eye(100, len(sq_distances), start, np.float32) * 1e9
        )
        batch_distances -= batch_distances.min(axis=1, keepdims=True)
        low, high = np.full((2, 100, 1), [[[-8]], [[8]]], np.float32)
        for _ in range(11):
            mid = (low + high) / 2
            exponents = np.minimum(np.exp(mid) * batch_distances, 60)
            row_sums = (weights := np.exp(-exponents)).sum(axis=1, keepdims=True)
            entropy_too_high = np.log(row_sums) + (weights * exponents).sum(
                axis=1, keepdims=True
            ) / row_sums > np.log(perplexity)
            low = np.where(entropy_too_high, mid, low)
            high = np.where(entropy_too_high, high, mid)
        probabilities[start : start + 100] = weights / row_sums
    return (probabilities + probabilities.T) / (2 * len(probabilities))


@pytest.fixture(scope="module")
def many_wines(large_dir, tmp_path_factory) -> tuple[str, np.ndarray]:
    """Resample the wines with Gaussian noise and return the data directory and standardised features."""
    source_pdf = read_table(large_dir, "wines").drop(columns="wine_id").dropna()
    rng = np.random.default_rng(0)
    synthetic_pdf = source_pdf.sample(
        N_WINES, replace=True, random_state=0, ignore_index=True
    )
    synthetic_pdf += (
        rng.normal(0, 0.4, synthetic_pdf.shape) * source_pdf.std().to_numpy()
    )
    output_dir = tmp_path_factory.mktemp("wines")
    synthetic_pdf.assign(wine_id=range(N_WINES)).to_parquet(
        output_dir / "wines.parquet"
    )
    return str(output_dir), standardise(synthetic_pdf)


@pytest.mark.parametrize(
    "job, score, floor",
    [
        (health.diabetes_deep_net, "probability", 0.77),
        (health.diabetes_perceptron, "margin", 0.55),
    ],
)
def test_classifiers_meet_minimum_auc(spark, large_dir, job, score, floor):
    test_pdf = to_sorted_pandas(job(spark, large_dir).filter("is_test"))
    assert (
        floor
        <= test_pdf.test_auc[0]
        == pytest.approx(reference_auc(test_pdf.diabetes, test_pdf[score]))
    )


def test_all_sweep_models_have_auc_in_expected_range(spark, large_dir):
    assert (
        to_sorted_pandas(health.diabetes_net_sweep(spark, large_dir))
        .test_auc.between(0.76, 0.85)
        .all()
    )


def test_best_bmi_net_outperforms_mean_baseline(spark, large_dir):
    best_rmse = to_sorted_pandas(
        health.bmi_net_regression(spark, large_dir)
    ).test_rmse.min()
    assert 0.85 <= best_rmse / read_table(large_dir, "health_survey").bmi.std() <= 0.96
