"""Test distances, clustering and embeddings against brute force on three blobs with an outlier and many duplicates."""

import itertools

import numpy as np
import pandas as pd
import pytest
from statloom.unsupervised.dissimilarities import dissimilarity_map
from tests.support import pairwise_distances, to_sorted_pandas, rows


def create_vector_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, v array<double>"
    )


@pytest.fixture(scope="module")
def blobs() -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 6)) + 6 * np.eye(6)[np.arange(900) % 3]
    vectors[600:] = vectors[0]
    vectors[1] = 15
    return (vectors - vectors.mean(axis=0)) / 3


def test_dissimilarity_map_recovers_distances_and_is_independent_of_block_size(spark):
    rng = np.random.default_rng(2)
    true_distances = pairwise_distances(rng.random((30, 2)))
    observed_pairs = [
        (a, b, float(true_distances[a, b]))
        for a, b in itertools.combinations(range(30), 2)
        if rng.random() < 0.4
    ]
    pairs_df = spark.createDataFrame(
        [*observed_pairs, (40, 41, 0.5)], "a int, b int, dissimilarity double"
    )
    embedding = to_sorted_pandas(dissimilarity_map(pairs_df), "item")
    np.testing.assert_allclose(
        pairwise_distances(embedding[["x", "y"]][:30]), true_distances, atol=0.01
    )
    assert (
        embedding.stress[0] < 1e-4
        and embedding.n_partners.sum() == 2 * pairs_df.count()
    )
    single_block, multi_block = (
        to_sorted_pandas(
            dissimilarity_map(pairs_df, 2, 12, edges_per_block=size), "item"
        )
        for size in (10**6, 100)
    )
    pd.testing.assert_frame_equal(single_block, multi_block)
    assert dissimilarity_map(pairs_df.limit(0)).count() == 0
