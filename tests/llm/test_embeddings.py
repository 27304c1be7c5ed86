"""Test spherical cap filters and embedding near-deduplication against brute-force references."""

import itertools

import numpy as np
import pytest

from statloom.llm import jobs
from statloom.llm.cap_filters import (
    Sketcher,
    design_filters,
    list_decode,
    normalize_rows,
)
from statloom.llm.embeddings import embedding_components
from tests.llm.support import (
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import read_table, rows, settings

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_dedup_result(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in enumerate(reference_connected_components(adjacency))
    ]


def test_list_decoding_finds_every_filter_above_threshold():
    dot_products = np.random.default_rng(0).normal(size=(40, 3, 5))
    scores = np.array(
        [
            [sum(combination) for combination in itertools.product(*blocks)]
            for blocks in dot_products
        ]
    )
    expected = np.nonzero((scores >= 3) | (scores == scores.max(axis=1, keepdims=True)))
    assert all(map(np.array_equal, list_decode(dot_products, 3), expected))


@pytest.mark.parametrize("dimensions, n_filters", [(3, 128), (64, 128), (64, 100_000)])
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, n_filters):
    points, noise = normalize_rows(
        np.random.default_rng(1).normal(1, 1, size=(2, 1_000, dimensions))
    )
    orthogonal = normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    filters = design_filters(dimensions, n_filters, 0.93, 0.001, seed=0)
    left_matches, right_matches = (
        set(zip(*filters.decode(vectors)))
        for vectors in (points, 0.93 * points + 0.3675 * orthogonal)
    )
    assert len({row for row, _ in left_matches & right_matches}) >= 995
    sketcher = Sketcher.design(dimensions, 0.93, 0.0001, seed=0)
    assert (
        sketcher.may_be_near(
            *map(sketcher.sketches, (points, 0.93 * points + 0.3675 * orthogonal))
        ).trace()
        >= 998
    )


def test_sample_dedup_matches_all_pairs_reference(spark, data_dir):
    embeddings = read_table(data_dir, "embeddings").sort_values("vec_id")
    expected = reference_dedup_result(
        np.stack(embeddings.embedding).astype(float), embeddings.label.to_numpy()
    )
    assert rows(jobs.near_duplicate_embeddings(spark, data_dir)) == expected


@pytest.mark.parametrize("least_noise", [0.02, 0.26])
def test_large_near_duplicate_cluster_is_counted_exactly_across_tiles_and_cliques(
    spark, least_noise
):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    vectors = centres[np.where(rng.random(400) < 0.4, 0, rng.integers(30, size=400))]
    vectors += rng.normal(size=(400, 32)) * rng.uniform(least_noise, 0.26, (400, 1))
    vectors[350:], labels = vectors[rng.integers(5, size=50)], rng.integers(2, size=400)
    input_df = table(
        spark, list(zip(range(400), vectors.tolist(), labels.tolist())), SCHEMA
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        actual = rows(
            embedding_components(
                input_df, within=["label"], miss_chance=1e-7, block_rows=20
            )
        )
    assert actual == reference_dedup_result(vectors, labels)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    input_rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (32, [1.0, 2.0], 2),
    ]
    actual = rows(
        embedding_components(
            add_conflicting_columns(table(spark, input_rows, SCHEMA), "kept", "id"),
            within=["label"],
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22)]
    assert actual == [
        *singletons,
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
        (32, 0, 32, True),
        (None, 0, None, True),
    ]
    assert embedding_components(table(spark, [], SCHEMA)).count() == 0
