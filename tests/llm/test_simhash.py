"""Test SimHash fingerprints and connected components against a brute-force pairwise reference."""

import numpy as np
import pytest
import xxhash

from statloom.llm import jobs
from statloom.llm.components import connected_components
from statloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    simhash_components,
    variant_masks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    collect_sorted,
    create_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_text,
    split_lower,
    table,
    add_conflicting_columns,
)
from tests.support import rows, settings


def reference_fingerprint(text: str | None) -> int:
    words = split_lower(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    return reference_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_near_duplicates_match_reference_on_sample(spark, data_dir, sample):
    fingerprints = [reference_fingerprint(text) for text in sample.text]
    expected = zip(
        sample.doc_id,
        (f"{value:016x}" for value in fingerprints),
        sample.doc_id[reference_clusters(fingerprints)],
    )
    assert rows(jobs.near_duplicate_documents(spark, data_dir)) == list(expected)


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d e", "A  b\nc d e", "É", "é"]
    actual = collect_sorted(
        simhash_components(
            add_conflicting_columns(create_corpus_df(spark, texts), "fingerprint")
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert (
        [row.component_id for row in actual]
        == reference_clusters(fingerprints)
        == [0, 0, 0, 3, 4, 5, 6, 3, 8, 8, 10, 11]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5, 9])
def test_fingerprints_within_max_distance_share_a_variant(max_distance):
    rng = np.random.default_rng(0)
    masks = variant_masks(max_distance)
    for _ in range(2_000):
        flipped_bits = sum(
            1 << int(bit) for bit in rng.choice(64, max_distance, replace=False)
        )
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_skewed_buckets_preserve_connectivity(spark):
    rng = np.random.default_rng(1)
    fingerprints = [
        sum(1 << int(bit) for bit in rng.choice(40, 5, replace=False))
        for _ in range(90)
    ]
    expected = reference_clusters(fingerprints)
    assert 5 < len(set(expected)) < 80
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        input_df = table(
            spark, list(enumerate(fingerprints)), "doc_id bigint, fingerprint bigint"
        )
        assert [
            row.component_id
            for row in collect_sorted(fingerprint_components(input_df, block_rows=25))
        ] == expected


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(1, 2_000)
    other_text = generate_text(2, 100)
    input_rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text),
        (9, text),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    deduplicated = collect_sorted(
        drop_near_duplicates(add_conflicting_columns(documents(spark, input_rows)))
    )
    assert [row.doc_id for row in deduplicated] == [
        3,
        7,
    ] and preserves_conflicting_columns(deduplicated)
    assert drop_near_duplicates(create_corpus_df(spark, [])).count() == 0


def test_duplicate_and_null_keys_do_not_merge_or_drop_distinct_texts(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    input_df = documents(
        spark,
        [
            (1, a),
            (2, a),
            (2, b),
            (3, b),
            (2, c),
            (None, c),
            (None, d),
            (None, d),
            (None, None),
        ],
    )
    assert rows(
        simhash_components(input_df).filter("doc_id = 3").select("component_id")
    ) == [(2,)]
    deduplicated = drop_near_duplicates(input_df).collect()
    assert len(deduplicated) == 5 and set(deduplicated) == {
        (1, a),
        (2, b),
        (2, c),
        (None, d),
        (None, None),
    }


def test_connected_components_of_chain_and_star_graphs_in_small_batches(spark):
    chain = np.random.default_rng(2).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (None, 400),
    ]
    components_df = connected_components(
        table(spark, edges * 2, "a bigint, b bigint"), batch_links=8
    )
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 140), 200)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        assert (
            rows(
                connected_components(
                    table(spark, edges, "a bigint, b bigint"), batch_links=8
                )
            )
            == expected
        )
    assert rows(components_df) == expected
