"""Test the FM-index and substring deduplication against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import jobs
from statloom.llm.fm_index import EntropyWaveletTree, FMIndex, WaveletTree
from statloom.llm.substrings import remove_duplicate_substrings
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_corpus_df,
    documents,
    preserves_conflicting_columns,
    generate_text,
    split,
    add_conflicting_columns,
)

PASSAGE_STRATEGY = st.lists(st.integers(1, 3), min_size=1, max_size=15)


def reference_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(split, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return results


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=100))
def test_wavelet_tree_returns_range_minimum(values):
    bounds = np.array(np.triu_indices(len(values) + 1, 1))
    assert WaveletTree(np.array(values)).smallest(bounds).tolist() == [
        min(values[a:b]) for a, b in bounds.T
    ]


@settings(deadline=None)
@given(st.lists(PASSAGE_STRATEGY, max_size=5), PASSAGE_STRATEGY, st.integers(0, 90))
def test_matching_statistics_return_longest_previous_match(
    passages, query, position_limit
):
    text = bytes(symbol for passage in (*passages, [3]) for symbol in (*passage, 0))
    ends = np.arange(1, len(query) + 1)
    prefix = text[: max(position_limit - 1, 0)]
    expected = [
        max(n for n in range(end + 1) if bytes(query[end - n : end]) in prefix)
        for end in ends
    ]
    index = FMIndex(np.array(list(text)))
    assert (
        index.matching_statistics(
            np.array(query), ends * 0, ends, ends * 0 + position_limit
        ).tolist()
        == expected
    )


def test_entropy_wavelet_tree_compresses_skewed_symbols_and_preserves_ranks():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.3, 100_000), return_inverse=True
    )[1]
    entropy_tree = EntropyWaveletTree(symbols)
    balanced_tree = WaveletTree(symbols)
    assert sum(level.nbytes for level in entropy_tree.levels) < 0.65 * sum(
        level.nbytes for level in balanced_tree.levels
    )
    starts, ends = entropy_tree.descend(
        symbols[:500], np.repeat([[100], [60_000]], 500, axis=1)
    )
    assert (ends - starts).tolist() == [
        (symbols[100:60_000] == symbol).sum() for symbol in symbols[:500]
    ]


def test_repeated_passages_match_reference_on_sample(spark, data_dir, sample):
    expected = [
        (
            doc_id,
            len(split(text)),
            len(split(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, text, retained in zip(
            sample.doc_id, sample.text, reference_retained_words(sample.text, 20)
        )
    ]
    assert [
        row[:4] for row in collect_sorted(jobs.repeated_passages(spark, data_dir))
    ] == expected


@pytest.mark.parametrize(
    "window, vocabulary, crowd", [(1, 400, 3), (5, 4, 3), (12, 2, 1_000), (20, 50, 2)]
)
def test_matches_reference_with_small_blocks_skewed_anchors_and_split_shards(
    spark, window, vocabulary, crowd
):
    rng = random.Random(window)
    shared_words = generate_text(0, 45, vocabulary).split()
    texts = [
        f"{generate_text(n, rng.randrange(40), vocabulary)}\n{' '.join(shared_words[rng.randrange(15) : rng.randrange(20, 46)])}"
        for n in range(1, 60)
    ]
    texts += ["ha " * (window + 1), "a b c " * 60, "c a b " * 30, "ho " * window]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}):
        actual = collect_sorted(
            remove_duplicate_substrings(
                create_corpus_df(spark, texts), window, block_bytes=2_000, crowd=crowd
            )
        )
    assert [split(row.text) for row in actual] == reference_retained_words(
        texts, window
    )


def test_preserves_text_outside_duplicate_spans(spark):
    texts = [" a  b\tc d\n", "x\n\na b c  y z\na b c", *EDGE_CASE_TEXTS]
    actual = collect_sorted(
        remove_duplicate_substrings(
            add_conflicting_columns(create_corpus_df(spark, texts), "n_words"), 3
        )
    )
    assert [row.text for row in actual] == [
        texts[0],
        "x\n\ny z\n",
        *EDGE_CASE_TEXTS[:-1],
        "la ",
    ]
    assert (actual[1].n_words, actual[1].n_removed, actual[1].removed_spans) == (
        9,
        6,
        [(1, 4), (6, 9)],
    )
    assert preserves_conflicting_columns(actual)


def test_handles_duplicate_rows_null_keys_and_empty_input(spark):
    input_rows = [(None, "p q r"), (4, "a b c"), (4, "a b c"), (9, "p q r")]
    actual = support.rows(
        remove_duplicate_substrings(documents(spark, input_rows), 3).select(
            "doc_id", "text"
        )
    )
    assert actual == [(4, ""), (4, "a b c"), (9, "p q r"), (None, "")]
    assert remove_duplicate_substrings(create_corpus_df(spark, [])).count() == 0
    assert support.rows(
        remove_duplicate_substrings(create_corpus_df(spark, [None]))
    ) == [(0, None, 0, 0, [])]


def test_documents_are_shuffled_once(spark, tiny_dir):
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), block_bytes=50_000
    )
    deduplicated_df.collect()
    final_plan = support.get_executed_plan(deduplicated_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("FileScan") == 1 and "hashpartitioning(block" not in final_plan
    )
