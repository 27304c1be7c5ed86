"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from statloom.llm import jobs
from statloom.llm.hash_arrays import HashArrays, get_shard_ids
from statloom.llm.kneser_ney import fit_kneser_ney, load_kneser_ney
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_corpus_df,
    preserves_conflicting_columns,
    split_lower,
    add_conflicting_columns,
)

START, END = 0, 1


def tokenize(text: str | None) -> list:
    return [*split_lower(text), END]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[count] for count in range(1, 5)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    count
                    - (count + 1)
                    * y
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def test_sample_scores_match_reference_model(spark, data_dir, sample):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample.doc_id]
    )
    model = ReferenceModel(sample.text[~held_out], 3)
    counts = Counter(
        token for text in sample.text[~held_out] for token in tokenize(text)
    )
    actual = collect_sorted(jobs.document_perplexities(spark, data_dir))
    n_train_tokens = counts.total()
    for row, text, is_held_out in zip(actual, sample.text, held_out, strict=True):
        token_counts = np.array([counts[token] for token in tokenize(text)])
        assert row[1:5] == (
            is_held_out,
            len(token_counts),
            (token_counts > 0).sum(),
            n_train_tokens,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / (n_train_tokens + len(counts) + 1)).sum()
        )
        assert row.score == pytest.approx(model.score(text))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_other_ngram_orders_match_reference_with_small_shards_and_fan_out(
    spark, tmp_path, sample, order
):
    train_texts = [*sample.text[:12], sample.text[0], *EDGE_CASE_TEXTS]
    fit_kneser_ney(
        create_corpus_df(spark, train_texts),
        str(tmp_path / "model"),
        order,
        shard_bytes=16_000,
        fan_out=3,
    )
    texts = [*train_texts, *sample.text[12:16]]
    model = ReferenceModel(train_texts, order)
    actual = collect_sorted(
        load_kneser_ney(spark, str(tmp_path / "model")).score(
            add_conflicting_columns(create_corpus_df(spark, texts), "score")
        )
    )
    assert [row.score for row in actual] == pytest.approx(
        [model.score(text) for text in texts]
    )
    assert preserves_conflicting_columns(actual)


def test_next_token_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "a b b", "c", "a b a c"], 3)
    for context in [
        (START, START),
        (START, "a"),
        ("a", "b"),
        ("new", "b"),
        ("b", "new"),
    ]:
        assert sum(
            model.chance((*context, token)) for token in ("a", "b", "c", END, "new")
        ) == pytest.approx(1)


def test_handles_empty_corpus_and_rejects_existing_model_dir(spark, tmp_path):
    model = fit_kneser_ney(create_corpus_df(spark, []), str(tmp_path / "model"))
    assert [
        (row.n_tokens, row.n_known, row.score)
        for row in collect_sorted(model.score(create_corpus_df(spark, ["a b"])))
    ] == [(3, 0, 0)]
    assert model.score(create_corpus_df(spark, [])).count() == 0
    with pytest.raises(FileExistsError):
        fit_kneser_ney(create_corpus_df(spark, ["a"]), str(tmp_path / "model"))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_hash_arrays_round_trip_with_idempotent_writes(spark, tmp_path, is_mounted):
    rng = np.random.default_rng(0)
    arrays = HashArrays(str(tmp_path), 3, is_mounted)
    hashes = rng.integers(2**64, size=600_000, dtype=np.uint64)
    counts = rng.zipf(1.3, (2, 600_000))
    shard_ids = get_shard_ids(hashes[:500_000], 3)
    for shard_id in (0, 1, 2, 1):
        indices = np.flatnonzero(shard_ids == shard_id)
        arrays.write("table", shard_id, hashes[indices], list(counts[:, indices]))
    counts[:, 500_000:] = 0
    arrays.distribute(spark)
    (actual,) = (
        spark.sparkContext.parallelize([hashes], 1)
        .map(lambda keys: arrays.counts("table", keys))
        .collect()
    )
    assert np.array_equal(actual, counts)
