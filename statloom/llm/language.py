"""Language identification with a string kernel.

The kernel between two texts is the number of distinct byte n-grams they share, up to a maximum length, normalized so
that a text's kernel with itself is 1. A one-vs-rest ridge regression is fitted per language on the kernel values
against a few hundred landmark texts (the Nyström method). The landmark coefficients are then collapsed into one weight
per n-gram and language, so scoring a batch of texts takes a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.ragged import to_list_array, lengths_to_offsets
from statloom.llm.words import (
    MEGABYTE,
    is_space,
    map_texts,
    texts_to_bytes,
    iter_text_slices,
)
from statloom.operators.columns import unused_column_prefix
from statloom.operators.joins import lookup
from statloom.operators.ordering import top_k_per_group
from statloom.plans.lineage import truncate_lineage

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# N-grams are hashed to this many bits, which bounds the model size regardless of the landmarks.
NGRAM_HASH_BITS = 21
BATCH_TEXTS = 32
# Added to the score's denominator so that a text resembling none of the languages gets a low score.
UNCERTAINTY_THRESHOLD = 0.02

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


def extract_hashed_ngrams(texts: pa.Array, max_n: int) -> list[np.ndarray]:
    """Return each text's distinct n-gram hashes, after lowercasing, space padding and mapping whitespace to spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("").cast(pa.string())), " " * max_n, ""
    )
    data, offsets = texts_to_bytes(padded)
    codes = np.append(
        np.where(is_space(data), np.uint8(0x20), data), np.zeros(max_n, np.uint32)
    ) + np.uint32(1)
    ngrams = np.empty((max_n, len(data)), np.uint32)
    hash_state = np.zeros(len(data), np.uint32)
    for length in range(max_n):
        hash_state = (
            hash_state + codes[length : length + len(data)]
        ) * _HASH_MULTIPLIER
        ngrams[length] = hash_state >> (32 - NGRAM_HASH_BITS)
    sorted_ngrams = (
        np.sort(ngrams[:, start : end - max_n + 1], axis=None)
        for start, end in zip(offsets, offsets[1:])
    )
    return [
        hashes.compress(np.append(True, hashes[1:] != hashes[:-1]))
        for hashes in sorted_ngrams
    ]


def _iter_presence_matrices(
    ngram_sets: list[np.ndarray], vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a normalized n-gram presence matrix per batch of texts, with the vocabulary indices of its columns."""
    hash_to_index = np.full(1 << NGRAM_HASH_BITS, len(vocabulary), np.int32)
    hash_to_index[vocabulary] = np.arange(len(vocabulary))
    for start in range(0, len(ngram_sets), BATCH_TEXTS):
        batch = [
            hash_to_index.take(ngrams)
            for ngrams in ngram_sets[start : start + BATCH_TEXTS]
        ]
        is_used = np.zeros(len(vocabulary) + 1, bool)
        is_used[np.concatenate([*batch, [len(vocabulary)]])] = True
        index_to_column = np.cumsum(is_used) - 1
        matrix = np.zeros((len(batch), index_to_column[-1] + 1))
        for row, indices in zip(matrix, batch):
            row[index_to_column.take(indices)] = len(indices) ** -0.5
        # Drop the last column, which holds the out-of-vocabulary n-grams.
        yield matrix[:, :-1], np.flatnonzero(is_used[:-1])


class _Landmarks:
    """A bit-packed presence matrix with one row per n-gram and one bit per landmark."""

    def __init__(self, ngram_sets: list[np.ndarray]) -> None:
        self.vocabulary = np.unique(np.concatenate(ngram_sets))
        self.scales = np.array([len(ngrams) ** -0.5 for ngrams in ngram_sets])
        self._bits = np.zeros(
            (len(self.vocabulary), (len(ngram_sets) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self.vocabulary, ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def kernels(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        shared_counts = [
            (matrix > 0).astype(np.float32)
            @ np.unpackbits(self._bits[vocab_indices], axis=1, count=len(self.scales))
            for matrix, vocab_indices in _iter_presence_matrices(
                ngram_sets, self.vocabulary
            )
        ]
        return (
            np.vstack(shared_counts)
            * self.scales
            / np.sqrt([[len(ngrams)] for ngrams in ngram_sets])
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier whose weight matrix has one row per landmark n-gram and one column per language."""

    languages: list[str]
    longest: int
    vocabulary: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the regression output per text and language: near 1 for the text's language, near 0 for the others."""
        batches = _iter_presence_matrices(
            extract_hashed_ngrams(texts, self.longest), self.vocabulary
        )
        return np.vstack(
            [matrix @ self.weights[vocab_indices] for matrix, vocab_indices in batches]
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            outputs = self.outputs(texts)[has_letter]
            clipped = np.maximum(outputs, 0)
            label_indices[has_letter] = outputs.argmax(axis=1)
            scores[has_letter] = clipped.max(axis=1) / (
                clipped.sum(axis=1) + UNCERTAINTY_THRESHOLD
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, scores.round(6)], ["lang_pred", "score"]
        )

    def predict(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the text column.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model had no training data.
        Ties are broken by language name.
        """
        temp_col = unused_column_prefix(documents) + "prediction"
        predicted = documents.withColumn(
            temp_col, map_texts(self._classify, text, _PREDICTION_SCHEMA, MEGABYTE)
        )
        return predicted.withColumns(
            {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
        ).drop(temp_col)


def _sample_training_texts(
    documents: DataFrame, label: str, text: str, texts_per_language: int
) -> DataFrame:
    """Sample up to ``texts_per_language`` distinct texts per language by hash, with their hash rank as ``place``."""
    labelled = documents.select(
        F.col(label).cast("string"), F.col(text).cast("string")
    ).toDF("language", "text")
    valid = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    hashed = valid.withColumn("mark", F.xxhash64("text"))
    distinct_hashes = truncate_lineage(hashed.select("language", "mark").distinct())
    # Downsample to a small multiple of the sample size first, so that a dominant language does not skew one task.
    strides = distinct_hashes.groupBy("language").agg(
        F.expr(f"greatest(count(*) div {2 * texts_per_language + 50}, 1) AS stride")
    )
    candidates = (
        lookup(distinct_hashes, strides, "language")
        .filter("mark % stride = 0")
        .drop("stride")
    )
    sampled = top_k_per_group(candidates, texts_per_language, ["mark"], ["language"])
    return truncate_lineage(
        lookup(hashed, sampled, ["language", "mark"], "inner").drop("mark").distinct()
    )


def fit_language_classifier(
    documents: DataFrame,
    label: str = "lang",
    text: str = "text",
    texts_per_language: int = 1_000,
    n_landmarks: int = 256,
    max_n: int = 4,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit a classifier on at most ``texts_per_language`` full texts per label, sampled by hash.

    ``n_landmarks`` is the total across all languages. Rows with a null label or no letters are ignored, and duplicate
    texts count once. The normal equations are summed on the executors, so only those sums and the landmarks' n-grams
    are collected to the driver.
    """
    training = _sample_training_texts(documents, label, text, texts_per_language)
    languages = sorted(
        row[0]
        for row in training.select("language")
        .distinct()
        .limit(n_landmarks + 1)
        .collect()
    )
    if len(languages) > n_landmarks:
        raise ValueError("There must be at least as many landmarks as languages.")
    if not languages:
        return LanguageClassifier([], max_n, np.zeros(0, np.int32), np.zeros((0, 0)))

    def extract_ngram_lists(texts: pa.Array) -> pa.Array:
        ngram_sets = extract_hashed_ngrams(texts, max_n)
        return to_list_array(
            np.concatenate(ngram_sets).astype(np.int32),
            lengths_to_offsets(list(map(len, ngram_sets))),
        )

    landmark_texts = training.orderBy("place", "language").limit(n_landmarks)
    ngram_table = landmark_texts.select(
        map_texts(extract_ngram_lists, "text", "array<int>", MEGABYTE)
    ).toArrow()
    landmark_ngrams = [cell.values.to_numpy() for cell in ngram_table.column(0)]
    landmarks = _Landmarks(landmark_ngrams)
    m = len(landmark_ngrams)

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((m, m + len(languages)))
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], MEGABYTE):
                kernels = landmarks.kernels(
                    extract_hashed_ngrams(batch["text"][text_slice], max_n)
                )
                targets = (
                    np.array(batch["language"][text_slice].to_pylist())[:, None]
                    == languages
                )
                sums += kernels.T @ np.hstack([kernels, targets])
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    coalesced = training.coalesce(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    cells = (
        coalesced.mapInArrow(sum_normal_equations, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((m, m + len(languages)))
    sums.ravel()[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    system_matrix = sums[:, :m] + ridge * landmarks.kernels(landmark_ngrams)
    coefficients = np.linalg.lstsq(system_matrix, sums[:, m:], rcond=1e-12)[0]
    weights = np.zeros((len(landmarks.vocabulary), len(languages)))
    for ngrams, row in zip(landmark_ngrams, coefficients * landmarks.scales[:, None]):
        weights[np.searchsorted(landmarks.vocabulary, ngrams)] += row
    return LanguageClassifier(languages, max_n, landmarks.vocabulary, weights)
