"""An interpolated modified Kneser-Ney language model over words, for scoring documents by perplexity.

Texts are ASCII-lowercased, split into words and terminated with an end token. Spark counts the vocabulary and the
highest-order n-grams from the texts, then derives each lower order's continuation counts and context statistics from
the order above. Nothing is pruned. Every order is stored as sorted hash arrays, which scoring tasks memory-map, so
scoring needs no shuffle. A trigram model takes about seven bytes per training token; scoring is fastest when the model
fits in a machine's page cache.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.hash_arrays import HashArrays, downcast_unsigned
from statloom.llm.ragged import lengths_to_offsets, concat_ranges
from statloom.llm.tallies import PACKET_SCHEMA, KeyedCounts, CountShuffle, hash_keys
from statloom.llm.words import (
    MEGABYTE,
    WordBatch,
    estimate_num_blocks,
    map_texts,
    iter_text_slices,
)
from statloom.operators.columns import unused_column_prefix
from statloom.sources.files import exists

COUNT_BYTES = 12 * MEGABYTE
SCORE_BYTES = 6 * MEGABYTE

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
# Id 0 is reserved for unknown words and id 1 for start-of-text padding; vocabulary ids follow.
_PADDING_ID, _FIRST_WORD_ID = 1, 2
# Stored per n-gram: its count and, as a context, its successors' total count and how many have a count of 1, 2 and 3+.
_N_COUNTS = 5
_SUMMARY_COLUMNS = ("total", "n1", "n2", "n3", "n4", "n_more")
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = np.asarray(counts_of_counts, float)
    counts = np.arange(1, 4)
    if n.all():
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the number of tokens per text."""
    hashes, lengths = [], []
    for text_slice in iter_text_slices(texts, MEGABYTE):
        words = WordBatch(pc.ascii_lower(texts[text_slice]))
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END_HASH))
        lengths.append(words.counts + 1)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        np.concatenate(lengths),
    )


def _pad_contexts(
    ids: np.ndarray, lengths: np.ndarray, order: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` padding ids to each text. Return the padded ids and the original tokens' positions."""
    positions = concat_ranges(
        lengths_to_offsets(lengths + order - 1)[:-1] + order - 1, lengths
    )
    padded = np.full(positions[-1] + 1, padding, ids.dtype)
    padded[positions] = ids
    return padded, positions


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: its hash arrays, corpus totals and the :func:`discounts` for each order, starting at unigrams."""

    words: HashArrays
    grams: HashArrays
    n_tokens: int
    n_types: int
    discounts: list[np.ndarray]
    # Statistics of the empty context: the total unigram count, and how many unigrams have a count of 1, 2 and 3+.
    root: np.ndarray

    def _probabilities(
        self, ids: np.ndarray, token_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each token, where ``token_indices`` index into the distinct ``ids``."""
        ids = np.append(ids, _PADDING_ID).astype(np.uint64)
        padded, positions = _pad_contexts(
            token_indices, lengths, len(self.discounts), padding=len(ids) - 1
        )
        # The base case is a uniform distribution over the vocabulary plus one unknown token.
        probs = 1 / (self.n_types + 1)
        contexts = self.root[:, None]
        context_rows = 0
        ngram_hashes = hash_keys([ids])
        rows, counts = self.grams.lookup("1", ngram_hashes)
        rows = rows[padded]
        ngram_hashes = ngram_hashes[padded]
        ids = ids[padded]
        for n, discount in enumerate(self.discounts, 1):
            if n > 1:
                contexts = counts[1:]
                context_rows = rows[positions - n + 1]
                ngram_hashes = hash_keys([ids[n - 1 :]], ngram_hashes[:-1])
                rows, counts = self.grams.lookup(str(n), ngram_hashes)
            # An unseen context backs off entirely to the next lower order.
            totals = np.maximum(contexts[0], 1)
            backoff = np.where(contexts[0] > 0, discount[1:] @ contexts[1:] / totals, 1)
            discounted = counts[0] - discount[np.minimum(counts[0], 3)]
            probs = (
                discounted.take(rows[positions - n + 1]) / totals.take(context_rows)
                + backoff.take(context_rows) * probs
            )
        return probs

    def _score(self, texts: pa.Array) -> pa.Array:
        distinct_hashes, token_indices, lengths = _tokenize(texts)
        ids, counts = self.words.counts("words", hash_keys([distinct_hashes]))
        base_log_probs = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        log_probs = np.log10(self._probabilities(ids, token_indices, lengths))
        per_token = (
            np.minimum(counts, 1)[token_indices],
            base_log_probs[token_indices],
            log_probs,
        )
        sums = [
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in per_token
        ]
        return pa.StructArray.from_arrays([lengths, *sums], list(_SCORE_TYPES))

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability) and ``perplexity``.

        Also adds ``base_score``, the log10 probability under an add-one smoothed unigram baseline. A null or empty text
        is scored as a single end token, and identical texts get identical scores. A model fitted on no documents gives
        every text a score of 0.
        """
        temp_col = unused_column_prefix(documents) + "scores"
        fields = ", ".join(map(" ".join, _SCORE_TYPES.items()))
        scored = documents.withColumn(
            temp_col, map_texts(self._score, text, fields, SCORE_BYTES)
        )
        scored = scored.withColumns(
            {name: F.col(temp_col)[name] for name in _SCORE_TYPES}
        ).drop(temp_col)
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield a task's texts in batches, each with a pseudorandom sender id that is stable across task retries."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], COUNT_BYTES):
            yield int(rng.integers(1 << 62)), batch["text"][text_slice]


def _write_vocabulary(
    texts: DataFrame, shuffle: CountShuffle, words: HashArrays
) -> tuple[int, int]:
    """Write each token's id and count. Return the total and distinct token counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender_id, text_batch in _iter_text_batches(batches):
            distinct_hashes, token_indices, _ = _tokenize(text_batch)
            yield from shuffle.send(
                sender_id,
                KeyedCounts(
                    [distinct_hashes], [downcast_unsigned(np.bincount(token_indices))]
                ),
            )

    def write_shard(
        shard_id: int, token_counts: KeyedCounts
    ) -> Iterator[pa.RecordBatch]:
        # Assign small ids to frequent words so that the n-gram packets compress well.
        counts = token_counts.counts[0].astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        words.write(
            "words",
            shard_id,
            hash_keys(token_counts.keys),
            [ranks * words.n_shards + shard_id + _FIRST_WORD_ID, counts],
        )
        yield pa.record_batch({"n_tokens": [counts.sum()], "n_types": [len(counts)]})

    shard_totals = shuffle.receive(
        texts.mapInArrow(count_tokens, PACKET_SCHEMA),
        1,
        1,
        write_shard,
        "n_tokens bigint, n_types bigint",
    )
    return tuple(shard_totals.groupBy().sum().first())


def _write_ngram_counts(
    texts: DataFrame,
    shuffle: CountShuffle,
    words: HashArrays,
    ngrams: HashArrays,
    order: int,
) -> None:
    """Write the n-gram counts of every order, with each shard emitting partial counts for the next lower order."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender_id, text_batch in _iter_text_batches(batches):
            distinct_hashes, token_indices, lengths = _tokenize(text_batch)
            ids = downcast_unsigned(
                words.counts("words", hash_keys([distinct_hashes]))[0]
            )
            padded, positions = _pad_contexts(
                ids[token_indices], lengths, order, _PADDING_ID
            )
            keys = [padded[positions - lag] for lag in reversed(range(order))]
            yield from shuffle.send(
                sender_id, KeyedCounts(keys, [np.ones(len(positions), np.uint8)])
            )

    def write_shard(
        shard_id: int, ngram_counts: KeyedCounts
    ) -> Iterator[pa.RecordBatch]:
        ngrams.write(
            str(len(ngram_counts.keys)),
            shard_id,
            hash_keys(ngram_counts.keys),
            ngram_counts.counts,
        )
        if len(ngram_counts.keys) > 1:
            *keys, counts = (
                column[ngram_counts.counts[0] > 0]
                for column in (*ngram_counts.keys, ngram_counts.counts[0])
            )
            zeros = np.zeros(len(counts), np.uint8)
            # Nothing can precede the start of a text, so n-grams that begin there keep their raw counts.
            continuations = np.where(keys[1] == _PADDING_ID, counts, 1)
            yield from shuffle.send(
                shard_id,
                KeyedCounts(keys[1:], [continuations, *[zeros] * (_N_COUNTS - 1)]),
            )
            count_indicators = [
                mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
            ]
            yield from shuffle.send(
                shard_id, KeyedCounts(keys[:-1], [zeros, counts, *count_indicators])
            )

    packets = texts.mapInArrow(count_ngrams, PACKET_SCHEMA)
    for n in range(order, 0, -1):
        packets = shuffle.receive(
            packets, n, 1 if n == order else _N_COUNTS, write_shard
        )
    packets.write.format("noop").mode("append").save()


def _counts_of_counts(spark: SparkSession, ngrams: HashArrays, order: int) -> DataFrame:
    """Return, for each order ``n``, the ``total`` count and the number of n-grams with a count of 1, 2, 3, 4 and 5+."""

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n in range(1, order + 1):
                shard = ngrams.open(str(n), shard_id)
                counts, frequencies = shard.columns[0].astype(np.int64), np.bincount(
                    shard.numbers
                )
                histogram = [
                    frequencies[np.minimum(counts, 5) == count].sum()
                    for count in range(1, 6)
                ]
                yield pa.record_batch(
                    [[value] for value in (n, frequencies @ counts, *histogram)],
                    ["n", *_SUMMARY_COLUMNS],
                )

    schema = ", ".join(f"{name} bigint" for name in ("n", *_SUMMARY_COLUMNS))
    per_shard = spark.range(ngrams.n_shards).mapInArrow(summarise_shards, schema)
    return per_shard.groupBy("n").agg(
        *(F.sum(name).alias(name) for name in _SUMMARY_COLUMNS)
    )


def _open_hash_arrays(
    spark: SparkSession, folder: str, n_shards: int
) -> list[HashArrays]:
    # Spark identifies distributed folders by basename alone, so include the model name to avoid collisions.
    model_name = posixpath.basename(folder.rstrip("/"))
    return [
        HashArrays.at(spark, f"{folder}/{model_name}-{suffix}", n_shards)
        for suffix in ("words", "grams")
    ]


def load_kneser_ney(spark: SparkSession, folder: str) -> KneserNey:
    """Load a model that :func:`fit_kneser_ney` wrote to ``folder``."""
    summary_rows = sorted(
        spark.read.parquet(f"{folder}/summary").collect(), key=lambda row: row.n
    )
    unigrams = summary_rows[0]
    words, ngrams = _open_hash_arrays(spark, folder, unigrams.n_shards)
    for arrays in (words, ngrams):
        arrays.distribute(spark)
    order_discounts = [
        discounts([row.n1, row.n2, row.n3, row.n4]) for row in summary_rows
    ]
    root = np.array(
        [
            unigrams.total,
            unigrams.n1,
            unigrams.n2,
            unigrams.n3 + unigrams.n4 + unigrams.n_more,
        ]
    )
    return KneserNey(
        words, ngrams, unigrams.n_tokens, unigrams.n_types, order_discounts, root
    )


def fit_kneser_ney(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    text: str = "text",
    shard_bytes: int = COUNT_BYTES,
    fan_out: int = 256,
) -> KneserNey:
    """Fit a model on all documents and write it to a new folder, which must be accessible to every executor.

    One shard is created per ``shard_bytes`` of text. Every row is counted, including duplicates, and a null or empty
    text counts as an end token. The summary is written last, so an interrupted fit cannot be loaded.
    """
    spark = documents.sparkSession
    if order < 1:
        raise ValueError("The order must be at least 1.")
    if exists(spark, folder):
        raise FileExistsError(folder)
    texts = documents.select(F.col(text).cast("string").alias("text"))
    shuffle = CountShuffle(estimate_num_blocks(texts, "text", shard_bytes), fan_out)
    words, ngrams = _open_hash_arrays(spark, folder, shuffle.n_shards)
    n_tokens, n_types = _write_vocabulary(texts, shuffle, words)
    words.distribute(spark)
    _write_ngram_counts(texts, shuffle, words, ngrams, order)
    ngrams.distribute(spark)
    totals = {"n_shards": shuffle.n_shards, "n_tokens": n_tokens, "n_types": n_types}
    summary = _counts_of_counts(spark, ngrams, order).withColumns(
        {name: F.lit(n) for name, n in totals.items()}
    )
    summary.write.parquet(f"{folder}/summary")
    return load_kneser_ney(spark, folder)
