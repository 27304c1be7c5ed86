"""Split texts into words, either as a Spark expression or on arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column
from statloom.llm.ragged import (
    GOLDEN,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    mix_hash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that large numbers of empty texts are also split up.
_ROW_BYTES = 32
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_words(text: ColumnLike) -> Column:
    """Split a text column on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(
        F.coalesce(as_column(text), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. The JVM and Python both keep buffers of that size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 * MEGABYTE)


def estimate_num_blocks(
    documents: DataFrame, text: ColumnLike, block_bytes: int
) -> int:
    """Return the number of blocks needed to partition the texts into about ``block_bytes`` each."""
    total_bytes = documents.agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) // block_bytes + 1


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each, without splitting any text."""
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnLike,
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of about ``max_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        as_column(text).cast("string")
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch:
    """The words in a batch of texts, indexed across the batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._text_offsets = texts_to_bytes(texts)
        in_word = ~is_space(self._data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self._in_word = in_word
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        n_chunks = (self._lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self._data), "<u8", padded, strides=(1,))[
            np.repeat(self._starts, n_chunks) + chunk_offsets
        ]
        remaining = (np.repeat(self._lengths, n_chunks) - chunk_offsets).astype(
            np.uint64
        )
        chunks <<= (8 - np.minimum(remaining, 8)) << 3
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix_hash64(chunks + remaining * GOLDEN))]
        )
        return mix_hash64(np.diff(prefix_sums[lengths_to_offsets(n_chunks)]))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer codes, one per distinct word."""
        return (
            bytes_to_texts(self._data[self._in_word], lengths_to_offsets(self._lengths))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range, joined by single spaces. Ranges must be non-empty."""
        joined = np.insert(
            self._data[self._in_word], np.cumsum(self._lengths), 0x20
        ).tobytes()
        word_offsets = lengths_to_offsets(self._lengths + 1)
        return map(
            joined.__getitem__,
            map(
                slice, word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist()
            ),
        )

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        """Remove the flagged words and their trailing whitespace from the texts, preserving all other bytes."""
        text_ends = np.repeat(self._text_offsets[1:], self.counts)
        ends = np.minimum(np.append(self._starts, len(self._data))[1:], text_ends)
        toggles = np.zeros(len(self._data) + 1, bool)
        toggles[self._starts[is_removed]] = True
        toggles[ends[is_removed]] ^= True
        cumulative_removed = lengths_to_offsets((ends - self._starts) * is_removed)[
            self.offsets
        ]
        return bytes_to_texts(
            self._data[~np.logical_xor.accumulate(toggles[:-1])],
            self._text_offsets - cumulative_removed,
        )
