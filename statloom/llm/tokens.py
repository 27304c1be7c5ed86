"""Tokenize texts with a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statloom.functions.values import ColumnLike
from statloom.llm.ragged import to_list_array, lengths_to_offsets
from statloom.llm.words import (
    MEGABYTE,
    bytes_to_texts,
    is_space,
    texts_to_bytes,
    iter_text_slices,
)

BATCH_BYTES = 3 * MEGABYTE
MEMO_BYTES = 28 * MEGABYTE

_FRAGMENTS_PER_CALL = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level BPE is guaranteed to start a new token.

    An offset is safe where whitespace follows a visible one- or two-byte character, or where a period or comma
    follows an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


def _supports_fragment_encoding(definition: dict) -> bool:
    """Return whether splitting a text at :func:`_find_safe_boundaries` leaves its token ids unchanged."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or definition["model"].get("dropout")
    )
    spans_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _find_safe_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not alters_text and not spans_boundary


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


class FragmentEncoder:
    """Tokenizer wrapper that caches the ids of distinct text fragments. Output matches whole-text tokenization.

    A few common words make up most of a corpus, so caching is several times faster. Half of the cache is evicted when
    it exceeds ``MEMO_BYTES``. For tokenizers other than plain byte-level BPE, each text is a single fragment.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._may_cut = _supports_fragment_encoding(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer) if self._may_cut else None
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text with ``end_id`` appended."""
        data, offsets = texts_to_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = bytes_to_texts(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return to_list_array(
            np.insert(ids.values.to_numpy(), token_offsets[1:], end_id),
            token_offsets + np.arange(len(token_offsets)),
        )

    def _call_library(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            (
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ),
            _TOKEN_IDS_TYPE,
        )

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        """Tokenize fragments, concatenating them at safe boundaries and splitting the ids back by byte length."""
        if not self._may_cut:
            return self._call_library(fragments)
        data, offsets = texts_to_bytes(fragments)
        is_chunk_start = ~_find_safe_boundaries(data)[offsets]
        is_chunk_start[::_FRAGMENTS_PER_CALL] = True
        ids = self._call_library(bytes_to_texts(data, offsets[is_chunk_start])).values
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._known, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_new = cache_indices < 0
        new_fragments = distinct_fragments.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_fragments))
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenize(new_fragments)]
        )
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            # Keep the older half, since frequent fragments tend to be cached first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return ids


class BroadcastTokenizer:
    """A tokenizer that is read once on the driver and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch], text: str
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices with their token ids, appending ``end_id`` to each text. Runs inside a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its fragment cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = FragmentEncoder(worker_state["definition"])
        for batch in batches:
            for row_slice in iter_text_slices(batch[text], BATCH_BYTES):
                yield batch[row_slice], worker_state["encoder"].encode(
                    batch[text][row_slice], self.end_id
                )
                pa.default_memory_pool().release_unused()


def checksums(tokens: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of token ids, serialised as little-endian unsigned 32-bit integers."""
    values = tokens.values.to_numpy().astype("<u4")
    offsets = tokens.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def token_checksum(tokens: ColumnLike) -> Column:
    """Apply :func:`checksums` to an array column of token ids."""
    return F.arrow_udf(checksums, "bigint")(tokens)
