"""Exact substring deduplication: remove all but the first occurrence of each word n-gram, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the data is sharded by content:

1. A window's *anchor* (its minimizer) is the smallest hash of the short phrases it contains, so equal windows have
   equal anchors. Adjacent windows with the same anchor form a *passage*. Anchors are counted, and passages whose anchor
   occurs only once are not shuffled.
2. The remaining passages are partitioned by anchor. Each shard indexes its distinct passages in corpus order, queries
   the index with all its passages, and emits the spans whose matching statistics reach the window length.
3. Hot anchors are salted across several shards. The few of their windows that have no earlier match in their shard are
   repartitioned by the hash of the whole window and searched again.

Hashes only determine where words are compared, so collisions do not affect what is removed. Documents are shuffled
once, into blocks, and each word is addressed by its block and its position in that block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.crowds import salt_hash, number_hot_key_rows
from statloom.llm.fm_index import FMIndex
from statloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix_hash64,
    sliding_hashes,
)
from statloom.llm.words import (
    MEGABYTE,
    WordBatch,
    estimate_num_blocks,
    iter_text_slices,
)
from statloom.plans.placement import group_evenly

SHARD_BYTES = 2 * MEGABYTE
MAX_PASSAGE_WINDOWS = 32

# A span covers words ``start:end`` of a block. If ``words`` is set, it is a passage that still has to be searched;
# otherwise it is a confirmed duplicate. ``is_dealt`` flags passages whose anchor is salted across several shards.
_SPAN_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "document": pa.int64(),
        "block": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_dealt": pa.bool_(),
        "words": pa.binary(),
    }
)
_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def _spans(n: int, **columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n, field.type)) for field in _SPAN_SCHEMA],
        schema=_SPAN_SCHEMA,
    )


def _extract_passages(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's anchor, start and end positions, and whether the anchor recurs within the passage."""
    n_windows = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    phrase_length = max(2 * window // 5, 1)
    phrase_hashes = sliding_hashes(words.hashes(), phrase_length).view(np.int64)
    n_positions = max(len(words) - window + 1, 0)
    min_hashes = phrase_hashes[:n_positions].copy()
    for shift in range(1, window - phrase_length + 1):
        np.minimum(
            min_hashes, phrase_hashes[shift : shift + n_positions], out=min_hashes
        )
    anchors = min_hashes[starts]
    runs = run_offsets(anchors, lengths_to_segment_ids(n_windows))
    n_passages = -(-np.diff(runs) // MAX_PASSAGE_WINDOWS)
    first_windows = (
        np.repeat(runs[:-1], n_passages)
        + concat_ranges(0, n_passages) * MAX_PASSAGE_WINDOWS
    )
    last_windows = np.append(first_windows, len(starts))[1:] - 1
    # If the anchor phrase slides out of a window and the next window has the same anchor, it must occur twice.
    n_anchor_exits = lengths_to_offsets(phrase_hashes[starts] == anchors)
    return (
        anchors[first_windows],
        starts[first_windows],
        starts[last_windows] + window,
        n_anchor_exits[last_windows] > n_anchor_exits[first_windows],
    )


def _search_shard(
    passages: pa.RecordBatch, n_carried: int, window: int
) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """Return batches of duplicate spans and unresolved windows, and the row indices of the indexed passages.

    The first ``n_carried`` passages are carried over from the previous batch, so they are indexed but not searched.
    """
    order = np.lexsort(
        [passages[name].to_numpy() for name in ("start", "block", "document")]
    )
    passages = passages.take(order)
    words = WordBatch(passages["words"])
    symbols = words.codes().astype(np.int64) + 1
    is_indexed = np.zeros(len(passages), bool)
    is_indexed[
        np.unique(
            passages["words"].dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
    ] = True
    index = FMIndex(
        np.insert(
            symbols[np.repeat(is_indexed, words.counts)],
            np.cumsum(words.counts[is_indexed]),
            0,
        )
    )

    # Run one backward search per window, from its end. Anything indexed before that position is earlier in the corpus.
    n_windows = np.where(order >= n_carried, words.counts - window + 1, 0)
    passage_ids = lengths_to_segment_ids(n_windows)
    relative_ends = concat_ranges(window, n_windows)
    starts = words.offsets[passage_ids]
    index_limits = (
        lengths_to_offsets((words.counts + 1) * is_indexed)[passage_ids] + relative_ends
    )

    def has_earlier_match(
        window_ids: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        query_ends = (starts + relative_ends)[window_ids]
        return (
            index.matching_statistics(
                symbols, query_ends - lengths, query_ends, index_limits[window_ids]
            )
            == lengths
        )

    # If a whole passage matches, all its windows are duplicates and need no individual search.
    last_windows = np.flatnonzero(relative_ends == words.counts[passage_ids])
    is_duplicate = np.repeat(
        has_earlier_match(last_windows, relative_ends[last_windows]),
        n_windows[passage_ids[last_windows]],
    )
    remaining_windows = np.flatnonzero(~is_duplicate)
    is_duplicate[remaining_windows] = has_earlier_match(remaining_windows, window)

    def build_spans(
        first_ids: np.ndarray, last_ids: np.ndarray, **columns: np.ndarray | list
    ) -> pa.RecordBatch:
        source_columns = {
            name: passages[name].take(passage_ids[first_ids])
            for name in ("document", "block")
        }
        return _spans(
            len(first_ids),
            start=ends[first_ids] - window,
            end=ends[last_ids],
            **source_columns,
            **columns,
        )

    ends = passages["start"].to_numpy()[passage_ids] + relative_ends
    runs = run_offsets(passage_ids, is_duplicate)
    first_ids = runs[:-1][is_duplicate[runs[:-1]]]
    last_ids = runs[1:][is_duplicate[runs[:-1]]] - 1
    # Confirmed duplicates pass through later stages unchanged, so any well-distributed shard key will do.
    span_batches = [
        build_spans(
            first_ids,
            last_ids,
            shard=ends[last_ids]
            ^ passages["document"].to_numpy()[passage_ids[last_ids]],
        )
    ]
    is_salted = passages["is_dealt"].fill_null(False).to_numpy(zero_copy_only=False)
    if len(unresolved := np.flatnonzero(~is_duplicate & is_salted[passage_ids])):
        window_starts = (starts + relative_ends)[unresolved] - window
        shards = sliding_hashes(words.hashes(), window).view(np.int64)[window_starts]
        span_batches.append(
            build_spans(
                unresolved,
                unresolved,
                shard=shards,
                words=list(words.phrases(window_starts, window_starts + window)),
            )
        )
    return span_batches, order[is_indexed]


def _search_passages(spans_df: DataFrame, window: int) -> DataFrame:
    """Replace passages with their duplicate spans and unresolved windows. Small shards are batched into one index."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = _spans(0)
        for batch in batches:
            batch = batch.cast(_SPAN_SCHEMA)
            yield batch.filter(batch["words"].is_null())
            pending = batch.filter(batch["words"].is_valid())
            for batch_slice in iter_text_slices(pending["words"], SHARD_BYTES):
                passages = pa.concat_batches([carryover, pending[batch_slice]])
                span_batches, indexed_rows = _search_shard(
                    passages, len(carryover), window
                )
                yield from span_batches
                # The last shard may continue in the next slice, so carry its distinct passages into the next index.
                shards = passages["shard"].to_numpy()
                carryover = passages.take(
                    indexed_rows[shards[indexed_rows] == shards[-1]]
                )

    sorted_df = spans_df.repartition("shard").sortWithinPartitions(
        "shard", "document", "block", "start"
    )
    return sorted_df.mapInArrow(search_partition, from_arrow_schema(_SPAN_SCHEMA))


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Array]:
    """Return the texts with the given word spans removed, plus the columns :func:`remove_duplicate_substrings` adds."""
    words = WordBatch(texts)
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, minlength=len(words) + 1
    )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    doc_indices = lengths_to_segment_ids(words.counts)
    runs = run_offsets(doc_indices, is_removed)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    doc_offsets = words.offsets[doc_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    return [
        pc.if_else(
            texts.is_null(), texts, words.texts_without(is_removed).cast(texts.type)
        ),
        pa.array(words.counts),
        pa.array(np.diff(lengths_to_offsets(is_removed)[words.offsets])),
        to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
    ]


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 * MEGABYTE,
    crowd: int = 2_000,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs earlier, ordered by integer key and position.

    Duplicates are detected on the original input. Each word is removed with its trailing whitespace and everything else
    is preserved, so null texts and texts without duplicates are returned unchanged. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (ranges of word positions).

    Rows that share a key are treated as separate documents in a deterministic order, so only one of several duplicate
    rows keeps its text, and hot keys are salted across blocks. Null keys sort last. Hot anchors are salted across one
    shard per ``crowd`` passages.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    documents = documents.drop(*added_schema.names).withColumn(
        text, F.col(text).cast("string")
    )
    # Rename all columns to their positions to avoid name collisions.
    renamed_df = documents.toDF(*map(str, range(len(documents.columns))))
    key, text = (str(documents.columns.index(name)) for name in (key, text))
    n_blocks = estimate_num_blocks(renamed_df, text, block_bytes)
    group_by_block = partial(group_evenly, number="block", n_groups=n_blocks)
    block_id = (
        F.pmod(salt_hash(F.xxhash64(key, text), "number"), F.lit(n_blocks))
        .cast("int")
        .alias("block")
    )
    blocks = group_by_block(
        number_hot_key_rows(renamed_df, key, [F.xxhash64(text)], "number").select(
            *renamed_df.columns, block_id
        )
    )
    output_schema = StructType([*renamed_df.schema, *added_schema])

    def sort_block(rows: pa.Table) -> tuple[pa.Table, pa.Array]:
        rows = rows.sort_by([(key, "ascending"), (text, "ascending")])
        return rows, rows[text].combine_chunks()

    def count_anchors(rows: pa.Table) -> pa.Table:
        anchors, _, _, is_recurring = _extract_passages(
            WordBatch(rows[text].combine_chunks()), window
        )
        anchors, counts = np.unique(
            np.concatenate([anchors, anchors[is_recurring]]), return_counts=True
        )
        return pa.table(
            {
                "anchor": anchors,
                "block": pa.repeat(rows["block"][0], len(anchors)),
                "n": counts,
            }
        )

    def extract_candidate_passages(
        rows: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        rows, texts = sort_block(rows)
        words = WordBatch(texts)
        block_index = rows["block"][0].as_py()
        anchors, starts, ends, _ = _extract_passages(words, window)
        counts = (
            repeated_anchors["n"]
            .take(pc.index_in(anchors, value_set=repeated_anchors["anchor"]))
            .fill_null(0)
            .to_numpy()
        )
        anchors, starts, ends, counts = (
            values[counts > 0] for values in (anchors, starts, ends, counts)
        )
        n_shards = -(-counts // crowd)
        keys = rows[key].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        passages = _spans(
            len(anchors),
            shard=anchors
            + mix_hash64((block_index << 32) + starts).view(np.int64) % n_shards,
            document=keys[np.searchsorted(words.offsets, starts, "right") - 1],
            block=np.full(len(anchors), block_index),
            start=starts,
            end=ends,
            is_dealt=n_shards > 1,
            words=list(words.phrases(starts, ends)),
        )
        return pa.Table.from_batches([passages])

    def deduplicate_block(rows: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
        rows, texts = sort_block(rows)
        cleaned_texts, *added_columns = _remove_spans(
            texts,
            duplicate_spans["start"].to_numpy(),
            duplicate_spans["end"].to_numpy(),
        )
        document_columns = [
            cleaned_texts if name == text else rows[name]
            for name in rows.column_names
            if name != "block"
        ]
        return pa.table([*document_columns, *added_columns], output_schema.names)

    # Counts are pre-aggregated, so even a hot anchor has at most one row per block.
    anchor_counts_df = blocks.applyInArrow(
        count_anchors, "anchor bigint, block int, n bigint"
    )
    repeated_anchors_df = anchor_counts_df.withColumn(
        "n", F.sum("n").over(Window.partitionBy("anchor"))
    ).filter("n > 1")
    passages_df = blocks.cogroup(group_by_block(repeated_anchors_df)).applyInArrow(
        extract_candidate_passages, from_arrow_schema(_SPAN_SCHEMA)
    )
    duplicate_spans_df = _search_passages(
        _search_passages(passages_df, window), window
    ).select("block", "start", "end")
    return (
        blocks.cogroup(group_by_block(duplicate_spans_df))
        .applyInArrow(deduplicate_block, output_schema)
        .toDF(*documents.columns, *added_schema.names)
    )
