"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are final. Each remaining bin becomes a single item in the next round, where the residual bins of several groups
are packed together. These rounds operate on lengths only, so they do not shuffle the tokens.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.llm.crowds import salt_hash, number_hot_key_rows
from statloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from statloom.llm.tokens import BroadcastTokenizer, checksums
from statloom.operators.columns import unused_column_prefix
from statloom.operators.joins import join
from statloom.plans.lineage import truncate_lineage, materialise_as_parquet

_CHUNK_SCHEMA = (
    "piece int, start bigint, length bigint, ids_crc32 bigint, tokens array<int>"
)
_PLACEMENT_SCHEMA = (
    "group bigint, item bigint, sequence_id bigint, offset bigint, residual bigint"
)

# A sequence id encodes the round, the group and the bin index, from high bits to low bits.
_GROUP_SHIFT, _ROUND_SHIFT = 26, 56


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of ``capacity`` tokens; only the first chunk may be shorter.

    Output columns: the key, ``piece`` (the zero-based chunk index), its ``start`` in the document, ``length``,
    ``tokens`` and their checksum ``ids_crc32``. A null or empty text yields one chunk containing the end token. Each
    row is chunked independently, regardless of its key.
    """
    texts = documents.select(key, F.col(text).cast("string").alias("text"))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in tokenizer.encode(batches, "text"):
            sizes = np.diff(tokens.offsets.to_numpy().astype(np.int64))
            n_chunks = -(-sizes // capacity)
            doc_indices = lengths_to_segment_ids(n_chunks)
            chunk_indices = concat_ranges(0, n_chunks)
            ends = (
                sizes[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            chunks = to_list_array(tokens.values, lengths_to_offsets(ends - starts))
            metadata_columns = [
                batch.column(0).take(doc_indices),
                chunk_indices.astype(np.int32),
                starts,
                ends - starts,
            ]
            yield pa.record_batch(
                [*metadata_columns, checksums(chunks), chunks], schema.names
            )

    return texts.mapInArrow(chunk_batches, schema)


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in the given order, to the fullest bin it fits in. Return each item's bin and offset."""
    bins, offsets, n_bins = [], [], 0
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    for size in sizes:
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_round(
    items: DataFrame, number: int, capacity: int, full: float, max_residuals: int
) -> DataFrame:
    """Pack each group. For each bin passed to the next round, set ``residual`` on its first item to the bin's load."""

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("size", "descending"), ("rank", "ascending"), ("item", "ascending")]
        )
        sizes = table["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        bin_loads = np.bincount(bins, sizes).astype(np.int64)
        emptiest_bins = np.argsort(bin_loads, kind="stable")[:max_residuals]
        null_mask = np.ones(len(bins), bool)
        null_mask[
            np.unique(bins, return_index=True)[1][
                emptiest_bins[bin_loads[emptiest_bins] < full]
            ]
        ] = False
        sequence_ids = (
            (number << _ROUND_SHIFT)
            + (table["group"].to_numpy() << _GROUP_SHIFT)
            + bins
        )
        placements = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "residual": pa.array(bin_loads[bins], mask=null_mask),
        }
        return pa.table({"group": table["group"], "item": table["item"], **placements})

    return truncate_lineage(
        items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def _compose_placements(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Resolve the final placements of one round's items (``inner``) from those of their bins (``outer``)."""
    bin_placements = outer.selectExpr(
        "item AS sequence_id", "sequence_id AS target", "offset AS shift"
    )
    return inner.join(bin_placements, "sequence_id", "left").selectExpr(
        "item",
        "coalesce(target, sequence_id) AS sequence_id",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    nearly_full: float = 0.99,
    group_items: int = 32_768,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between chunks.

    Each group passes its emptiest bins with a fill ratio below ``nearly_full`` to the next round; its other bins are
    final. At most ``group_items / fan_in`` bins are passed per group, so no round has larger groups than the first.
    Ties are broken by ``keys``, which makes the result independent of the input's partitioning and row order. Duplicate
    rows are all placed, and hot keys are salted across groups. A null ``length`` counts as 0, and a length outside 0 to
    ``capacity`` raises ``ValueError``.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must lie between 2 and group_items.")
    item_col = unused_column_prefix(chunks) + "item"
    size = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    with_ids = chunks.drop("sequence_id", "offset").withColumn(
        item_col, F.monotonically_increasing_id()
    )
    materialised = materialise_as_parquet(with_ids, "pieces")
    n_items, n_invalid = materialised.agg(
        F.count("*"), F.count_if(~size.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces do not fit into {capacity} tokens.")
    n_groups = max(math.ceil(n_items / group_items), 1)
    salted_hash = salt_hash(F.col("lot"), "number")
    hashed = materialised.select(item_col, size, F.xxhash64(*keys, size)).toDF(
        "item", "size", "lot"
    )
    numbered = number_hot_key_rows(hashed, "lot", ["item"], "number")
    items = numbered.select(
        "item",
        "size",
        salted_hash.alias("rank"),
        F.pmod(salted_hash, F.lit(n_groups)).alias("group"),
    )
    rounds = []
    while True:
        rounds.append(
            _pack_round(
                items,
                len(rounds),
                capacity,
                nearly_full * capacity,
                group_items // fan_in,
            )
        )
        if n_groups == 1:
            break
        n_groups = math.ceil(n_groups / fan_in)
        residuals = rounds[-1].filter("residual IS NOT NULL")
        items = residuals.selectExpr(
            "sequence_id", "residual", "0", f"group % {n_groups}"
        ).toDF(*items.columns)
    placements = rounds.pop().select("item", "sequence_id", "offset")
    for previous_round in reversed(rounds):
        placements = _compose_placements(previous_round, placements)
    return join(materialised, placements, {item_col: "item"}).drop(item_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``tokens`` and the chunk ``offsets`` at which attention must be reset."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "tokens"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.tokens) AS tokens", "pieces.offset AS offsets"
    )
