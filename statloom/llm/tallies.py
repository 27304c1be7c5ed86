"""Corpus-wide aggregation of counts by key, for cases with about as many distinct keys as words.

One Spark row per key would take several times the size of the text. Each task therefore pre-aggregates its counts and
shuffles them as one compressed columnar packet per destination. No task writes to more than ``fan_out`` destinations,
which keeps the packets large. With more shards than that, the counts are combined by tree aggregation, which also
spreads the load of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm.hash_arrays import downcast_unsigned, get_shard_ids
from statloom.llm.ragged import GOLDEN, run_offsets, mix_hash64
from statloom.plans.placement import group_evenly

_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "destination": pa.int32(),
        "n_rows": pa.int64(),
        "widths": pa.binary(),
        "planes": pa.binary(),
    }
)
PACKET_SCHEMA = from_arrow_schema(_PACKET_ARROW_SCHEMA)
MERGE_ROWS = 2_000_000


def hash_keys(keys: Sequence[np.ndarray], hashes: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash per row of unsigned key columns, optionally seeded with the ``hashes`` of prior columns."""
    for column in keys:
        hashes = mix_hash64(column + GOLDEN + hashes)
    return hashes


@dataclass(frozen=True)
class KeyedCounts:
    """A table of unsigned integer key columns and additive count columns."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    def summed(self, order: np.ndarray) -> tuple[KeyedCounts, np.ndarray]:
        """Reorder the rows and sum adjacent rows with equal keys. Return the sums and one source row index for each."""
        keys = [column[order] for column in self.keys]
        starts = run_offsets(*keys)[:-1]
        counts = [
            downcast_unsigned(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in self.counts
        ]
        return KeyedCounts([column[starts] for column in keys], counts), order[starts]


ShardHandler = Callable[[int, KeyedCounts], Iterator[pa.RecordBatch]]


def _merge_counts(partial_counts: list[KeyedCounts]) -> KeyedCounts:
    keys = [
        np.concatenate(columns)
        for columns in zip(*(part.keys for part in partial_counts))
    ]
    counts = [
        np.concatenate(columns)
        for columns in zip(*(part.counts for part in partial_counts))
    ]
    return KeyedCounts(keys, counts).summed(np.argsort(hash_keys(keys)))[0]


def _encode_packet(
    destination: int, keys: list[np.ndarray], counts: list[np.ndarray]
) -> dict:
    """Serialize a packet, delta-encoding the sorted first key and splitting columns into byte planes to compress well."""
    columns = [np.diff(keys[0], prepend=keys[0].dtype.type(0)), *keys[1:], *counts]
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for column in columns:
            for plane in column.view(np.uint8).reshape(len(column), -1).T:
                stream.write(plane.tobytes())
                stream.flush()
    return {
        "destination": destination,
        "n_rows": len(keys[0]),
        "widths": bytes(column.itemsize for column in columns),
        "planes": sink.getvalue().to_pybytes(),
    }


def _decode_packet(packet: dict, n_keys: int) -> KeyedCounts:
    stream = pa.CompressedInputStream(pa.BufferReader(packet["planes"]), "zstd")
    n_rows = packet["n_rows"]
    column_planes = (
        np.frombuffer(stream.read(width * n_rows), np.uint8).reshape(width, n_rows)
        for width in packet["widths"]
    )
    columns = [
        np.ascontiguousarray(planes.T).view(f"u{len(planes)}").ravel()
        for planes in column_planes
    ]
    columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype)
    return KeyedCounts(columns[:n_keys], columns[n_keys:])


def _merge_packets(
    batches: Iterable[pa.RecordBatch], n_keys: int, n_counts: int
) -> KeyedCounts:
    empty_column = np.zeros(0, np.uint8)
    partial_counts = [KeyedCounts([empty_column] * n_keys, [empty_column] * n_counts)]
    n_unmerged_rows = 0
    for batch in batches:
        for packet in batch.drop_null().to_pylist():
            partial_counts.append(_decode_packet(packet, n_keys))
            n_unmerged_rows += packet["n_rows"]
            if n_unmerged_rows > MERGE_ROWS:
                partial_counts = [_merge_counts(partial_counts)]
                n_unmerged_rows = 0
    return _merge_counts(partial_counts)


@dataclass(frozen=True)
class CountShuffle:
    """A shuffle that hash-partitions counts by key into ``n_shards`` shards."""

    n_shards: int
    fan_out: int = 256

    def _spans(self) -> list[int]:
        """Return, for each hop, the number of shards that a single branch covers after that hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def send(
        self, sender_id: int, keyed_counts: KeyedCounts, hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Encode counts as :data:`PACKET_SCHEMA` rows inside a task. ``sender_id`` spreads them across the tree."""
        if not len(keyed_counts):
            return
        span = self._spans()[hop]
        hashes = hash_keys(keyed_counts.keys)
        branches = downcast_unsigned(
            get_shard_ids(hashes, self.n_shards).astype(np.int64) // span
        )
        # Sort by branch, then by first key, then by as many hash bits as fit, so that equal keys are adjacent.
        key_bits = max(int(keyed_counts.keys[0].max()).bit_length(), 1)
        order = np.argsort(
            (keyed_counts.keys[0].astype(np.uint64) << (64 - key_bits))
            | (hashes >> (key_bits - 1) >> 1)
        )
        keyed_counts, row_indices = keyed_counts.summed(
            order[np.argsort(branches[order], kind="stable")]
        )
        branch_offsets = run_offsets(branches[row_indices]).tolist()
        packets = [
            _encode_packet(
                int(branches[row_indices[start]]) * span + sender_id % span,
                [column[start:end] for column in keyed_counts.keys],
                [column[start:end] for column in keyed_counts.counts],
            )
            for start, end in zip(branch_offsets, branch_offsets[1:])
        ]
        yield pa.RecordBatch.from_pylist(packets, _PACKET_ARROW_SCHEMA)

    def receive(
        self,
        packets_df: DataFrame,
        n_keys: int,
        n_counts: int,
        handler: ShardHandler,
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Apply ``handler`` to the id and aggregated counts of every shard, including empty ones, and return its rows."""

        def aggregate_by_destination(
            df: DataFrame, func: ShardHandler, output_schema: str
        ) -> DataFrame:
            def process_group(
                key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                yield from func(
                    key[0].as_py(), _merge_packets(batches, n_keys, n_counts)
                )

            return group_evenly(df, "destination", self.n_shards).applyInArrow(
                process_group, output_schema
            )

        for hop in range(1, len(self._spans())):
            packets_df = aggregate_by_destination(
                packets_df, partial(self.send, hop=hop), PACKET_SCHEMA
            )
        all_shards_df = packets_df.sparkSession.range(
            self.n_shards, numPartitions=1
        ).selectExpr("int(id) AS destination")
        return aggregate_by_destination(
            packets_df.unionByName(all_shards_df, allowMissingColumns=True),
            handler,
            schema,
        )
