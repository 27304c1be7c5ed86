"""Read-only maps from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map.

The top bits of a hash select the shard, and the low 48 bits are its key within the shard: 16 select a directory bucket
and 32 are stored. With a million keys per shard, the false positive rate is about four in a billion. Most rows of
counts are duplicates, so they are dictionary-encoded: an entry stores only a row id and takes five or six bytes in total.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from statloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    mix_hash64,
)
from statloom.sources.files import qualify_path

_N_BUCKETS = 1 << 16


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash."""
    return downcast_unsigned(((mix_hash64(hashes) >> 32) * np.uint64(n_shards)) >> 32)


def _get_bucket_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint16).astype(np.intp)


def _factorize_rows(
    columns: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's index among the distinct rows, and the distinct rows as columns."""
    row_ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = pa.array(column).dictionary_encode()
        encoded_pairs = pa.array(
            row_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        ).dictionary_encode()
        row_ids = encoded_pairs.indices.to_numpy().astype(np.int64)
    distinct_idx = np.zeros(row_ids.max(initial=-1) + 1, np.int64)
    distinct_idx[row_ids] = np.arange(len(row_ids))
    return downcast_unsigned(row_ids), [
        downcast_unsigned(column[distinct_idx]) for column in columns
    ]


class Shard:
    """A memory-mapped shard file. Entry ``i`` maps to row ``numbers[i]`` of ``columns``."""

    def __init__(self, path: str) -> None:
        with pa.memory_map(path) as file:
            arrays = pa.ipc.open_file(file).get_batch(0).columns
        self._directory, self._keys, self.numbers, *self.columns = (
            array.values.to_numpy() for array in arrays
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that are present and their row ids, using a vectorized binary search."""
        if not len(self._keys):
            return np.zeros(0, np.intp), self.numbers
        buckets = _get_bucket_ids(hashes)
        keys = hashes.astype(np.uint32)
        starts = self._directory[buckets].astype(np.intp)
        ends = self._directory[buckets + 1].astype(np.intp)
        positions, last_positions = starts - 1, ends - 1
        for power in reversed(range(int((ends - starts).max()).bit_length())):
            probes = np.minimum(positions + (1 << power), last_positions)
            positions += (probes - positions) * (self._keys.take(probes) <= keys)
        hit_idx = np.flatnonzero(
            (positions >= starts) & (self._keys.take(positions) == keys)
        )
        return hit_idx, self.numbers.take(positions[hit_idx])


@dataclass(frozen=True)
class HashArrays:
    """A folder of named tables with ``n_shards`` files each.

    Files in a mounted folder are memory-mapped in place, so all workers on a machine share their pages. For any other
    filesystem, call :meth:`distribute` to have Spark fetch a copy to each executor.
    """

    folder: str
    n_shards: int
    is_mounted: bool

    @classmethod
    def at(cls, spark: SparkSession, folder: str, n_shards: int) -> HashArrays:
        """Create a handle to the tables in ``folder``, resolving the path as the session's readers would."""
        uri = qualify_path(spark, folder)
        return cls(uri.removeprefix("file:"), n_shards, uri.startswith("file:"))

    def write(
        self,
        table: str,
        shard_id: int,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
    ) -> None:
        """Write one shard atomically, so task retries are safe."""
        order = np.argsort(hashes << 16)
        row_ids, distinct_columns = _factorize_rows(
            [column[order] for column in columns]
        )
        directory = downcast_unsigned(
            lengths_to_offsets(
                np.bincount(_get_bucket_ids(hashes), minlength=_N_BUCKETS)
            )
        )
        arrays = [
            directory,
            hashes[order].astype(np.uint32),
            row_ids,
            *distinct_columns,
        ]
        batch = pa.record_batch(
            {
                str(i): to_list_array(array, [0, len(array)])
                for i, array in enumerate(arrays)
            }
        )
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        temp_path = f"{root}/draft-{uuid.uuid4().hex}"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{root}/{table}-{shard_id}.arrow")

    def distribute(self, spark: SparkSession) -> None:
        """Make the finished tables available to :meth:`open` on every executor."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def open(self, table: str, shard_id: int) -> Shard:
        """Memory-map one shard."""
        folder = (
            self.folder
            if self.is_mounted
            else SparkFiles.get(posixpath.basename(self.folder))
        )
        return Shard(f"{folder}/{table}-{shard_id}.arrow")

    def lookup(self, table: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's row id and the rows of counts as columns. Missing hashes map to row 0, which is all zeros."""
        shard_ids = get_shard_ids(hashes, self.n_shards)
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order]).tolist()
        hashes = hashes[order]
        sorted_row_ids = np.zeros(len(order), np.int32)
        parts, n_rows = [], 1
        for start, end in zip(offsets, offsets[1:]):
            shard = self.open(table, shard_ids[order[start]])
            hit_idx, shard_row_ids = shard.find(hashes[start:end])
            columns = shard.columns
            if len(shard_row_ids) < len(columns[0]):
                columns, shard_row_ids = [
                    column.take(shard_row_ids) for column in columns
                ], np.arange(len(shard_row_ids))
            sorted_row_ids[start + hit_idx] = shard_row_ids.astype(np.int32) + n_rows
            parts.append(np.array(columns, np.int64))
            n_rows += len(columns[0])
        row_ids = np.empty(len(order), np.int32)
        row_ids[order] = sorted_row_ids
        return row_ids, np.pad(np.hstack(parts), [(0, 0), (1, 0)])

    def counts(self, table: str, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each hash as an array of shape ``(n_columns, n_hashes)``."""
        row_ids, columns = self.lookup(table, hashes)
        return columns.take(row_ids, axis=1)
