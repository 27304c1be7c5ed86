"""Distributed aggregation of numeric rows: tasks summarise blocks with NumPy and only the merged summary is collected.

A summary is an array, a number or a tuple of them. Its size depends on the model, never on the number of rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.plans.compact import CompressedMatrix, compress_matrix, decompress_matrix
from statloom.plans.lineage import truncate_lineage

MERGE_FAN_IN = 32
MAX_BLOCK_ROWS = 50_000
MIN_BLOCKS = 8
BLOCKS_PER_BUNDLE = 10
BATCH_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_SCHEMA = "block binary"
_PARTIALS_SCHEMA = "slot int, summary binary"

SummariseFn = Callable[[np.ndarray], Any]
MergeFn = Callable[[Any, Any], Any]


def as_matrix(*columns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack numeric columns and fixed-length list columns horizontally into a float64 matrix."""
    parts = []
    for column in columns:
        values = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        width = 1
        if pa.types.is_list(values.type):
            values = values.flatten()
            width = len(values) // max(len(column), 1)
        parts.append(values.to_numpy(zero_copy_only=False).reshape(len(column), width))
    return np.hstack(parts, dtype=np.float64)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def serialise(value: Any) -> bytes:
    """Pickle NumPy data into a single binary value, which Spark shuffles and caches as opaque bytes."""
    return pickle.dumps(value, protocol=pickle.HIGHEST_PROTOCOL)


def deserialise_cells(cells: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Deserialise each value of a binary column produced by :func:`serialise`."""
    return (pickle.loads(cell.as_buffer()) for cell in cells)


def add(left: Any, right: Any) -> Any:
    """Sum two summaries of the same shape."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


def summarise_rows(df: DataFrame, summarise: SummariseFn, merge: MergeFn = add) -> Any:
    """Aggregate all columns of ``df`` as a matrix in a single pass. Return ``None`` if ``df`` is empty."""
    partials = _summarise_partitions(
        _assemble_array_column(df),
        lambda batch: [as_matrix(*batch.columns)],
        summarise,
        merge,
    )
    return _collect_and_merge(
        _merge_groups(partials, F.col("slot") % MERGE_FAN_IN, merge), merge
    )


def merge_partials(partials: DataFrame, n_slots: int, merge: MergeFn = add) -> Any:
    """Tree-reduce one serialised ``summary`` per ``slot`` index in a deterministic order and collect the result."""
    while n_slots > MERGE_FAN_IN:
        n_slots = math.ceil(n_slots / MERGE_FAN_IN)
        partials = _merge_groups(partials, F.col("slot") % n_slots, merge)
    return _collect_and_merge(partials, merge)


class CachedBlocks:
    """Cached NumPy blocks for iterative models that scan the same rows many times.

    Matrices of mostly indicator columns are cached and sent to Python compressed, then decompressed one at a time. A
    lost block is recomputed from its lineage. Use as a context manager to unpersist the blocks on exit.
    """

    def __init__(self, blocks_df: DataFrame, n_partitions: int) -> None:
        self._blocks = blocks_df
        self._n_partitions = n_partitions

    @staticmethod
    def where_they_lie(df: DataFrame) -> CachedBlocks:
        """Cache all columns as matrices without a shuffle. Suits sums, though rounding depends on the partitioning."""
        blocks_df = _assemble_array_column(df).mapInArrow(
            _serialise_batches, _BLOCK_SCHEMA
        )
        n_partitions = blocks_df.rdd.getNumPartitions()
        return CachedBlocks(blocks_df.persist(), n_partitions)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def summarise(self, summarise: SummariseFn, merge: MergeFn = add) -> Any:
        """Aggregate the blocks in a single pass. Return ``None`` if there are no rows."""
        partials = _summarise_partitions(self._blocks, _unpack_blocks, summarise, merge)
        with _limit_arrow_batch_size(partials.sparkSession):
            return merge_partials(partials, self._n_partitions, merge)

    def converted(
        self, convert: Callable[[Any], Any], stored: bool = False
    ) -> CachedBlocks:
        """Apply ``convert`` to each block and cache the result. In a loop, set ``stored`` to truncate the lineage."""
        blocks_df = self.transform(
            lambda block: [_block_to_batch(convert(block))], _BLOCK_SCHEMA
        )
        return CachedBlocks(
            truncate_lineage(blocks_df) if stored else blocks_df.persist(),
            self._n_partitions,
        )

    def transform(
        self, to_batches: Callable[[np.ndarray], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``to_batches`` to each block and return the resulting rows as a DataFrame."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _unpack_blocks(batch):
                    yield from to_batches(block)

        return self._blocks.mapInArrow(transform_partition, schema)


class RowBlocks(CachedBlocks):
    """Numeric rows hash-partitioned by the unique ``key`` into at least ``MIN_BLOCKS`` blocks, each sorted by that key.

    Blocks are balanced regardless of data skew, each is a random sample of the rows, and the summation order is the
    same on any cluster and for any input partitioning.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[Column | str],
        n_rows: int | None = None,
    ) -> None:
        self.n_rows = df.count() if n_rows is None else n_rows
        self.n_blocks = max(math.ceil(self.n_rows / MAX_BLOCK_ROWS), MIN_BLOCKS)
        partitioned_df = (
            df.repartition(self.n_blocks, key)
            .sortWithinPartitions(key)
            .select(*columns)
        )
        super().__init__(
            _assemble_array_column(partitioned_df)
            .mapInArrow(_serialise_partition, _BLOCK_SCHEMA)
            .persist(),
            self.n_blocks,
        )

    def bundled(self, convert: Callable[[Any], Any]) -> BlockBundles:
        """Like :meth:`converted`, but with several blocks to a task where there are more of them than cores."""
        cores = self._blocks.sparkSession.sparkContext.defaultParallelism
        n_tasks = cores * math.ceil(self.n_blocks / (cores * BLOCKS_PER_BUNDLE))

        def convert_with_slot(block: Any) -> Iterator[pa.RecordBatch]:
            slot = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield _block_to_batch(convert(block)).append_column("slot", slot)

        blocks_df = self.transform(convert_with_slot, f"{_BLOCK_SCHEMA}, slot int")
        if n_tasks < self.n_blocks:
            blocks_df = blocks_df.repartitionById(n_tasks, "slot")
        return BlockBundles(blocks_df.persist(), self.n_blocks)


class BlockBundles(CachedBlocks):
    """Blocks grouped into shared tasks. Each keeps its slot index, so sums do not depend on the grouping."""

    def summarise(self, summarise: SummariseFn, merge: MergeFn = add) -> Any:
        """Aggregate the blocks in a single pass. Return ``None`` if there are no rows."""
        return self.summarise_together(lambda blocks: map(summarise, blocks), merge)

    def summarise_together(
        self, summarise: Callable[[list], Iterable], merge: MergeFn = add
    ) -> Any:
        """Aggregate in a single pass; ``summarise`` takes all of a task's blocks and returns one summary per block."""

        def summarise_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slots, blocks = [], []
            for batch in batches:
                slots += batch["slot"].to_pylist()
                blocks += _unpack_blocks(batch)
            for slot, summary in zip(
                slots, summarise(blocks) if blocks else (), strict=True
            ):
                yield pa.record_batch(_partial_row(slot, summary))

        with _limit_arrow_batch_size(self._blocks.sparkSession):
            return merge_partials(
                self._blocks.mapInArrow(summarise_bundle, _PARTIALS_SCHEMA),
                self._n_partitions,
                merge,
            )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, if unset, so Spark does not send Python a whole partition at once."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_KEY)


def _assemble_array_column(df: DataFrame) -> DataFrame:
    """Combine all columns into one array of doubles, which transfers to Python over twice as fast as separate ones."""
    array_exprs = [
        (
            f"CAST(_{index} AS array<double>)"
            if dtype.startswith("array")
            else f"array(double(_{index}))"
        )
        for index, (_, dtype) in enumerate(df.dtypes)
    ]
    return df.toDF(*(f"_{index}" for index in range(len(array_exprs)))).selectExpr(
        f"concat({', '.join(array_exprs)}) AS numbers"
    )


def _block_to_batch(block: Any) -> pa.RecordBatch:
    return pa.record_batch({"block": [serialise(block)]})


def _matrix_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    compressed = compress_matrix(matrix)
    return _block_to_batch(
        compressed if 2 * len(compressed.places) < matrix.shape[1] else matrix
    )


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[Any]:
    return (
        decompress_matrix(block) if isinstance(block, CompressedMatrix) else block
        for block in deserialise_cells(batch.column(0))
    )


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_matrix_to_batch(as_matrix(*batch.columns)) for batch in batches)


def _serialise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = [as_matrix(*batch.columns) for batch in batches]
    if matrices:
        yield _matrix_to_batch(np.vstack(matrices))


def _partial_row(slot: int, summary: Any) -> dict[str, pa.Array]:
    return {
        "slot": pa.array([slot], pa.int32()),
        "summary": pa.array([serialise(summary)]),
    }


def _summarise_partitions(
    df: DataFrame, to_matrices: Callable, summarise: SummariseFn, merge: MergeFn
) -> DataFrame:
    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarise(matrix) for batch in batches for matrix in to_matrices(batch)
        )
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                _partial_row(
                    TaskContext.get().partitionId(), reduce(merge, summaries, first)
                )
            )

    return df.mapInArrow(summarise_partition, _PARTIALS_SCHEMA)


def _merge_groups(partials: DataFrame, group: Column, merge: MergeFn) -> DataFrame:
    def merge_group(table: pa.Table) -> pa.Table:
        merged = reduce(merge, deserialise_cells(table.sort_by("slot")["summary"]))
        return pa.table(_partial_row(table["group"][0].as_py(), merged))

    return (
        partials.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(merge_group, _PARTIALS_SCHEMA)
    )


def _collect_and_merge(partials: DataFrame, merge: MergeFn) -> Any:
    summaries = [
        pickle.loads(row.summary)
        for row in sorted(partials.collect(), key=lambda row: row.slot)
    ]
    return reduce(merge, summaries) if summaries else None
