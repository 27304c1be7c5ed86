"""Serialise numeric data as binary values, which Spark copies in bulk instead of converting element by element."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_binary_array(values: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Split the bytes of ``values`` into an Arrow binary array whose elements end at ``end_offsets``."""
    offsets = pa.array(np.append(0, end_offsets), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def flatten_binary_array(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the start offset of each element."""
    combined = cells.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(
        combined.buffers()[1], np.int64, len(combined) + 1, 8 * combined.offset
    )
    return (
        np.frombuffer(combined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets[:-1] - offsets[0],
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a float64 matrix as one binary value.

    The layout is a bitmap of the ones, a bitmap of the values other than 0 and 1, and then those values.
    """
    is_one = matrix == 1
    is_other = ~is_one & (matrix.view(np.uint64) != 0)
    bitmaps = np.packbits(np.hstack([is_one, is_other]), axis=1)
    row_sizes = bitmaps.shape[1] + 8 * is_other.sum(axis=1)
    data = np.empty(row_sizes.sum(), np.uint8)
    end_offsets = row_sizes.cumsum()
    is_bitmap = _bitmap_byte_mask(end_offsets - row_sizes, matrix.shape[1], len(data))
    data[is_bitmap], data[~is_bitmap] = bitmaps.ravel(), matrix[is_other].view(np.uint8)
    return to_binary_array(data, end_offsets)


def unpack_rows(cells: pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Decode the output of :func:`pack_rows` into a matrix with ``n_cols`` columns."""
    data, starts = flatten_binary_array(cells)
    is_bitmap = _bitmap_byte_mask(starts, n_cols, len(data))
    bitmaps = np.unpackbits(
        data[is_bitmap].reshape(len(starts), -1), axis=1, count=2 * n_cols
    ).view(bool)
    matrix = bitmaps[:, :n_cols].astype(np.float64)
    matrix[bitmaps[:, n_cols:]] = data[~is_bitmap].view(np.float64)
    return matrix


def _bitmap_byte_mask(starts: np.ndarray, n_cols: int, n_bytes: int) -> np.ndarray:
    is_bitmap = np.zeros(n_bytes, bool)
    is_bitmap[starts[:, None] + np.arange(-(-2 * n_cols // 8))] = True
    return is_bitmap
