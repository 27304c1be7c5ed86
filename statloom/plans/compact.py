"""Lossless compression for matrices that consist mostly of indicator columns, such as encoded features."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

# Use a standard library type so that executors can pickle it without having this package installed.
CompressedMatrix = SimpleNamespace


def compress_matrix(matrix: np.ndarray) -> CompressedMatrix:
    """Downcast a float matrix to uint8, keeping columns that would lose information at full precision in ``wide``."""
    with np.errstate(invalid="ignore"):
        downcast = matrix.astype(np.uint8)
    wide_indices = np.flatnonzero(
        ((downcast != matrix) | np.signbit(matrix)).any(axis=0)
    )
    return CompressedMatrix(
        n_rows=len(matrix),
        small=downcast,
        places=wide_indices,
        wide=matrix.take(wide_indices, axis=1),
    )


def decompress_matrix(
    compressed: CompressedMatrix, rows: slice | np.ndarray = slice(None)
) -> np.ndarray:
    """Reconstruct the selected ``rows`` of the original matrix (all rows by default)."""
    matrix = compressed.small[rows].astype(compressed.wide.dtype)
    matrix[:, compressed.places] = compressed.wide[rows]
    return matrix
