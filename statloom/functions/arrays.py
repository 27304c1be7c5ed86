"""Helpers for array columns. Indices are 1-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike


def element(array: ColumnLike, index: int) -> Column:
    """Return the element at ``index``, or null if it is out of bounds. Negative indices count from the end."""
    return F.try_element_at(array, F.lit(index))


def slice_inclusive(array: ColumnLike, start: int, end: int) -> Column:
    """Return the elements from ``start`` to ``end`` inclusive, truncated at the end of the array."""
    return F.slice(array, start, max(end - start + 1, 0))


def is_finite_vector(array: ColumnLike, size: int) -> Column:
    """Check that an array has exactly ``size`` elements and that none is null, NaN or infinite."""
    all_finite = F.forall(array, lambda x: F.abs(x) < float("inf"))
    return F.coalesce((F.array_size(array) == size) & all_finite, F.lit(False))
