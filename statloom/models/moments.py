"""Column means and centred cross-products: the sufficient statistics for least squares, ridge, lasso and PCA."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.plans.passes import MergeFn, RowBlocks, SummariseFn, summarise_rows


@dataclass(frozen=True)
class Moments:
    """Row count, column means and ``scatter`` matrix (the sums of centred cross-products)."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], rows: np.ndarray) -> Moments:
        """Compute the moments of a matrix. Constant columns have a scatter of exactly 0."""
        if not len(rows):
            return cls(
                tuple(names),
                0,
                np.zeros(len(names)),
                np.zeros((len(names), len(names))),
            )
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        return cls(tuple(names), len(rows), rows[0] + offset, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.names, n, self.mean + delta * (other.n / n), scatter)

    def select(self, names: Sequence[str]) -> Moments:
        """Return the moments of a subset of columns, in the given order."""
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviations for standardisation. Constant columns have a scale of 1."""
        stddevs = np.sqrt(np.diag(self.scatter) / max(self.n, 1))
        return np.where(stddevs > 0, stddevs, 1.0)


def _aggregate_moments(
    names: tuple[str, ...],
    n_parts: int,
    run_pass: Callable[[SummariseFn, MergeFn], Any],
) -> list[Moments]:
    """Aggregate moments per part in one pass over matrices whose first column is the part index."""

    def to_tuple(moments: Moments) -> tuple:
        return moments.n, moments.mean, moments.scatter

    def summarise(rows: np.ndarray) -> list[tuple]:
        return [
            to_tuple(Moments.of(names, rows[rows[:, 0] == part_idx, 1:]))
            for part_idx in range(n_parts)
        ]

    def merge(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [
            to_tuple(Moments(names, *a) + Moments(names, *b))
            for a, b in zip(left, right)
        ]

    return [
        Moments(names, *stats)
        for stats in run_pass(summarise, merge)
        or summarise(np.empty((0, len(names) + 1)))
    ]


def compute_moments_by_part(
    df: DataFrame, columns: Sequence[str], part: Column, n_parts: int
) -> list[Moments]:
    """Compute moments for each value of ``part`` from 0 to ``n_parts - 1`` in a single pass.

    The columns must have no missing values.
    """
    return _aggregate_moments(
        tuple(columns), n_parts, partial(summarise_rows, df.select(part, *columns))
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments in a single pass. The columns must have no missing values."""
    return compute_moments_by_part(df, columns, F.lit(0), 1)[0]


def compute_reproducible_moments(
    df: DataFrame, key: str, columns: Sequence[str]
) -> Moments:
    """Compute moments that are bitwise identical for any input partitioning, at the cost of a shuffle.

    Use this instead of :func:`compute_moments` to scale inputs for methods that amplify rounding error, such as t-SNE.
    """
    with RowBlocks(df, key, [F.lit(0), *columns]) as blocks:
        return _aggregate_moments(tuple(columns), 1, blocks.summarise)[0]


def pseudo_inverse(
    matrix: np.ndarray, tolerance: float = 1e-11
) -> tuple[np.ndarray, int]:
    """Return a generalised inverse and the rank of a positive semi-definite matrix, robust to column scaling."""
    diagonal = np.diag(matrix)
    inv_scale = np.divide(
        1, np.sqrt(np.abs(diagonal)), out=np.zeros(len(matrix)), where=diagonal > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * inv_scale[:, None] * inv_scale)
    is_nonzero = eigenvalues > tolerance * eigenvalues.max(initial=0)
    basis = eigenvectors[:, is_nonzero] * inv_scale[:, None]
    return basis / eigenvalues[is_nonzero] @ basis.T, int(is_nonzero.sum())
