"""Locality-sensitive filters for unit vectors: spherical caps centred on the codewords of a random product code.

The space is randomly rotated and split into blocks, each with a small codebook of random directions. A filter combines
one direction from every block, so there are exponentially many filters, yet a vector's dot product with any of them is
a sum of a few entries from a small lookup table. A pruned search can therefore list all caps that contain a vector
without visiting the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MIN_DIMENSIONS = 16
MAX_BLOCK_DIRECTIONS = 128
TRIAL_PAIRS = 4_000
SKETCH_BITS = 192


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the dot product threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    angles = np.linspace(0, math.pi, 20_001)
    areas = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(angles[np.searchsorted(areas, area_fraction * areas[-1])])


def list_decode(
    dot_products: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (vector, filter) index pairs whose dot product is at least ``height``.

    A vector outside every cap is assigned its nearest filter. ``dot_products`` is indexed by vector, block and
    direction. A partial codeword is pruned once the best directions of the remaining blocks can no longer bring it up
    to ``height``.
    """
    n, n_blocks, n_directions = dot_products.shape
    block_max = dot_products.max(axis=2)
    rows = np.arange(n)
    filters = np.zeros(n, np.int64)
    slack = np.maximum(block_max.sum(axis=1) - height, 0)
    for block in range(n_blocks):
        gaps = block_max[rows, block, None] - dot_products[rows, block]
        paths, directions = np.nonzero(gaps <= slack[:, None])
        rows = rows[paths]
        filters = filters[paths] * n_directions + directions
        slack = slack[paths] - gaps[paths, directions]
    return rows, filters


@dataclass(frozen=True)
class CapFilters:
    """Rotated copies of one product code. ``directions`` is indexed by copy, dimension, block and direction."""

    directions: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching (row, filter) pairs, sorted by row then filter. Missing dimensions are treated as zero."""
        _, _, n_blocks, n_directions = self.directions.shape
        matches = [
            list_decode(
                np.tensordot(unit_vectors, copy[: unit_vectors.shape[1]], 1),
                self.height,
            )
            for copy in self.directions
        ]
        rows = np.concatenate([row_ids for row_ids, _ in matches])
        filters = np.concatenate(
            [
                filter_ids + copy_index * n_directions**n_blocks
                for copy_index, (_, filter_ids) in enumerate(matches)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]


def design_filters(
    dimensions: int,
    n_filters: int,
    cosine: float,
    false_negative_rate: float,
    seed: int,
) -> CapFilters:
    """Build filters such that any two vectors at the given cosine collide with probability ``1 - false_negative_rate``.

    Each copy has about ``n_filters`` caps, whose areas sum to that of the sphere. Under a random rotation the collision
    probability depends only on the angle, so a Monte Carlo trial on random pairs determines how many copies are needed.
    """
    rng = np.random.default_rng(seed)
    n_blocks = max(math.ceil(math.log(n_filters, MAX_BLOCK_DIRECTIONS)), 2)
    n_directions = math.ceil(n_filters ** (1 / n_blocks))
    block_dim = math.ceil(max(dimensions, MIN_DIMENSIONS) / n_blocks)
    padded_dim = n_blocks * block_dim
    codebooks = normalize_rows(
        rng.normal(size=(n_blocks, n_directions, block_dim))
    ) / math.sqrt(n_blocks)
    height = cap_height(padded_dim, 1 / n_directions**n_blocks)

    def make_rotated_copy() -> np.ndarray:
        q, r = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))
        rotation = (q * np.sign(np.diag(r))).reshape(padded_dim, n_blocks, block_dim)
        return np.stack(
            [rotation[:, block] @ codebooks[block].T for block in range(n_blocks)],
            axis=1,
        )

    points, noise = normalize_rows(rng.normal(size=(2, TRIAL_PAIRS, padded_dim)))
    orthogonal = normalize_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    trial_filters = CapFilters(make_rotated_copy()[None], height)
    matches = (
        trial_filters.decode(vectors)
        for vectors in (points, cosine * points + math.sqrt(1 - cosine**2) * orthogonal)
    )
    collisions = np.intersect1d(
        *(filters * TRIAL_PAIRS + rows for rows, filters in matches)
    )
    n_colliding_pairs = len(np.unique(collisions % TRIAL_PAIRS))
    # Use a conservative estimate: two standard errors below the observed rate.
    collision_prob = (
        n_colliding_pairs - 2 * math.sqrt(n_colliding_pairs)
    ) / TRIAL_PAIRS
    if collision_prob <= 0:
        raise ValueError(
            f"Caps this small cannot find pairs at a cosine of {cosine}; use larger buckets."
        )
    n_copies = math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    return CapFilters(np.stack([make_rotated_copy() for _ in range(n_copies)]), height)


@dataclass(frozen=True)
class Sketcher:
    """Random hyperplane (SimHash) sketches. The fraction of differing bits estimates the angle between two vectors."""

    planes: np.ndarray
    max_differences: int

    @classmethod
    def design(
        cls, dimensions: int, cosine: float, false_negative_rate: float, seed: int
    ) -> Sketcher:
        """Build a sketcher whose Hamming distance threshold, ``max_differences``, meets the target error rate.

        Two vectors at the given cosine exceed the threshold with probability at most ``false_negative_rate``.
        """
        flip_prob = math.acos(cosine) / math.pi
        n = SKETCH_BITS
        tail_probs = np.cumsum(
            [
                math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
                for k in range(n, 0, -1)
            ]
        )
        planes = np.random.default_rng([seed, n]).normal(size=(dimensions, n))
        return cls(planes, int((tail_probs > false_negative_rate).sum()))

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of each row's projections, packed into 64-bit words."""
        return np.packbits(
            unit_vectors @ self.planes[: unit_vectors.shape[1]] > 0, axis=1
        ).view(np.int64)

    def may_be_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of candidate pairs: sketches within a Hamming distance of ``max_differences``."""
        words = zip(left.view(np.uint64).T, right.view(np.uint64).T)
        return (
            sum((np.bitwise_count(a[:, None] ^ b) for a, b in words), np.int16(0))
            <= self.max_differences
        )
