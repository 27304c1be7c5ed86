"""K-means for several values of k and several initialisations at once, with model selection by silhouette score.

All runs share each pass over the points. Fitting them separately with MLlib would scan the data once per run and
iteration, and MLlib's silhouette is defined on squared distances.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.plans.passes import CachedBlocks
from statloom.unsupervised.cells import (
    Cells,
    as_items,
    lifted,
    summarise_cells,
    vector_cells,
)
from statloom.unsupervised.distances import silhouettes_by_cells
from statloom.unsupervised.points import Points, PointSet, squared_distances

SEEDING_CELLS = 1_024
SILHOUETTE_CELLS = 512
MAX_PASSES = 300
TOLERANCE = 2e-4
_SEEDING_STEPS = 10


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: centres, cluster sizes, inertia, total distance to the centres and mean silhouette."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float
    total_distance: float
    silhouette: float = math.nan

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    def assign(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add each row's nearest ``cluster`` (zero-based), its ``centre`` and the ``distance`` to it."""
        candidates = []
        for cluster_id, centre in enumerate(self.centres.tolist()):
            sq_distance_sql = " + ".join(
                f"pow({name} - {value!r}D, 2)"
                for name, value in zip(feature_cols, centre, strict=True)
            )
            centre_sql = ", ".join(f"{value!r}D" for value in centre)
            candidates.append(
                f"struct(sqrt({sq_distance_sql}) AS distance, {cluster_id} AS cluster, array({centre_sql}) AS centre)"
            )
        nearest = F.expr(f"array_min(array({', '.join(candidates)}))")
        return df.withColumn("_nearest", nearest).select(*df.columns, "_nearest.*")


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = squared_distances(centres, vectors)
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def _membership_matrix(points: Points, centres: np.ndarray) -> np.ndarray:
    """Return a clusters-by-points matrix with each point's weight in the row of its nearest centre."""
    return (
        np.arange(len(centres))[:, None] == _nearest(points.vectors, centres)[0]
    ) * points.weights


def _compute_cluster_stats(points: Points, centres: np.ndarray) -> tuple:
    """Return each cluster's weight and weighted vector sum, plus the inertia and the total distance."""
    labels, sq_distances = _nearest(points.vectors, centres)
    membership = (np.arange(len(centres))[:, None] == labels) * points.weights
    return (
        membership.sum(axis=1),
        membership @ points.vectors,
        points.weights @ sq_distances,
        points.weights @ np.sqrt(sq_distances),
    )


def _update_centres(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray, cells: Points
) -> np.ndarray:
    """Return the cluster means, reinitialising each empty cluster at the cell farthest from its nearest centre."""
    new_centres = np.divide(
        sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    for empty_cluster in np.flatnonzero(sizes == 0):
        new_centres[empty_cluster] = cells.vectors[
            _nearest(cells.vectors, new_centres)[1].argmax()
        ]
    return new_centres


def _seed(cells: Points, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialise centres with k-means++ (Arthur and Vassilvitskii 2007) and a few Lloyd steps on the summary cells."""
    chosen = []
    min_sq_distances = np.full(len(cells), np.inf)
    for _ in range(k):
        sampling_weights = cells.weights * (min_sq_distances if chosen else 1)
        chosen.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            np.square(cells.vectors - cells.vectors[chosen[-1]]).sum(axis=1),
        )
    centres = cells.vectors[chosen]
    for _ in range(_SEEDING_STEPS):
        centres = _update_centres(
            centres, *_compute_cluster_stats(cells, centres)[:2], cells
        )
    return centres


def _run_lloyd(
    blocks: CachedBlocks, starts: list[np.ndarray], cells: Points
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres until it converges or reaches ``MAX_PASSES``."""
    results, active_runs = [], starts
    for passes_left in reversed(range(MAX_PASSES)):
        stats = blocks.summarise(
            lambda block, runs=active_runs: tuple(
                _compute_cluster_stats(Points.of(block), run) for run in runs
            )
        )
        unconverged_runs = []
        for centres, (sizes, sums, inertia, total_distance) in zip(active_runs, stats):
            new_centres = _update_centres(centres, sizes, sums, cells)
            has_converged = (
                sizes.all()
                and sizes @ np.square(new_centres - centres).sum(axis=1)
                <= TOLERANCE * inertia
            )
            if not (has_converged or passes_left):
                warnings.warn(
                    f"{len(centres)} clusters did not settle in {MAX_PASSES} passes.",
                    stacklevel=3,
                )
            if has_converged or not passes_left:
                results.append(
                    Clustering(
                        centres,
                        sizes.astype(np.int64),
                        float(inertia),
                        float(total_distance),
                    )
                )
            else:
                unconverged_runs.append(new_centres)
        active_runs = unconverged_runs
        if not active_runs:
            break
    return results


def _mean_silhouettes(
    blocks: CachedBlocks, candidates: Sequence[np.ndarray]
) -> list[float]:
    """Return the mean silhouette for each set of centres, scoring every point against each cluster's summary cells."""

    def build_labelled_items(block: np.ndarray) -> list[Cells]:
        points = Points.of(block)
        return [
            as_items(
                points.weights,
                lifted(points.vectors),
                _nearest(points.vectors, centres)[0],
            )
            for centres in candidates
        ]

    def sum_silhouettes(block: np.ndarray) -> tuple:
        points = Points.of(block)
        return tuple(
            points.weights
            @ silhouettes_by_cells(
                points.vectors, _nearest(points.vectors, centres)[0], cells
            )[2]
            for centres, cells in zip(candidates, summaries)
        )

    summaries = summarise_cells(
        blocks, build_labelled_items, SILHOUETTE_CELLS, [1] * candidates[0].shape[1]
    )
    totals = blocks.summarise(sum_silhouettes)
    return [
        float(total / cells.weights.sum()) for total, cells in zip(totals, summaries)
    ]


def fit_kmeans(
    points: PointSet, k_values: Iterable[int], starts: int = 10, seed: int = 0
) -> list[Clustering]:
    """Return the best of ``starts`` runs for each k that is at least 2 and below the number of distinct points."""
    k_values = sorted(k for k in set(k_values) if 2 <= k < points.n_points)
    if not k_values:
        return []
    with points.blocks() as blocks:
        summary = vector_cells(
            blocks, points.dimensions, max(SEEDING_CELLS, 10 * k_values[-1])
        )
        cells = Points(np.arange(len(summary.weights)), summary.weights, summary.means)
        initial_centres = [
            _seed(cells, k, np.random.default_rng([seed, k, start]))
            for k in k_values
            for start in range(starts)
        ]
        runs = _run_lloyd(blocks, initial_centres, cells)
        best_runs = [
            min((run for run in runs if run.k == k), key=lambda run: run.inertia)
            for k in k_values
        ]
        scores = _mean_silhouettes(blocks, [run.centres for run in best_runs])
    return [replace(run, silhouette=score) for run, score in zip(best_runs, scores)]


def best_by_silhouette(clusterings: Sequence[Clustering]) -> Clustering:
    """Return the clustering with the highest mean silhouette, breaking ties by the smaller k."""
    if not clusterings:
        raise ValueError("Clustering needs at least three different points.")
    return max(
        clusterings, key=lambda clustering: (clustering.silhouette, -clustering.k)
    )
