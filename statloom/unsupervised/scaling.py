"""Metric multidimensional scaling (MDS) of vectors to two dimensions, in time linear in the number of rows.

Stress is the sum over pairs of (D - d) squared, where D is the original distance and d the embedded distance. Each
point's stress is reduced by majorisation (SMACOF, de Leeuw 1977) against cells that summarise all other points, and the
cells are rebuilt from the updated positions after each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.models.features import with_min_max_scale
from statloom.operators.joins import join_group_summary
from statloom.plans.lineage import truncate_lineage
from statloom.plans.passes import CachedBlocks, RowBlocks, as_list_array
from statloom.unsupervised.cells import (
    Cells,
    as_items,
    lifted,
    root_shrinkage,
    square_terms,
    summarise_cells,
    vector_cells,
)
from statloom.unsupervised.points import COLUMNS, Points, PointSet, squared_distances

LAYOUT_CELLS = 512
EVALUATION_CELLS = 4_096
MAX_STEPS = 300
# A run has converged when a pass reduces its stress by less than this fraction.
TOLERANCE = 3e-3
# Points overshoot if they take more than _STEPS_PER_PASS steps while the cells are held fixed.
_CELL_STEPS, _STEPS_PER_PASS = 150, 3
# Cell resolution in the embedding relative to the original space.
_MAP_SCALE = 2.0
# Number of cells processed at a time, chosen so that the working set fits in a core's CPU cache.
_TILE_CELLS = 512
_PAIR_SUMS = (
    "n",
    "original",
    "mapped",
    "original_squares",
    "mapped_squares",
    "point_stress",
)


def _smacof_step(
    positions: np.ndarray,
    distances: np.ndarray,
    anchors: np.ndarray,
    variances: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SMACOF step against fixed anchors; return each point's new position and its mean stress beforehand."""
    dx = positions[:, :1] - anchors[:, 0].copy()
    dy = positions[:, 1:] - anchors[:, 1].copy()
    mapped, scratch = np.square(dx), np.square(dy)
    mapped += scratch
    mapped += variances
    ratios = np.divide(distances, np.sqrt(mapped, out=mapped), out=scratch)
    dx *= ratios
    dy *= ratios
    mapped -= distances
    return (
        weights @ anchors + np.column_stack([dx @ weights, dy @ weights]),
        np.square(mapped, out=mapped) @ weights,
    )


def _initial_cell_layout(cells: Cells, start: int, seed: int) -> np.ndarray:
    """Compute an initial layout of the cells alone. Start 0 is initialised with PCA and the others randomly."""
    layout = np.random.default_rng([seed, start]).normal(size=(len(cells.means), 2))
    weights = cells.weights / cells.weights.sum()
    if start == 0:
        centred = cells.means - weights @ cells.means
        layout[:, : centred.shape[1]] = (
            centred @ np.linalg.eigh(centred.T * weights @ centred)[1][:, :-3:-1]
        )
    distances = np.sqrt(
        cells.mean_squares(cells.means, slice(None))
        + cells.variances(slice(None))[:, None]
    )
    layout, distances, weights = (
        array.astype(np.float32) for array in (layout, distances, weights)
    )
    for _ in range(_CELL_STEPS):
        layout = _smacof_step(layout, distances, layout, np.float32(1e-20), weights)[0]
    return layout


def _init_block_state(
    block: np.ndarray, cells: Cells, layouts: list[np.ndarray]
) -> tuple:
    """Build a block's state: its points and, per start, their positions and the stress before and after a pass."""
    nearest_cells = [
        squared_distances(chunk.vectors, cells.means).argmin(axis=1)
        for chunk in Points.of(block).chunks(1_024)
    ]
    return (
        block,
        [layout[np.concatenate(nearest_cells)] for layout in layouts],
        np.zeros((len(layouts), 2)),
    )


def _update_block_state(state: tuple, summaries: dict[int, Cells]) -> tuple:
    """Run one pass over a block: several SMACOF steps against the cells of each start that has not converged."""
    block, layouts, _ = state
    points, layouts, stresses = (
        Points.of(block),
        [layout.copy() for layout in layouts],
        np.zeros((len(layouts), 2)),
    )
    for start, cells in summaries.items():
        cell_stats = (
            cells.means[:, -2:],
            cells.variances(slice(-2, None)) + 1e-20,
            cells.weights / cells.weights.sum(),
        )
        anchor_stats = [stat.astype(np.float32) for stat in cell_stats]
        for offset in range(0, len(points), 128):
            chunk = points[offset : offset + 128]
            positions = layouts[start][offset : offset + 128]
            stress_history = []
            distances = np.sqrt(cells.mean_squares(chunk.vectors, slice(0, -2))).astype(
                np.float32
            )
            for _ in range(_STEPS_PER_PASS):
                positions[...], stress = _smacof_step(
                    positions, distances, *anchor_stats
                )
                stress_history.append(stress)
            stresses[start] += (
                chunk.weights @ stress_history[0],
                chunk.weights @ stress_history[-1],
            )
    return block, layouts, stresses


def _joint_items(state: tuple, starts: list[int]) -> list[Cells]:
    points = Points.of(state[0])
    return [
        as_items(points.weights, np.hstack([points.vectors, state[1][start]]))
        for start in starts
    ]


def _build_evaluation_cells(
    states: CachedBlocks, dimensions: int, n_cells: int
) -> list[Cells]:
    """For each layout, build cells that summarise the lifted vectors and the lifted embedding positions."""

    def build_items(state: tuple) -> list[Cells]:
        points = Points.of(state[0])
        layout_features = (
            np.hstack([lifted(points.vectors), lifted(layout.astype(float))])
            for layout in state[1]
        )
        return [as_items(points.weights, features) for features in layout_features]

    return summarise_cells(
        states, build_items, n_cells, [*[1] * dimensions, 0, _MAP_SCALE, _MAP_SCALE]
    )


def _pair_sums(
    points: Points, layout: np.ndarray, cells: Cells, stress_only: bool = False
) -> np.ndarray:
    """Compute :data:`_PAIR_SUMS` for a single row of each point, or only the first and last if ``stress_only``.

    Squared distances are exact; their square roots are approximated from two moments per cell.
    """
    high_dim = slice(0, -3)
    low_dim = slice(-3, None)
    sums = []
    tiles = [
        Cells(*(field[i : i + _TILE_CELLS] for field in cells))
        for i in range(0, len(cells.means), _TILE_CELLS)
    ]
    cov_blocks = (high_dim, high_dim), (low_dim, low_dim), (high_dim, low_dim)
    moments = [
        [
            tile.covariances[:, a, b].reshape(len(tile.means), -1).T.copy()
            for a, b in cov_blocks
        ]
        for tile in tiles
    ]
    for offset in range(0, len(points), 128):
        vectors = points.vectors[offset : offset + 128]
        positions = layout[offset : offset + 128].astype(float)
        coeffs, total = np.hstack([square_terms(vectors), square_terms(positions)]), 0
        outer_products = [
            (coeffs[:, a, None] * coeffs[:, None, b]).reshape(len(coeffs), -1)
            for a, b in cov_blocks
        ]
        for tile, covariances in zip(tiles, moments):
            original = tile.mean_squares(vectors, slice(0, -4))
            mapped = tile.mean_squares(positions, slice(-3, -1))
            original_var, mapped_var, cross_cov = map(
                np.matmul, outer_products, covariances
            )
            sq_product = original * mapped
            original_var /= original * original + 1e-200
            mapped_var /= mapped * mapped + 1e-200
            cross_cov /= sq_product + 1e-200
            product = np.sqrt(sq_product) * root_shrinkage(
                original_var + mapped_var - 2 * cross_cov
            )
            terms = [original + mapped - 2 * product]
            if not stress_only:
                spaces = (original, original_var), (mapped, mapped_var)
                terms = [
                    *(
                        np.sqrt(mean) * root_shrinkage(rel_var)
                        for mean, rel_var in spaces
                    ),
                    original,
                    mapped,
                    *terms,
                ]
            total += np.column_stack([term @ tile.weights for term in terms])
        sums.append(total)
    return np.insert(np.vstack(sums), 0, cells.weights.sum() - 1, axis=1)


def fit_mds_layouts(
    points: PointSet, starts: int = 4, seed: int = 0
) -> tuple[DataFrame, np.ndarray]:
    """Fit one layout per start; return the points with a ``places`` array (x and y per start) and each final stress."""
    scales, active_starts = [*[1] * points.dimensions, _MAP_SCALE, _MAP_SCALE], list(
        range(starts)
    )

    def sum_stresses(state: tuple) -> np.ndarray:
        block_points = Points.of(state[0])
        stresses = (
            _pair_sums(block_points, *layout_and_cells, stress_only=True)[:, -1]
            for layout_and_cells in zip(state[1], evaluation_cells)
        )
        return np.array([block_points.weights @ stress / 2 for stress in stresses])

    def to_record_batches(state: tuple) -> Iterator[pa.RecordBatch]:
        block_points = Points.of(state[0])
        positions = as_list_array(np.hstack(state[1], dtype=float))
        yield pa.record_batch(
            [
                block_points.ids,
                block_points.weights,
                as_list_array(block_points.vectors),
                positions,
            ],
            [*COLUMNS, "places"],
        )

    with ExitStack() as stack:
        blocks = stack.enter_context(points.blocks())
        cells = vector_cells(blocks, points.dimensions, LAYOUT_CELLS)
        # An absolute tolerance, scaled to the spread of the points, lets layouts with near-zero stress converge too.
        abs_tolerance = (
            1e-8
            * cells.weights
            @ np.square(cells.means - cells.weights @ cells.means / points.n_rows).sum(
                axis=1
            )
        )
        layouts = [_initial_cell_layout(cells, start, seed) for start in range(starts)]
        states = stack.enter_context(
            blocks.converted(partial(_init_block_state, cells=cells, layouts=layouts))
        )
        for _ in range((MAX_STEPS - _CELL_STEPS) // _STEPS_PER_PASS):
            summaries = summarise_cells(
                states,
                partial(_joint_items, starts=active_starts),
                LAYOUT_CELLS,
                scales,
            )
            states = states.converted(
                partial(
                    _update_block_state, summaries=dict(zip(active_starts, summaries))
                ),
                stored=True,
            )
            before, after = states.summarise(lambda state: state[2]).T
            active_starts = [
                start
                for start in active_starts
                if before[start] - after[start]
                > TOLERANCE * before[start] + abs_tolerance
            ]
            if not active_starts:
                break
        evaluation_cells = _build_evaluation_cells(
            states, points.dimensions, EVALUATION_CELLS
        )
        layouts_df = states.transform(
            to_record_batches,
            "point long, weight double, vector array<double>, places array<double>",
        )
        return truncate_lineage(layouts_df), states.summarise(sum_stresses)


def fit_mds(points: PointSet, starts: int = 4, seed: int = 0) -> DataFrame:
    """Return each point with its ``x`` and ``y`` in the lowest-stress layout among ``starts`` initialisations."""
    if not points.n_points:
        return points.table.withColumns({"x": F.lit(0.0), "y": F.lit(0.0)})
    layouts_df, stresses = fit_mds_layouts(points, starts, seed)
    best_start = int(np.argmin(stresses))
    return layouts_df.selectExpr(
        *COLUMNS, f"places[{2 * best_start}] AS x", f"places[{2 * best_start + 1}] AS y"
    )


def evaluate_layout(layout_df: DataFrame, n_cells: int = EVALUATION_CELLS) -> DataFrame:
    """Measure how well a layout of weighted points (``x`` and ``y`` for each ``vector``) preserves their distances.

    Per-point metrics are ``point_stress``, summed over the pairs of one of the point's rows, and ``scaled_stress``,
    min-max scaled to [0, 1]. Global metrics are ``stress`` and the Shepard regression of d on D with its R-squared.
    """
    n_points, dimensions = layout_df.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()

    def compute_pair_sums(state: tuple) -> Iterator[pa.RecordBatch]:
        points, (layout,) = Points.of(state[0]), state[1]
        point_columns = {
            "point": points.ids,
            "weight": points.weights,
            "x": layout[:, 0],
            "y": layout[:, 1],
        }
        yield pa.record_batch(
            point_columns | dict(zip(_PAIR_SUMS, _pair_sums(points, layout, *cells).T))
        )

    schema = "point long, " + ", ".join(
        f"{name} double" for name in ("weight", "x", "y", *_PAIR_SUMS)
    )
    with (
        RowBlocks(layout_df, "point", [*COLUMNS, "x", "y"], n_points) as blocks,
        blocks.converted(lambda block: (block[:, :-2], [block[:, -2:]])) as states,
    ):
        cells = _build_evaluation_cells(states, dimensions, n_cells) if n_points else []
        pair_sums_df = truncate_lineage(states.transform(compute_pair_sums, schema))
    global_metrics = (
        pair_sums_df.agg(
            *(
                F.expr(f"try_divide(sum(weight * {name}), sum(weight * n))").alias(name)
                for name in _PAIR_SUMS[1:]
            ),
            F.expr("sum(weight * point_stress) / 2").alias("stress"),
        )
        .withColumn(
            "covariance",
            F.expr(
                "(original_squares + mapped_squares - point_stress) / 2 - original * mapped"
            ),
        )
        .withColumn(
            "slope",
            F.expr("try_divide(covariance, original_squares - original * original)"),
        )
        .selectExpr(
            "stress",
            "slope AS shepard_slope",
            "mapped - slope * original AS shepard_intercept",
            "try_divide(slope * covariance, mapped_squares - mapped * mapped) AS shepard_r2",
        )
    )
    point_metrics = with_min_max_scale(
        pair_sums_df.select("point", "x", "y", "point_stress"),
        "point_stress",
        "scaled_stress",
    )
    return join_group_summary(point_metrics, global_metrics)
