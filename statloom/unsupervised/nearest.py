"""Exact k-nearest-neighbour search without an all-pairs comparison.

Points are sorted along a Z-order curve over their principal axes and split into equal-sized runs. A point's neighbours
within its own run give an upper bound on its search radius. The point is then routed down a tree of bounding boxes to
only the runs within that radius, whose number grows with the intrinsic dimensionality of the data. Runs are large, so
each point is shuffled to few of them; within a run, the bounding boxes of small leaves prune most comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import lookup
from statloom.operators.ordering import top_k_per_group
from statloom.plans.lineage import truncate_lineage
from statloom.plans.passes import as_matrix, serialise, deserialise_cells
from statloom.plans.placement import group_by_task, create_small_df
from statloom.unsupervised.cells import lifted, square_terms, vector_cells
from statloom.unsupervised.neighbours import number_by_proximity, run_of
from statloom.unsupervised.points import COLUMNS, Points, PointSet, squared_distances

RUN_POINTS = 65_536
LEAF_POINTS = 512
_QUERY_BATCH_SIZE = 8_192
_MAX_PENDING_PAIRS = 500_000
_FAN_OUT = 32
_Z_ORDER_BITS = 60
_QUERY_BATCH_SCHEMA = "box bigint, points binary"
_NEIGHBOURS_SCHEMA = "point bigint, near bigint, distance double"

# Parallel arrays: the query point's index in its batch, the neighbour's ID, and the distance between them.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _z_order(centre: np.ndarray, variances: np.ndarray, axes: np.ndarray) -> Column:
    """Return the Z-order key of the ``vector`` column, computed by repeatedly bisecting its cell's widest axis."""
    std_devs = np.sqrt(np.maximum(variances, 1e-200))

    def compute_z_values(vectors: pa.Array) -> pa.Array:
        unit_coords = (
            1 + np.tanh((as_matrix(vectors) - centre) @ axes / std_devs)
        ).T / 2
        z_values = np.zeros(len(vectors), np.int64)
        widths = std_devs.copy()
        for _ in range(_Z_ORDER_BITS):
            axis = widths.argmax()
            is_upper = unit_coords[axis] >= 0.5
            z_values, unit_coords[axis], widths[axis] = (
                2 * z_values + is_upper,
                2 * unit_coords[axis] - is_upper,
                widths[axis] / 2,
            )
        return pa.array(z_values)

    return F.arrow_udf(compute_z_values, "bigint")("vector")


def _split_into_leaves(run: Points, k: int) -> list[Points]:
    """Split a run into equal-sized leaves, each with at least ``k`` points if the run has that many."""
    return [
        run[indices]
        for indices in np.array_split(
            np.arange(len(run)), max(len(run) // max(LEAF_POINTS, k), 1)
        )
    ]


def _box_within_radius(
    projected: np.ndarray, sq_radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a mask of the points, in principal-axis coordinates, whose search radius intersects the bounding box."""
    offsets = projected - projected.clip(low, high)
    return np.einsum("ij,ij->i", offsets, offsets) <= sq_radii


def _top_k_pairs(pairs: list[_Pairs], k: int) -> _Pairs:
    """Return the ``k`` nearest pairs for each query point, sorted by query, distance and neighbour ID."""
    rows, neighbour_ids, distances = map(np.concatenate, zip(*pairs))
    order = np.lexsort((neighbour_ids, distances, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], neighbour_ids[order], distances[order]


def _knn_within_radius(
    queries: Points, sq_radii: np.ndarray, run: Points, axes: np.ndarray, k: int
) -> Iterator[_Pairs]:
    """Yield, in batches, each query's ``k`` nearest points in a run within its search radius, with exact distances."""
    leaves = [
        (leaf, lifted(leaf.vectors).T.copy(), leaf.vectors @ axes)
        for leaf in _split_into_leaves(run, k)
    ]
    terms = square_terms(queries.vectors)
    thresholds = sq_radii - np.square(queries.vectors).sum(axis=1)
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        projected = np.asfortranarray(queries.vectors[batch] @ axes)
        pairs = []
        n_pending = 0
        for leaf, features, leaf_coords in leaves:
            in_range = offset + np.flatnonzero(
                _box_within_radius(
                    projected,
                    sq_radii[batch],
                    leaf_coords.min(axis=0),
                    leaf_coords.max(axis=0),
                )
            )
            for chunk in (in_range[i : i + 256] for i in range(0, len(in_range), 256)):
                rows, columns = divmod(
                    np.flatnonzero(terms[chunk] @ features <= thresholds[chunk, None]),
                    len(leaf),
                )
                sq_diffs = np.square(
                    queries.vectors[chunk[rows]] - leaf.vectors[columns]
                )
                pairs.append((chunk[rows], leaf.ids[columns], np.sqrt(sum(sq_diffs.T))))
                if (n_pending := n_pending + len(rows)) > _MAX_PENDING_PAIRS:
                    pairs, n_pending = [_top_k_pairs(pairs, k)], 0
        if pairs:
            yield _top_k_pairs(pairs, k)


def _serialise_runs(
    nodes: DataFrame, n_points: int, n_runs: int, axes: np.ndarray, k: int
) -> DataFrame:
    """Return one row per run with its bounding box and its serialised points and squared search radii.

    Boxes are in principal-axis coordinates. A point's radius is the distance to its ``k``-th nearest point in the run.
    """

    def serialise_run(run: pa.Table) -> pa.Table:
        block = as_matrix(*run.select(COLUMNS).columns)
        points = Points.of(block)
        sq_distances = (
            squared_distances(c.vectors, leaf.vectors)
            for leaf in _split_into_leaves(points, k)
            for c in leaf.chunks(256)
        )
        # The tolerance exceeds the rounding error of the fast squared-distance formula.
        tolerance = 1e-9 * (1 + np.square(points.vectors).sum(axis=1))
        projected = points.vectors @ axes
        sq_radii = (
            np.concatenate(
                [np.partition(chunk, k - 1)[:, k - 1] for chunk in sq_distances]
            )
            * (1 + 1e-9)
            + tolerance
        )
        kth_distances = [
            distances[k - 1 :: k]
            for _, _, distances in _knn_within_radius(points, sq_radii, points, axes, k)
        ]
        sq_radii = np.square(np.concatenate(kth_distances)) * (1 + 1e-9) + tolerance
        bounds = {"low": [projected.min(axis=0)], "high": [projected.max(axis=0)]}
        return pa.table(
            {
                "box": run["run"][:1].cast(pa.int64()),
                **bounds,
                "points": [serialise((block, sq_radii))],
            }
        )

    runs = group_by_task(
        nodes.withColumn("run", run_of("node", n_points, n_runs)), "run", n_runs
    )
    return truncate_lineage(
        runs.applyInArrow(
            serialise_run,
            "box bigint, low array<double>, high array<double>, points binary",
        )
    )


def _build_tree_level(runs: DataFrame, span: int) -> DataFrame:
    """Compute the bounding box of every ``span`` consecutive runs and group the boxes by their parent ``box``."""
    bounds = runs.select(
        F.expr(f"box div {span}").alias("child"),
        F.posexplode(F.arrays_zip("low", "high")),
    )
    return (
        bounds.groupBy("child", "pos")
        .agg(F.min("col.low").alias("low"), F.max("col.high").alias("high"))
        .groupBy("child")
        .agg(F.expr("sort_array(collect_list(struct(pos, low, high))) AS sides"))
        .groupBy(F.expr(f"child div {_FAN_OUT}").alias("box"))
        .agg(
            F.expr(
                "collect_list(struct(child, sides.low AS low, sides.high AS high)) AS children"
            )
        )
    )


def _route_to_children(
    axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query point to the child boxes that intersect its search radius."""
    for batch in batches:
        for (block, sq_radii), children in zip(
            deserialise_cells(batch["points"]), batch["children"]
        ):
            projected = Points.of(block).vectors @ axes
            for child in children.as_py():
                in_range = _box_within_radius(
                    projected, sq_radii, child["low"], child["high"]
                )
                if in_range.any():
                    yield pa.record_batch(
                        {
                            "box": [child["child"]],
                            "points": [
                                serialise((block[in_range], sq_radii[in_range]))
                            ],
                        }
                    )


def _search_runs(
    axes: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest points in the joined run within its search radius, with exact distances."""
    for batch in batches:
        for (block, sq_radii), (run, _) in zip(
            deserialise_cells(batch["points"]), deserialise_cells(batch["run"])
        ):
            queries = Points.of(block)
            for rows, neighbour_ids, distances in _knn_within_radius(
                queries, sq_radii, Points.of(run), axes, k
            ):
                yield pa.record_batch(
                    {
                        "point": queries.ids[rows],
                        "near": neighbour_ids,
                        "distance": distances,
                    }
                )


def _nearest_points(points: PointSet, k: int, run_size: int) -> DataFrame:
    """Return the ``k`` nearest points to each ``point``, including itself."""
    if not points.n_points:
        return create_small_df(points.spark, [], _NEIGHBOURS_SCHEMA)
    with points.blocks() as blocks:
        global_stats = vector_cells(blocks, points.dimensions, 1)
    variances, axes = np.linalg.eigh(global_stats.covariances[0])
    nodes = number_by_proximity(
        points.table, _z_order(global_stats.means[0], variances, axes)
    )
    points_per_core = math.ceil(
        points.n_points / points.spark.sparkContext.defaultParallelism
    )
    run_size = max(min(run_size, max(points_per_core, 2 * LEAF_POINTS)), 2 * k)
    n_runs = math.ceil(points.n_points / run_size)
    runs = _serialise_runs(
        nodes, points.n_points, n_runs, axes, min(k, points.n_points)
    )
    query_batches = runs.selectExpr("0L AS box", "points")
    span = _FAN_OUT
    while span < n_runs:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        with_children = lookup(
            query_batches,
            _build_tree_level(runs, span),
            "box",
            row_weight=2 * _FAN_OUT * points.dimensions,
        )
        query_batches = truncate_lineage(
            with_children.mapInArrow(
                partial(_route_to_children, axes), _QUERY_BATCH_SCHEMA
            )
        )
    # Each run receives at most one query batch from each other run. Partition by ID so that every run gets its own
    # partition; hash partitioning would cause collisions.
    queries = query_batches.selectExpr("int(box) AS box", "points").repartitionById(
        n_runs, "box"
    )
    targets = runs.selectExpr("int(box) AS box", "points AS run").repartitionById(
        n_runs, "box"
    )
    candidates = queries.join(targets.hint("shuffle_hash"), "box").mapInArrow(
        partial(_search_runs, axes, k), _NEIGHBOURS_SCHEMA
    )
    return truncate_lineage(
        top_k_per_group(candidates, k, ["distance", "near"], ["point"]).drop("place")
    )


def nearest_neighbours(
    points: PointSet, key: str, k: int, run_size: int = RUN_POINTS
) -> DataFrame:
    """Return each row's exact ``k`` nearest neighbours as ``place`` (the rank), ``neighbour`` and ``distance``.

    A row is not its own neighbour, and ties are broken by the smaller key. Duplicate vectors are searched once, and
    each point expands to only its first ``k + 1`` rows, so heavy duplication does not create a hot key.
    """
    nearest = lookup(
        _nearest_points(points, k + 1, run_size),
        points.first_keys(k + 1),
        {"near": "point"},
    )
    candidates = nearest.withColumn("neighbour", F.explode("keys"))
    top_candidates = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k + 1
    ).alias("nearest")
    without_self = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour"] != F.col(key)), 1, k
    )
    exploded = points.per_row(candidates.groupBy("point").agg(top_candidates)).select(
        key, F.posexplode(without_self)
    )
    return exploded.select(
        key, (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
    )
