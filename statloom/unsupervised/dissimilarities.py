"""Two-dimensional metric MDS from precomputed dissimilarities, most of which may be missing.

Random halves of the items are updated in alternating rounds. In each round, an item takes several steps with its
neighbours' positions held fixed, so blocks exchange messages only between rounds and the embedding does not depend on
the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.numeric import seeded_hash
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import with_row_number
from statloom.plans.lineage import truncate_lineage
from statloom.unsupervised.relaxation import (
    MESSAGES,
    Blocking,
    Message,
    Patch,
    Relaxation,
    as_table,
)

EDGES_PER_BLOCK = 500_000
_MIN_BLOCKS = 2
_STEPS_PER_ROUND = 10
# A 2D layout easily gets stuck in a folded local minimum. Two extra dimensions let it escape, then shrink to zero.
_EMBEDDING_DIMENSIONS = 4
_FLATTENING_INTERVAL = (1 / 6, 2 / 3)
_MOMENTUM = 0.6
_DAMPING = 0.8


def dissimilarity_map(
    pairs: DataFrame,
    starts: int = 4,
    iterations: int = 300,
    seed: int = 0,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Embed items in 2D from a DataFrame with one ``(a, b, dissimilarity)`` row per known unordered pair.

    Returns each ``item`` with ``n_partners``, ``x``, ``y`` and the ``stress`` of the best initialisation: the sum over
    the known pairs of the squared difference between dissimilarity and embedded distance.
    """
    symmetrise_expr = "stack(2, a, b, b, a) AS (item, partner)"
    edges = truncate_lineage(
        pairs.selectExpr(symmetrise_expr, "double(dissimilarity) AS dissimilarity")
    )
    degrees = edges.groupBy("item").agg(
        F.count("*").alias("n_partners"), F.sum("dissimilarity").alias("total")
    )
    # Assign node IDs in random order to spread high-degree items across blocks.
    numbered = with_row_number(
        degrees, [seeded_hash(seed, "item"), "item"], name="node"
    )
    items = truncate_lineage(numbered.withColumn("node", F.col("node") - 1))
    n_items, n_edges, total_dissimilarity = items.agg(
        F.count("*"), F.sum("n_partners"), F.sum("total")
    ).first()
    if not n_items:
        return items.selectExpr(
            "item", "n_partners", "0D AS x", "0D AS y", "0D AS stress"
        )
    blocking = Blocking(n_items, max(math.ceil(n_edges / edges_per_block), _MIN_BLOCKS))

    def init_block(block: pa.Table) -> pa.Table:
        return as_table(
            _initial_messages(
                block, blocking, starts, total_dissimilarity / n_edges, seed
            )
        )

    indexed_edges = join_group_summary(
        edges, items.selectExpr("item", "node AS near"), ["item"]
    )
    indexed_edges = join_group_summary(
        indexed_edges, items.selectExpr("item AS partner", "node AS far"), ["partner"]
    )
    blocks = indexed_edges.selectExpr(
        f"near div {blocking.size} AS block", "near", "far", "dissimilarity"
    ).groupBy("block")
    relaxation = Relaxation(
        blocks.applyInArrow(init_block, MESSAGES),
        blocking,
        starts,
        _EMBEDDING_DIMENSIONS,
    )

    progress = np.arange(1, iterations + 1) / iterations
    for turn, round_progress in enumerate(
        np.array_split(progress, math.ceil(iterations / _STEPS_PER_ROUND))
    ):
        relaxation.exchange(partial(_run_layout_round, turn, round_progress))
    relaxation.exchange(lambda _, patch, states, places: _stress(patch, places))
    best_start, stress = min(
        sorted(relaxation.reports().items()), key=lambda entry: entry[1]
    )
    return (
        items.join(relaxation.states().filter(F.col("layout") == best_start), "node")
        .selectExpr("item", "n_partners", "state[0] AS x", "state[1] AS y")
        .withColumn("stress", F.lit(float(stress)))
    )


def _initial_messages(
    block: pa.Table, blocking: Blocking, starts: int, scale: float, seed: int
) -> Iterator[Message]:
    src, dst, dissimilarities = (
        block[name].to_numpy() for name in ("near", "far", "dissimilarity")
    )
    nodes = np.unique(src)
    # Advance the RNG to the block's first node so that initial positions do not depend on the partitioning.
    rng = np.random.Generator(
        np.random.PCG64(seed).advance(int(nodes[0]) * starts * _EMBEDDING_DIMENSIONS)
    )
    positions = rng.uniform(-scale, scale, (len(nodes), starts, _EMBEDDING_DIMENSIONS))
    for start in range(starts):
        yield from blocking.send(start, "edges", src, dst, dissimilarities)
        yield from blocking.send(start, "states", nodes, positions[:, start])


def _lengths(offsets: list[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum(map(np.square, offsets)))


def _stress(patch: Patch, places: np.ndarray) -> float:
    return (
        np.square(
            patch.values - _lengths([patch.offsets(axis) for axis in places[:2]])
        ).sum()
        / 2
    )


def _run_layout_round(
    turn: int,
    progress: np.ndarray,
    _: int,
    patch: Patch,
    states: np.ndarray,
    places: np.ndarray,
) -> None:
    """Move half of the nodes towards the mean position implied by their neighbours; halves alternate by round."""
    multiplier = np.random.default_rng(turn // 2).integers(2**64, dtype=np.uint64)
    is_active = (patch.nodes.astype(np.uint64) * multiplier) >> 63 == turn % 2
    positions = states.T
    neighbour_positions = places[:, patch.far_ends]
    velocity = np.zeros_like(positions)
    for extra_dim_scale in 1 - np.interp(progress, _FLATTENING_INTERVAL, (0, 1)) ** 2:
        offsets = positions.repeat(patch.degrees, axis=1) - neighbour_positions
        relative_error = patch.values / np.maximum(_lengths(offsets), 1e-12) - 1
        velocity *= _MOMENTUM
        velocity += (
            _DAMPING
            * is_active
            * np.array([patch.totals(relative_error * offset) for offset in offsets])
            / patch.degrees
        )
        positions += velocity
        positions[2:, is_active] *= extra_dim_scale
        velocity[2:] *= extra_dim_scale
