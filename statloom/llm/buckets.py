"""A skew-aware self equi-join that passes matches to a callback in bounded tiles instead of materialising pairs.

A plain join on a bucket with many near-duplicates would send them all to one task and produce quadratic output. Here a
skewed bucket is hash-partitioned into blocks, each pair of blocks forms a tile, and the callback reduces a tile's pairs
to one row per member. Blocks of the same *clique* (members the caller already knows to be connected) are never compared
with each other, so the work for such a group is linear in its size.

Members are identified by the ``node`` column, and bucket columns must be integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.ragged import run_offsets
from statloom.operators.joins import lookup
from statloom.plans.lineage import truncate_lineage


def find_skewed_buckets(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Return the buckets with more than ``block_rows`` members, with their size as ``n_members``."""
    sizes = members.groupBy(*bucket_cols).agg(F.count("*").alias("n_members"))
    return truncate_lineage(sizes.filter(F.col("n_members") > block_rows))


def pair_within_blocks(
    members: DataFrame,
    skewed_buckets: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Assign each member a ``block`` and set ``partner`` to the same block. Covers all pairs in non-skewed buckets."""
    n_blocks = F.coalesce(F.ceil(F.col("n_members") / block_rows), F.lit(1))
    block = F.pmod(F.hash("node"), n_blocks).cast("int")
    with_sizes = lookup(members, skewed_buckets, bucket_cols, is_scan=True)
    return with_sizes.withColumns({"block": block, "partner": block}).drop("n_members")


def pair_across_blocks(
    members: DataFrame,
    skewed_buckets: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Assign each member a ``block`` and replicate it for every ``partner`` block it must be compared with.

    Each pair in a bucket is compared in exactly one tile, unless both members belong to a skewed bucket's largest
    ``clique``. That column is null for members without a clique.
    """
    cliques = lookup(
        members, skewed_buckets, bucket_cols, "inner", is_scan=True
    ).groupBy(*bucket_cols, "n_members", "clique")
    largest = F.max(F.struct("n_inside", "clique")).alias("largest")
    largest_cliques = (
        cliques.agg(F.count("clique").alias("n_inside"))
        .groupBy(*bucket_cols, "n_members")
        .agg(largest)
    )
    block_counts = largest_cliques.selectExpr(
        *bucket_cols,
        "largest.clique AS largest",
        f"int(ceil(largest.n_inside / {block_rows})) AS n_inner",
        f"int(ceil((n_members - largest.n_inside) / {block_rows})) AS n_outer",
    )
    # The largest clique's blocks are numbered after those of all other members.
    return (
        lookup(members, block_counts, bucket_cols)
        .fillna({"n_inner": 0, "n_outer": 1})
        .filter("n_outer > 0")
        .selectExpr(
            *members.columns,
            "if(clique = largest, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS block",
            "explode(sequence(0, n_outer + if(clique = largest, 0, n_inner) - 1)) AS partner",
        )
    )


def compare_tiles(
    tiled_members: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with each batch of complete tiles and the tile offsets. Rows in a tile are sorted by block."""
    tile_key = [
        *bucket_cols,
        F.least("block", "partner"),
        F.greatest("block", "partner"),
    ]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            blocks = rows["block"].to_numpy(), rows["partner"].to_numpy()
            offsets = run_offsets(
                *(rows[name].to_numpy() for name in bucket_cols),
                np.minimum(*blocks),
                np.maximum(*blocks),
            )
            pending = [rows[offsets[-2] :]]
            if offsets[-2]:
                yield compare(rows[: offsets[-2]], offsets[:-1])
        for rows in pending:
            yield compare(rows, np.array([0, len(rows)]))

    return (
        tiled_members.repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "block")
        .mapInArrow(compare_partition, schema)
    )
