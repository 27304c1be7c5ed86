"""Bootstrap standard errors and percentile intervals without materialising the resamples.

Both operators work on distinct value counts and return one row per group with ``n``, ``estimate``, ``std_error``,
``ci_low`` and ``ci_high``. ``n`` is 0 for a group whose values are all missing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.numeric import seeded_hash
from statloom.functions.values import ColumnLike, nan_to_null
from statloom.operators.joins import join, join_group_summary
from statloom.operators.quantiles import with_cumulative_counts, quantile_from_counts
from statloom.operators.summaries import count_by
from statloom.plans.lineage import truncate_lineage
from statloom.plans.passes import serialise, deserialise_cells
from statloom.plans.placement import as_schema, task_count

# Blocks stay small for parallelism until a group reaches the target block count, then grow up to a memory limit.
BLOCK_ROWS = 8_192
MAX_BLOCK_VALUES = 200_000
_TARGET_BLOCK_COUNT = 2_048
# Sampling a value's count directly costs about as much as resampling this many of its rows.
_FREQUENT_VALUE_THRESHOLD = 256
_SEGMENT_ROWS = 128
_SEGMENTS_PER_CHUNK = 32
_POSITIONS_PER_BUCKET = 16
_RESULT_SCHEMA = (
    "n long, estimate double, std_error double, ci_low double, ci_high double"
)


def _value_counts_with_seed(
    df: DataFrame, value: ColumnLike, by: Sequence[str], seed: int
) -> DataFrame:
    """Count rows per group and value, including missing values, and add a per-group random ``_seed``."""
    counts = count_by(df.select(*by, nan_to_null(value).alias("value")), *by, "value")
    return truncate_lineage(
        counts.withColumn("_seed", F.shiftrightunsigned(seeded_hash(seed, *by), 1))
    )


def bootstrap_mean(
    df: DataFrame,
    value: ColumnLike,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    seed: int = 0,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap the mean of each group.

    Uses the Poisson bootstrap (Hanley and MacGibbon 2006): each row gets a Poisson(1) weight, so resamples match the
    group size on average. Empty resamples are discarded. The weights need no coordination between rows, so each group
    is hash-partitioned into blocks that contribute partial sums to every replicate. Each resample's deviation is
    scaled by the square root of its relative size, so its variance matches a fixed-size resample even in small groups.
    """
    counts = _value_counts_with_seed(df, value, by, seed)
    parallelism = F.least(
        F.sum(F.least("n", F.lit(_FREQUENT_VALUE_THRESHOLD))) / BLOCK_ROWS,
        F.lit(_TARGET_BLOCK_COUNT),
    )
    n_blocks = F.greatest(parallelism, F.count("value") / MAX_BLOCK_VALUES)
    group_stats = counts.groupBy(*by).agg(
        F.min("value").alias("_origin"), F.ceil(n_blocks).alias("_blocks")
    )
    weight_matrix = _build_poisson_weights(replicates, np.random.default_rng(seed))

    def resample_block(block: pa.Table) -> pa.Table:
        metadata = (
            block.select(["_seed", "_block", "_origin"]).slice(0, 1).to_pylist()[0]
        )
        non_null = block.select(["value", "n"]).drop_null().sort_by("value")
        # Subtract the group minimum to preserve precision when values are large and close together.
        values = non_null["value"].to_numpy() - (metadata["_origin"] or 0.0)
        n = non_null["n"].to_numpy()
        rng = np.random.default_rng([metadata["_seed"], metadata["_block"]])
        sums = np.column_stack(
            [[values @ n, n.sum()], _poisson_sums(values, n, weight_matrix, rng)]
        )
        return (
            block.select([*by, "_origin"])
            .slice(0, 1)
            .append_column("sums", [[serialise(sums)]])
        )

    def finalise_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums = sum(deserialise_cells(batch["sums"]), sums)
        (totals, sizes), stats = sums, [None] * 4
        if sizes[0]:
            origin = batch["_origin"][0].as_py()
            means = totals[sizes > 0] / sizes[sizes > 0]
            means = means[0] + (means - means[0]) * np.sqrt(sizes[sizes > 0] / sizes[0])
            interval = origin + np.quantile(
                means[1:], [(1 - level) / 2, (1 + level) / 2]
            )
            stats = [origin + means[0], means[1:].std(ddof=1), *interval]
        stat_arrays = [
            pa.array([int(sizes[0])]),
            *(pa.array([stat], pa.float64()) for stat in stats),
        ]
        yield pa.record_batch(
            [*(batch[name][:1] for name in by), *stat_arrays], output_schema.names
        )

    key_schema = counts.select(*by).schema.toNullable()
    output_schema = StructType([*key_schema, *as_schema(_RESULT_SCHEMA)])
    return (
        join_group_summary(counts, group_stats, by)
        .withColumn("_block", F.pmod(F.xxhash64("value"), "_blocks"))
        .repartition(task_count(df.sparkSession), *by, "_block")
        .groupBy(*by, "_block")
        .applyInArrow(
            resample_block,
            StructType([*key_schema, *as_schema("_origin double, sums binary")]),
        )
        .groupBy(*by, "_origin")
        .applyInArrow(finalise_group, output_schema)
    )


def _build_poisson_weights(replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Build a segment's row-by-replicate weight matrix, balanced so each row averages 1 (Davison et al. 1986)."""
    draws = rng.integers(replicates, size=(_SEGMENT_ROWS, replicates))
    return np.array([np.bincount(row, minlength=replicates) for row in draws], np.uint8)


def _poisson_sums(
    values: np.ndarray,
    counts: np.ndarray,
    weight_matrix: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the sum and count of the values that each replicate samples from one block.

    Rows are split into segments that share the weight matrix, so resampling is a matrix multiplication. Each segment's
    resamples are randomly permuted across replicates, which keeps the segments independent within a replicate.
    """
    replicates = weight_matrix.shape[1]
    weights = weight_matrix.astype(float)
    sums = np.zeros((2, replicates))
    cumulative_weights = weights.cumsum(axis=0)
    is_frequent = counts > _FREQUENT_VALUE_THRESHOLD
    for value, count in zip(values[is_frequent], counts[is_frequent]):
        sums += np.outer([value, 1], rng.poisson(count, replicates))
    rows = values[~is_frequent].repeat(counts[~is_frequent])
    for start in range(0, len(rows), _SEGMENT_ROWS * _SEGMENTS_PER_CHUNK):
        chunk = rows[start : start + _SEGMENT_ROWS * _SEGMENTS_PER_CHUNK]
        segments = np.pad(chunk, (0, -len(chunk) % _SEGMENT_ROWS)).reshape(
            -1, _SEGMENT_ROWS
        )
        for index, totals in enumerate(segments @ weights):
            permutation = rng.permutation(replicates)
            length = min(len(chunk) - index * _SEGMENT_ROWS, _SEGMENT_ROWS)
            sums[0] += totals[permutation]
            sums[1] += cumulative_weights[length - 1][permutation]
    return sums


def bootstrap_median(
    df: DataFrame,
    value: ColumnLike,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    seed: int = 0,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap the median of each group, using resamples of exactly the group's size.

    The middle order statistics of n uniform draws are beta-distributed, so each replicate samples only the indices of
    its two middle values in the sorted group. This takes a single sort regardless of the number of replicates.
    """
    counts = _value_counts_with_seed(df, value, by, seed)
    ranked = with_cumulative_counts(counts.dropna(subset="value"), by)
    keys = [*by, "_seed"]
    medians = truncate_lineage(
        ranked.groupBy(*keys).agg(
            F.sum("n").alias("n"), quantile_from_counts(0.5).alias("estimate")
        )
    )

    def sample_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (group_seed, n) in enumerate(
                zip(batch["_seed"].to_pylist(), batch["n"].to_pylist())
            ):
                indices = _sample_median_indices(
                    n, replicates, np.random.default_rng(group_seed)
                )
                group = {
                    name: pa.repeat(batch[name][row], indices.size) for name in keys
                }
                yield pa.record_batch(
                    group
                    | {
                        "replicate": np.tile(np.arange(replicates), 2),
                        "place": indices.ravel(),
                    }
                )

    schema = (
        medians.select(*keys)
        .schema.toNullable()
        .add("replicate", "long")
        .add("place", "long")
    )
    indices_df = medians.mapInArrow(sample_indices, schema).selectExpr(
        "*", f"place div {_POSITIONS_PER_BUCKET} AS bucket"
    )
    # Sampled indices fall within a few standard deviations (sqrt(n) / 2) of the midpoint, so 20 is a safe bound.
    min_index = "greatest(n_through - n, floor(n_total / 2 - 10 * sqrt(n_total)))"
    max_index = "least(n_through - 1, ceil(n_total / 2 + 10 * sqrt(n_total)))"
    buckets = f"explode(sequence({min_index} div {_POSITIONS_PER_BUCKET}, {max_index} div {_POSITIONS_PER_BUCKET}))"
    candidates = ranked.filter(f"{min_index} <= {max_index}").withColumn(
        "bucket", F.expr(buckets)
    )
    replicate_stats = (
        join(indices_df, candidates.hint("merge"), [*keys, "bucket"], match_nulls=True)
        .filter("place >= n_through - n AND place < n_through")
        .groupBy(*by, "replicate")
        .agg(F.avg("value").alias("median"))
        # Each group now has one row per replicate, which bounds the memory used by the exact percentiles.
        .groupBy(*by)
        .agg(
            F.stddev_samp("median").alias("std_error"),
            F.percentile("median", (1 - level) / 2).alias("ci_low"),
            F.percentile("median", (1 + level) / 2).alias("ci_high"),
        )
    )
    estimates = (
        counts.select(*by)
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n"),
            F.max("estimate").alias("estimate"),
        )
    )
    return join_group_summary(estimates, replicate_stats, by)


def _sample_median_indices(
    n: int, replicates: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample, per replicate, the 0-based indices of the lower and upper median of n draws with replacement."""
    rank = (n + 1) // 2
    lower = rng.beta(rank, n + 1 - rank, replicates)
    upper = lower if n % 2 else lower + (1 - lower) * rng.beta(1, n - rank, replicates)
    return np.minimum((np.stack([lower, upper]) * n).astype(np.int64), n - 1)
