"""Seeded samples of exact size. The same seed selects the same rows regardless of input order or partitioning.

Sampling takes the first rows of a random ordering, so only about as many rows are sorted as are sampled. ``key`` must
be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numeric import seeded_hash, seeded_uniform
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import (
    MAX_MERGED_ROWS,
    first_rows,
    report_rank,
    with_row_number,
)
from statloom.plans.lineage import truncate_lineage

_DRAWS_PER_BATCH = 100_000


def _take_random_rows(
    df: DataFrame,
    key: str,
    n: int,
    seed: int,
    name: str,
    population_size: int | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of a seeded random ordering, numbered from 1 in column ``name``."""
    order_by = [seeded_uniform(seed, key), F.col(key)]
    if n <= MAX_MERGED_ROWS:
        return first_rows(df, order_by, n).withColumn(
            name, report_rank(*order_by).cast("bigint")
        )
    # Oversample by ten standard deviations: the probability that fewer than n rows pass the filter is below 1e-20.
    fraction = (n + 10 * math.sqrt(n) + 100) / max(
        df.count() if population_size is None else population_size, 1
    )
    return with_row_number(
        df.filter(order_by[0] <= fraction), order_by, name=name
    ).filter(F.col(name) <= n)


def _join_draws_to_rows(
    df: DataFrame,
    key: str,
    population_size: int,
    draws: DataFrame,
    n_draws: int,
    seed: int,
) -> DataFrame:
    """Join each draw to the row identified by ``_pick``, an index from 1 to ``population_size``."""
    if population_size > n_draws:
        # Only the pattern of duplicates matters, so map the i-th distinct index to the i-th row of a random ordering.
        ranks = with_row_number(
            draws.select("_pick").distinct(), ["_pick"], name="_rank"
        )
        draws = (
            join_group_summary(draws, ranks, ["_pick"])
            .withColumn("_pick", F.col("_rank"))
            .drop("_rank")
        )
    sampled_df = _take_random_rows(
        df, key, min(population_size, n_draws), seed, "_pick", population_size
    )
    # Force a sort-merge join: Spark has no reliable size estimate for the draws and would otherwise broadcast them.
    return sampled_df.hint("merge").join(draws, "_pick").drop("_pick")


def sample_rows(
    df: DataFrame, key: str, n: int, seed: int, replace: bool = False
) -> DataFrame:
    """Sample ``n`` rows, numbered by ``draw``. Without replacement, the sample size is capped at the row count."""
    if not replace:
        return _take_random_rows(df, key, n, seed, "draw")
    population_size = df.count()
    row_index = (
        F.pmod(seeded_hash(seed, F.lit("pick"), "id"), F.lit(max(population_size, 1)))
        + 1
    )
    draws = df.sparkSession.range(1, n + 1).select(
        F.col("id").alias("draw"), row_index.alias("_pick")
    )
    return _join_draws_to_rows(df, key, population_size, draws, n, seed)


def repeated_samples(
    df: DataFrame, key: str, size: int, replicates: int, seed: int
) -> DataFrame:
    """Draw independent samples of ``size`` rows, each without replacement and identified by ``replicate``.

    ``size`` is capped at the row count. Executors generate the row indices, and a single join fetches the rows for all
    samples.
    """
    population_size = df.count()
    size = min(size, population_size)

    def sample_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replicate_ids = batch.column("id").to_numpy().astype(np.int32)
            for chunk in np.array_split(
                replicate_ids,
                min(
                    len(replicate_ids),
                    1 + len(replicate_ids) * size // _DRAWS_PER_BATCH,
                ),
            ):
                indices = [
                    np.random.default_rng([seed, n]).choice(
                        population_size, size, replace=False
                    )
                    for n in chunk
                ]
                yield pa.record_batch(
                    {"replicate": chunk.repeat(size), "_pick": np.hstack(indices) + 1}
                )

    draws = df.sparkSession.range(1, replicates + 1).mapInArrow(
        sample_indices, "replicate int, _pick bigint"
    )
    return _join_draws_to_rows(df, key, population_size, draws, size * replicates, seed)


def sampling_distribution(
    df: DataFrame, key: str, statistic: Column, size: int, replicates: int, seed: int
) -> DataFrame:
    """Compute the aggregate ``statistic`` for each of ``replicates`` samples.

    Columns: ``replicate``, ``n``, ``statistic``, and the statistic's ``mean`` and ``sd`` across all samples.
    """
    samples = repeated_samples(df, key, size, replicates, seed)
    results = truncate_lineage(
        samples.groupBy("replicate").agg(
            F.count("*").alias("n"), statistic.alias("statistic")
        )
    )
    return join_group_summary(
        results,
        results.agg(
            F.avg("statistic").alias("mean"), F.stddev_samp("statistic").alias("sd")
        ),
    )
