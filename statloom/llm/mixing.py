"""Mix sources to target weights by apportioning fixed-size blocks of words.

The Sainte-Laguë method allocates a whole number of blocks to each source, then divides those among the source's shards.
Each shard concatenates its documents in a seeded random order and takes its quota of consecutive blocks from a seeded
starting block, wrapping around at the end. As a result, no document is repeated until every other document in its shard
has been sampled, and the mix is within about one block of each target.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.crowds import salt_hash, number_hot_key_rows
from statloom.llm.words import split_words
from statloom.operators.columns import unused_column_prefix
from statloom.operators.joins import join_group_summary
from statloom.plans.lineage import truncate_lineage

Weights = Mapping[str | None, float]

MAX_SOURCES = 1_000_000
# The block size is reduced until the smallest target spans this many blocks, limiting its rounding error to 0.1%.
MIN_BLOCKS_PER_SOURCE = 1_000


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> np.ndarray:
    """Split ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    weights = np.asarray(weights, float)
    caps = np.asarray(caps, float)
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sainte_lague(
    weights: Sequence[float], n_seats: int, limits: Sequence[int]
) -> np.ndarray:
    """Apportion ``n_seats`` by the Sainte-Laguë method, subject to per-entry ``limits``.

    Each seat goes to the entry below its limit with the highest ``weight / (2 * seats + 1)``; ties go to the lowest
    index. A binary search for the common divisor assigns all but the tied seats at once, so the running time does not
    depend on ``n_seats``.
    """
    weights = np.asarray(weights, float)
    limits = np.where(weights > 0, np.asarray(limits, np.int64), 0)
    if n_seats >= limits.sum():
        return limits

    def allocate_seats(multiplier: float) -> np.ndarray:
        return np.minimum(np.floor(weights * multiplier + 0.5), limits).astype(np.int64)

    low = 0.0
    high = float((limits[weights > 0] / weights[weights > 0]).max())
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if allocate_seats(middle).sum() <= n_seats else (low, middle)
        )
    seats = allocate_seats(low * (1 - 1e-13))
    heap = [
        (-weights[index] / (2 * seats[index] + 1), index)
        for index in np.flatnonzero(seats < limits)
    ]
    heapq.heapify(heap)
    for _ in range(n_seats - seats.sum()):
        _, index = heapq.heappop(heap)
        seats[index] += 1
        if seats[index] < limits[index]:
            heapq.heappush(heap, (-weights[index] / (2 * seats[index] + 1), index))
    return seats


def _collect_sorted_by_source(per_source: DataFrame) -> list[tuple]:
    """Collect a DataFrame with one row per source, sorted by its first column in code point order, nulls last."""
    rows = per_source.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[0]))


def get_source_names(documents: DataFrame, source: str = "source") -> list[str | None]:
    """Return the distinct source names in code point order, nulls last."""
    return [
        name
        for name, in _collect_sorted_by_source(
            documents.select(F.col(source).cast("string")).distinct()
        )
    ]


def _plan_shards(
    shards: DataFrame,
    weights: Weights,
    volume: float,
    max_epochs: float,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Compute the word range ``first:end`` to sample and the source's target for each (source, shard, words) row."""
    totals = dict(_collect_sorted_by_source(shards.groupBy("source").sum("words")))
    sizes = np.array(list(totals.values()), np.int64)
    targets = compute_capped_targets(
        [weights.get(name, 0) for name in totals],
        max_epochs * sizes,
        volume * sizes.sum(),
    )
    block_size = int(
        np.clip(
            targets[targets > 0].min(initial=np.inf) / MIN_BLOCKS_PER_SOURCE,
            1,
            block_words,
        )
    )
    quotas = sainte_lague(
        targets, round(targets.sum() / block_size), max_epochs * sizes // block_size
    )
    source_plans = dict(zip(totals, zip(quotas.tolist(), targets.tolist())))

    def apportion_to_shards(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        (quota, target), word_counts = (
            source_plans[table["source"][0].as_py()],
            table["words"].to_numpy(),
        )
        new_columns = {
            "quota": sainte_lague(
                word_counts, quota, max_epochs * word_counts // block_size
            ),
            "source_size": np.full(len(table), word_counts.sum()),
            "target": np.full(len(table), target),
        }
        return pa.table({**dict(zip(table.column_names, table.columns)), **new_columns})

    schema = "source string, shard bigint, words bigint, quota bigint, source_size bigint, target double"
    n_blocks = F.greatest(F.ceil(F.col("words") / block_size), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), n_blocks) * block_size
    sample_range = F.struct(
        "words",
        start.alias("first"),
        (start + F.col("quota") * block_size).alias("end"),
    )
    apportioned = shards.groupBy("source").applyInArrow(apportion_to_shards, schema)
    return apportioned.select(
        "source", "shard", sample_range.alias("stretch"), "source_size", "target"
    )


def _compute_overlap_ranges(
    sample_range: Column, start: Column, size: Column, n_passes: int
) -> Column:
    """Return the non-empty word ranges where a document overlaps its shard's sample range, at most one per pass."""

    def clip_bound(bound: str, pass_index: int) -> Column:
        return F.least(
            F.greatest(
                sample_range[bound] - pass_index * sample_range["words"] - start,
                F.lit(0),
            ),
            size,
        )

    spans = (
        F.struct(
            clip_bound("first", n).alias("start"), clip_bound("end", n).alias("end")
        )
        for n in range(n_passes)
    )
    return F.filter(F.array(*spans), lambda span: span["end"] > span["start"])


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    block_words: int = 256,
    shard_rows: int = 4_096,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Plan a mix of ``volume`` times the corpus size that samples each document at most ``max_epochs`` times.

    Adds ``size`` in words, ``source_size``, the source's ``target``, ``taken_spans`` (word index ranges, one per use),
    their total length ``taken``, and ``copies``, which rounds that to whole documents. At most two documents per shard
    are partially sampled. Null is treated as a regular source. Sources with no weight or no words contribute nothing,
    and neither do texts with no words. Duplicate rows and null keys are treated as ordinary documents, and hot keys are
    salted across shards. The result depends on the seed but not on the input's partitioning or row order.
    """
    if min(volume, max_epochs, *weights.values()) < 0:
        raise ValueError("Weights, volume and epochs cannot be negative.")
    temp_cols = [
        unused_column_prefix(documents) + name
        for name in ("source", "number", "n_shards", "shard", "stretch", "start")
    ]
    source_col, salt_col, n_shards_col, shard_col, range_col, start_col = temp_cols
    new_columns = {
        source_col: F.col(source).cast("string"),
        "size": F.size(split_words(text)).cast("bigint"),
    }
    sized = documents.withColumns(new_columns).drop("source_size", "target")
    shard_counts = sized.groupBy(source_col).agg(
        F.ceil(F.count("*") / shard_rows).alias(n_shards_col)
    )
    numbered = number_hot_key_rows(sized, key, [source_col, F.xxhash64(text)], salt_col)
    row_hash = salt_hash(F.xxhash64(F.lit(seed), key, "size"), salt_col)
    sharded = join_group_summary(numbered, shard_counts, [source_col]).withColumn(
        shard_col, F.pmod(row_hash, F.col(n_shards_col))
    )
    shards = truncate_lineage(
        sharded.groupBy(source_col, shard_col)
        .sum("size")
        .toDF("source", "shard", "words")
    )
    plan = _plan_shards(shards, weights, volume, max_epochs, block_words, seed)
    shard_window = Window.partitionBy(source_col, shard_col).orderBy(row_hash, key)
    cumulative_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sampled_words = F.aggregate(
        "taken_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        join_group_summary(
            sharded,
            plan.toDF(source_col, shard_col, range_col, "source_size", "target"),
            [source_col, shard_col],
        )
        .withColumn(start_col, F.sum("size").over(cumulative_window) - F.col("size"))
        .withColumn(
            "taken_spans",
            _compute_overlap_ranges(
                F.col(range_col),
                F.col(start_col),
                F.col("size"),
                math.ceil(max_epochs) + 1,
            ),
        )
        .withColumn("taken", sampled_words)
        .withColumn(
            "copies",
            F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(0)),
        )
        .drop(*temp_cols)
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Build the mix from whole documents by repeating each :func:`plan_mix` row ``copies`` times, indexed by ``copy``."""
    return plan.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
