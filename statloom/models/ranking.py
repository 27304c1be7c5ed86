"""Exact AUCs for many model variants at once, without materialising a row per score.

Each task pre-aggregates its scores by range, and the counts are only ever merged within one variant and range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.plans.binary import to_binary_array, flatten_binary_array
from statloom.plans.placement import task_count

SCORES_PER_RANGE = 2_000_000
SCORES_PER_PARTITION = 16_000_000

# Per class, packed as float64 bytes: the scores that occur once, and (score, count) pairs for repeated scores.
_SCORE_LIST_COLUMNS = (
    "negative_singles",
    "negative_repeats",
    "positive_singles",
    "positive_repeats",
)
SCORE_COUNTS_SCHEMA = pa.schema(
    [
        ("variant", pa.int32()),
        ("range", pa.int32()),
        *((name, pa.binary()) for name in _SCORE_LIST_COLUMNS),
    ]
)


def count_scores_by_range(
    variant: int, scores: np.ndarray, is_positive: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    """Aggregate one block's scores into :data:`SCORE_COUNTS_SCHEMA` rows. ``boundaries`` only affects load balancing."""
    score_lists, boundaries = [], np.sort(boundaries)
    for class_mask in (~is_positive, is_positive):
        unique_scores, counts = np.unique(scores[class_mask], return_counts=True)
        is_repeated = counts > 1
        for entries in (
            unique_scores[~is_repeated][:, None],
            np.column_stack([unique_scores[is_repeated], counts[is_repeated]]),
        ):
            end_offsets = np.append(
                np.searchsorted(entries[:, 0], boundaries, "right"), len(entries)
            )
            score_lists.append(
                to_binary_array(
                    entries.astype(np.float64, copy=False),
                    end_offsets * 8 * entries.shape[1],
                )
            )
    range_ids = np.arange(len(boundaries) + 1, dtype=np.int32)
    return pa.record_batch(
        [np.full_like(range_ids, variant), range_ids, *score_lists],
        schema=SCORE_COUNTS_SCHEMA,
    )


def _count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    score_lists = [
        flatten_binary_array(tallies[name])[0].view(np.float64)
        for name in _SCORE_LIST_COLUMNS
    ]
    neg_singles, (neg_repeats, inverse) = np.sort(score_lists[0]), np.unique(
        score_lists[1][::2], return_inverse=True
    )
    cum_repeat_counts = np.append(
        0.0, np.bincount(inverse, score_lists[1][1::2]).cumsum()
    )
    pos_scores = np.append(np.sort(score_lists[2]), score_lists[3][::2])
    pos_counts = np.append(np.ones(len(score_lists[2])), score_lists[3][1::2])
    n_below, n_at_or_below = (
        np.searchsorted(neg_singles, pos_scores, side)
        + cum_repeat_counts[np.searchsorted(neg_repeats, pos_scores, side)]
        for side in ("left", "right")
    )
    class_totals = {
        "positive": [pos_counts.sum()],
        "negative": [len(neg_singles) + cum_repeat_counts[-1]],
    }
    group_keys = {name: tallies[name][:1] for name in ("variant", "range")}
    return pa.table(
        group_keys
        | class_totals
        | {"won": [pos_counts @ (n_below + n_at_or_below) / 2]}
    )


def compute_variant_aucs(tallies: DataFrame, n_scores: int = 0) -> DataFrame:
    """Compute each variant's AUC from the concordant pairs within each score range and against all lower ranges.

    If ``n_scores``, the total number of scores across variants, is given, partitions are sized to avoid spilling.
    """
    lower_negatives = F.sum("negative").over(
        Window.partitionBy("variant").orderBy("range")
    ) - F.col("negative")
    return (
        tallies.repartition(
            max(task_count(tallies.sparkSession), n_scores // SCORES_PER_PARTITION),
            "variant",
            "range",
        )
        .groupBy("variant", "range")
        .applyInArrow(
            _count_concordant_pairs,
            "variant int, range int, positive double, negative double, won double",
        )
        .withColumn("won", F.col("won") + F.col("positive") * lower_negatives)
        .groupBy("variant")
        .agg(F.try_divide(F.sum("won"), F.sum("positive") * F.sum("negative")))
    )
