"""Permutation importance: the drop in a model's AUC when a group of features is permuted across all rows.

Each repeat generates its own random row order, and a row takes its permuted features from the row at the same position
in that order. Each block of positions is scored for all features and repeats at once. The hundreds of scores per row
are shuffled as sorted lists, bucketed by score range, from which each AUC is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.functions.numeric import seeded_hash, steps
from statloom.models.explain import Predict
from statloom.models.features import FEATURES, SCORE_DIGITS, Examples, prediction
from statloom.models.ranking import (
    SCORES_PER_RANGE,
    SCORE_COUNTS_SCHEMA,
    count_scores_by_range,
    compute_variant_aucs,
)
from statloom.operators.ordering import report_rank, with_row_number
from statloom.plans.binary import pack_rows, unpack_rows
from statloom.plans.passes import as_matrix
from statloom.plans.placement import group_by_task, create_small_df

SCORES_PER_BLOCK = 4_000_000


def permutation_importance(
    test: Examples,
    models: Mapping[str, Predict],
    groups: Mapping[str, Sequence[int]],
    n_repeats: int,
    seed: int = 0,
    scores_per_range: int = SCORES_PER_RANGE,
) -> DataFrame:
    """Compute permutation importance per ``model`` and ``feature``.

    The result has ``baseline_auc``, ``mean_drop``, ``sd_drop`` (population standard deviation) and ``drop_rank``.
    ``groups`` maps each feature name to the indices in the feature array that are permuted together.
    """
    # A variant is a (model, group, repeat) tuple; repeat 0 is the model's unpermuted baseline.
    variants = [(model, None, 0) for model in models]
    variants += [
        (model, group, repeat)
        for model in models
        for group in groups
        for repeat in range(1, n_repeats + 1)
    ]
    n_ranges = math.ceil(test.n_rows / scores_per_range)
    boundaries = {
        model: _compute_range_boundaries(test.rows, predict, n_ranges)
        for model, predict in models.items()
    }
    label, n_features = test.label, len(test.names)

    def pack_features(vectors: pa.Array) -> pa.Array:
        return pack_rows(as_matrix(vectors))

    def score_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("_repeat", "ascending"), ("position", "ascending")])
        permutations = unpack_rows(block[FEATURES], n_features).reshape(
            n_repeats + 1, len(block) // (n_repeats + 1), -1
        )
        original = permutations[0]
        inputs = np.asfortranarray(permutations[0].copy())
        is_positive = block[label].to_numpy()[: len(original)] == 1
        count_batches = []
        for variant_idx, (model, group, repeat) in enumerate(variants):
            feature_indices = list(groups.get(group, ()))
            inputs[:, feature_indices] = permutations[repeat][:, feature_indices]
            scores = np.round(models[model](inputs), SCORE_DIGITS)
            count_batches.append(
                count_scores_by_range(
                    variant_idx, scores, is_positive, boundaries[model]
                )
            )
            inputs[:, feature_indices] = original[:, feature_indices]
        return pa.Table.from_batches(count_batches).combine_chunks()

    spark = test.rows.sparkSession
    n_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(test.n_rows * len(variants) / SCORES_PER_BLOCK),
    )
    repeated_keys_df = test.rows.select(
        test.key, F.explode(steps(n_repeats + 1)).alias("_repeat")
    )
    positions_df = with_row_number(
        repeated_keys_df,
        [seeded_hash(seed, "_repeat", test.key), test.key],
        ["_repeat"],
    )
    # Features are shuffled once per repeat, so pack them first to reduce the shuffle size.
    packed_df = test.rows.select(
        test.key, label, F.arrow_udf(pack_features, "binary")(FEATURES).alias(FEATURES)
    )
    permuted_df = positions_df.join(packed_df, test.key)
    blocks = group_by_task(
        permuted_df.withColumn("_block", F.expr(f"int(position % {n_blocks})")),
        "_block",
        n_blocks,
    )
    score_counts_df = blocks.applyInArrow(
        score_block, from_arrow_schema(SCORE_COUNTS_SCHEMA)
    )
    auc_rows = compute_variant_aucs(
        score_counts_df, test.n_rows * len(variants)
    ).collect()
    aucs = {
        variants[variant_idx]: math.nan if auc is None else auc
        for variant_idx, auc in auc_rows
    }
    rows = []
    for model in models:
        baseline = aucs.get((model, None, 0), math.nan)
        for group in groups:
            drops = [
                baseline - aucs.get((model, group, repeat), math.nan)
                for repeat in range(1, n_repeats + 1)
            ]
            rows.append((model, group, baseline, np.mean(drops), np.std(drops)))
    report_df = create_small_df(
        spark,
        rows,
        "model string, feature string, baseline_auc double, mean_drop double, sd_drop double",
    )
    return report_df.withColumn(
        "drop_rank", report_rank(F.desc("mean_drop"), "feature", by=["model"])
    )


def _compute_range_boundaries(
    df: DataFrame, predict: Predict, n_ranges: int
) -> np.ndarray:
    """Return score boundaries for roughly equal-sized ranges. They affect load balancing only, not the result."""
    if n_ranges <= 1:
        return np.empty(0)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return np.unique(
        df.select(prediction(predict).alias("score")).approxQuantile(
            "score", probabilities, 0.1 / n_ranges
        )
    )
