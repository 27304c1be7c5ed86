"""Seeded train/test splits and cross-validation folds of exact size.

Rows are ordered by a seeded hash of their key. A few histogram passes find the hash values at the split boundaries,
and the split itself is a column expression, so the table is never sorted, shuffled or joined.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.conditional import case_when, recode
from statloom.functions.numeric import seeded_hash
from statloom.functions.values import ColumnLike, as_column, double

MAX_STRATA = 100
_BITS_PER_PASS = 10
_MAX_COLLECT_ROWS = 2**_BITS_PER_PASS


@dataclass(frozen=True)
class SplitPlan:
    """Column expressions that assign each row to the test set or a training fold.

    The expressions are null for rows that belong to no stratum. ``fold`` is also null for test rows.
    """

    is_test: Column
    fold: Column
    stratum: Column
    train_sizes: Mapping[Hashable, int]
    test_sizes: Mapping[Hashable, int]

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        """The number of test rows."""
        return sum(self.test_sizes.values())

    @property
    def class_weight(self) -> Column:
        """Balanced class weights for training rows: every stratum has the same total weight, and the mean is 1."""
        sizes = {stratum: size for stratum, size in self.train_sizes.items() if size}
        weights = {
            stratum: self.n_train / (len(sizes) * size)
            for stratum, size in sizes.items()
        }
        return (
            F.when(~self.is_test, recode(self.stratum, weights))
            if weights
            else double(None)
        )


def plan_split(
    df: DataFrame,
    key: str,
    test_fraction: float,
    seed: int,
    stratify: ColumnLike | None = None,
    folds: int = 1,
    purpose: str = "test",
) -> SplitPlan:
    """Hold out exactly ceil(``test_fraction`` * n) rows and assign the rest to ``folds`` folds, numbered from 1.

    ``key`` must be unique. With ``stratify``, each class is split proportionally, to within one row, and rows with a
    null class are excluded. A test fraction of 0 gives plain k-fold assignment. Splits with the same seed are
    independent if their ``purpose`` differs.
    """
    if not 0 <= test_fraction <= 1 or folds < 1:
        raise ValueError(
            "A split needs a test share between 0 and 1 and at least one fold."
        )
    stratum = F.lit(True) if stratify is None else as_column(stratify)
    row_hash = seeded_hash(seed, F.lit(purpose), key)
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("draw")).filter(
        F.col("stratum").isNotNull()
    )
    shift = 64 - _BITS_PER_PASS
    histograms = _collect_histograms(hashes_df, shift, MAX_STRATA * _MAX_COLLECT_ROWS)
    sizes = {
        label: sum(histogram.values())
        for label, histogram in sorted(histograms.items())
    }
    test_sizes = _allocate_largest_remainder(sizes, test_fraction)
    train_sizes = {label: size - test_sizes[label] for label, size in sizes.items()}

    # Split 0 is the test set and splits 1 to k are the folds. Each covers a contiguous hash range within its stratum.
    end_ranks = {}
    for label, n_train in train_sizes.items():
        split_sizes = [
            test_sizes[label],
            *((n_train + folds - fold) // folds for fold in range(1, folds + 1)),
        ]
        end_ranks |= {
            (label, split_id): end
            for split_id, end in enumerate(accumulate(split_sizes))
            if split_sizes[split_id]
        }
    upper_bounds = _find_draws_at_ranks(hashes_df, end_ranks, histograms, shift)
    branches = [
        ((stratum == label) & (row_hash <= bound), split_id)
        for (label, split_id), bound in upper_bounds.items()
    ]
    split_id = case_when(*branches) if branches else F.lit(None).cast("int")
    return SplitPlan(
        split_id == 0, F.when(split_id > 0, split_id), stratum, train_sizes, test_sizes
    )


def _allocate_largest_remainder(
    sizes: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    """Allocate ceil(``fraction`` * total) rows across strata proportionally, using the largest remainder method."""
    quotas = {
        label: size * Fraction(fraction).limit_denominator(1_000_000)
        for label, size in sizes.items()
    }
    n_unallocated = math.ceil(sum(quotas.values())) - sum(
        map(math.floor, quotas.values())
    )
    rounded_up = sorted(quotas, key=lambda label: -(quotas[label] % 1))[:n_unallocated]
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in quotas.items()
    }


def _collect_histograms(
    hashes_df: DataFrame, shift: int, max_buckets: int
) -> dict[Hashable, dict[int, int]]:
    """Collect a histogram of hashes per stratum, bucketed by dropping the lowest ``shift`` bits."""
    bucket_counts = (
        hashes_df.groupBy("stratum", F.shiftright("draw", shift))
        .count()
        .take(max_buckets + 1)
    )
    histograms: dict[Hashable, dict[int, int]] = {}
    for stratum, bucket, count in bucket_counts:
        histograms.setdefault(stratum, {})[bucket] = count
    if len(bucket_counts) > max_buckets or len(histograms) > MAX_STRATA:
        raise ValueError(f"Cannot stratify by more than {MAX_STRATA} classes.")
    return histograms


def _find_draws_at_ranks(
    hashes_df: DataFrame, ranks: Mapping[tuple, int], histograms: Mapping, shift: int
) -> dict[tuple, int]:
    """Find the hash at the given rank for each ``(stratum, split_id)`` by refining histograms (radix select)."""
    # Each search tracks its current bucket and the target rank within that bucket.
    searches = {target: (None, rank) for target, rank in ranks.items()}
    bits_added = 0
    while searches:
        max_bucket_size = 0
        for target, (parent, rank) in searches.items():
            histogram = histograms[target[0]]
            buckets = sorted(
                bucket
                for bucket in histogram
                if parent is None or bucket >> bits_added == parent
            )
            prefix_sums = [0, *accumulate(histogram[bucket] for bucket in buckets)]
            bucket_index = bisect_left(prefix_sums, rank) - 1
            searches[target] = buckets[bucket_index], rank - prefix_sums[bucket_index]
            max_bucket_size = max(max_bucket_size, histogram[buckets[bucket_index]])
        if shift == 0:
            break
        bucket_filter = _search_bucket_filter(searches, shift)
        bits_added = (
            shift
            if max_bucket_size <= _MAX_COLLECT_ROWS
            else min(_BITS_PER_PASS, shift)
        )
        shift -= bits_added
        histograms = _collect_histograms(
            hashes_df.filter(bucket_filter), shift, len(searches) * _MAX_COLLECT_ROWS
        )
    return {target: hash_value for target, (hash_value, _) in searches.items()}


def _search_bucket_filter(
    searches: Mapping[tuple, tuple[int, int]], shift: int
) -> Column:
    buckets_by_stratum: dict[Hashable, list[int]] = {}
    for (stratum, _), (bucket, _) in searches.items():
        buckets_by_stratum.setdefault(stratum, []).append(bucket)
    bucket = F.shiftright("draw", shift)
    return case_when(
        *(
            (F.col("stratum") == stratum, bucket.isin(buckets))
            for stratum, buckets in buckets_by_stratum.items()
        )
    )
