"""Imputation, scaling and dummy encoding that are fitted on one DataFrame and can be applied to others."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.values import nan_to_null, quoted
from statloom.operators.cleaning import coerce_numbers
from statloom.operators.joins import join_group_summary
from statloom.operators.quantiles import describe
from statloom.operators.reshape import MAX_LEVELS, pivot_longer
from statloom.operators.summaries import count_by
from statloom.plans.passes import CachedBlocks, RowBlocks, as_matrix
from statloom.plans.placement import create_small_df

FEATURES = "features"
MAX_COLLECTED_VALUES = 100_000
# Round scores so that identical rows tie exactly, regardless of their position in a matrix product.
SCORE_DIGITS = 12


@dataclass(frozen=True)
class Examples:
    """A dataset with a unique ``key``, a ``label`` and a ``features`` array whose feature names are ``names``."""

    rows: DataFrame
    key: str
    label: str
    names: Sequence[str]
    n_rows: int

    def _columns(self, extra: Sequence[Column]) -> list[Column | str]:
        if not self.n_rows:
            raise ValueError("There are no rows to train on.")
        return [self.label, FEATURES, *extra]

    def blocks(self, *extra: Column) -> RowBlocks:
        """Randomly partition the rows into cached matrices of the label, features and ``extra`` columns, in order."""
        return RowBlocks(self.rows, self.key, self._columns(extra), self.n_rows)

    def blocks_in_place(self, *extra: Column) -> CachedBlocks:
        """Cache the same columns as :meth:`blocks` without a shuffle, for models that only sum over rows."""
        return CachedBlocks.where_they_lie(self.rows.select(*self._columns(extra)))


def prediction(
    predict: Callable[[np.ndarray], np.ndarray],
    evaluate_once: bool = False,
    together: int = 1,
) -> Column:
    """Score the ``features`` column by calling ``predict`` on each Arrow batch as a matrix.

    ``evaluate_once`` marks the UDF nondeterministic, so filter pushdown cannot duplicate an expensive call. For
    functions with high per-call overhead, batches are concatenated until they have at least ``together`` rows.
    """

    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(np.round(predict(as_matrix(vectors)), SCORE_DIGITS))

    def score_buffered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= together:
                yield score(pa.concat_arrays(buffer))
                buffer = []
        if buffer:
            yield score(pa.concat_arrays(buffer))

    score_udf = F.arrow_udf(score_buffered if together > 1 else score, "double")
    return (score_udf.asNondeterministic() if evaluate_once else score_udf)(FEATURES)


@dataclass(frozen=True)
class EncodedFeature:
    """One model input: the centred and scaled ``parent`` column, or an indicator for one ``level`` of it."""

    parent: str
    level: int | str | None = None
    centre: float = 0.0
    scale: float = 1.0

    @property
    def name(self) -> str:
        """The source column name, suffixed with the level for an indicator."""
        return self.parent if self.level is None else f"{self.parent}_{self.level}"

    def encode(self, raw_value: float | str) -> float:
        """Encode a raw value of the source column."""
        return (
            (raw_value - self.centre) / self.scale
            if self.level is None
            else float(raw_value == self.level)
        )

    def decode(self, encoded: float) -> float:
        """Convert an encoded value back to the units of the source column."""
        return encoded * self.scale + self.centre


def _sql_literal(value: float | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


@dataclass(frozen=True)
class FeatureSpec:
    """The columns to standardise, to dummy-encode (dropping the lowest level) and to pass through."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    flags: Sequence[str] = ()

    @property
    def parents(self) -> list[str]:
        """All source columns."""
        return [*self.numeric, *self.categorical, *self.flags]

    def fit(self, df: DataFrame) -> Encoder:
        """Compute exact medians and post-imputation moments of numeric columns, and levels and modes of the rest.

        Value counts for all columns are computed in one pass. If there are too many distinct values to collect, the
        numeric columns are aggregated on the cluster instead.
        """
        discrete = [*self.categorical, *self.flags]
        if (counts := _collect_value_counts(df, self.parents)) is not None:
            numeric_stats = {
                name: _NumericStats.from_counts(counts[name]) for name in self.numeric
            }
        else:
            counts, numeric_stats = _collect_value_counts(
                df, discrete
            ), _NumericStats.on_cluster(df, self.numeric)
        high_cardinality = [
            name
            for name in discrete
            if counts is None or len(counts[name]) > MAX_LEVELS
        ]
        if high_cardinality:
            raise ValueError(
                f"Too many levels to encode among {', '.join(high_cardinality)}; the limit is {MAX_LEVELS}."
            )

        levels = {name: sorted(counts[name].keys() - {None}) for name in discrete}
        fill_values = {name: numeric_stats[name].median for name in self.numeric}
        fill_values |= {
            name: max(levels[name], key=counts[name].get, default=0)
            for name in discrete
        }
        features = [
            *(numeric_stats[name].feature(name) for name in self.numeric),
            *(
                EncodedFeature(name, level)
                for name in self.categorical
                for level in levels[name][1:]
            ),
            *map(EncodedFeature, self.flags),
        ]
        return Encoder(self, tuple(features), fill_values, levels)


def _collect_value_counts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Counter] | None:
    """Collect value counts per column, keying missing values as ``None``. Return ``None`` if there are too many."""
    counts = {name: Counter() for name in columns}
    if not columns:
        return counts
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"{index}, NULL, {quoted(name)}"
            if dtypes[name] == "string"
            else f"{index}, double({quoted(name)}), NULL"
        )
        for index, name in enumerate(columns)
    )
    stacked_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (place, number, text)"
    )
    counts_df = count_by(
        stacked_df, "place", nan_to_null("number"), F.col("text").cast("string")
    )
    rows = counts_df.take(MAX_COLLECTED_VALUES + 1)
    for index, number, text, n in rows:
        counts[columns[index]][
            text if number is None else int(number) if number.is_integer() else number
        ] = n
    return counts if len(rows) <= MAX_COLLECTED_VALUES else None


@dataclass(frozen=True)
class _NumericStats:
    """The fraction (``share``) of non-missing values in a column, and their median, mean and population variance."""

    share: float = 0.0
    median: float = 0.0
    mean: float = 0.0
    variance: float = 0.0

    @classmethod
    def from_counts(cls, counts: Counter) -> _NumericStats:
        if not counts.keys() - {None}:
            return cls()
        values, n = np.array(
            sorted(entry for entry in counts.items() if entry[0] is not None), float
        ).T
        median_indices = np.searchsorted(
            n.cumsum(), [(n.sum() - 1) // 2, n.sum() // 2], side="right"
        )
        median = values[median_indices].mean()
        mean = median + np.average(values - median, weights=n)
        return cls(
            *map(
                float,
                (
                    n.sum() / counts.total(),
                    median,
                    mean,
                    np.average((values - mean) ** 2, weights=n),
                ),
            )
        )

    @classmethod
    def on_cluster(
        cls, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, _NumericStats]:
        stats = dict.fromkeys(columns, cls())
        if columns:
            n_rows = df.count()
            long_df = pivot_longer(coerce_numbers(df, columns), columns, keep=[])
            for row in describe(long_df, "value", ["name"]).fillna(0).collect():
                stats[row["name"]] = cls(
                    row.n / n_rows,
                    row["median"],
                    row["mean"],
                    row.sd**2 * (1 - 1 / row.n),
                )
        return stats

    def feature(self, name: str) -> EncodedFeature:
        """Return the feature that standardises the column after median imputation."""
        mean_offset = self.mean - self.median
        stddev = math.sqrt(
            self.share * self.variance + self.share * (1 - self.share) * mean_offset**2
        )
        return EncodedFeature(
            name, None, self.median + self.share * mean_offset, stddev or 1.0
        )


@dataclass(frozen=True)
class Encoder:
    """A fitted :class:`FeatureSpec`. Missing values are imputed from ``fills``; unseen levels encode as all zeros."""

    spec: FeatureSpec
    features: tuple[EncodedFeature, ...]
    fills: Mapping[str, float | str]
    levels: Mapping[str, list]

    def __post_init__(self) -> None:
        spec = self.spec
        n_dummies = sum(len(self.levels[name][1:]) for name in spec.categorical)
        n_features = len(spec.numeric) + n_dummies + len(spec.flags)
        if len(set(self.names)) != n_features:
            raise ValueError(
                f"{len(set(self.names))} different feature names for an encoding of width {n_features}."
            )

    @property
    def names(self) -> list[str]:
        """The feature names in order: numeric features, dummies, flags."""
        return [feature.name for feature in self.features]

    def places(self, *parents: str) -> list[int]:
        """Return the indices of the features derived from the given source columns."""
        return [
            index
            for index, feature in enumerate(self.features)
            if feature.parent in parents
        ]

    def setting(self, parent: str, raw_value: float | str) -> dict[int, float]:
        """Encode a raw value of a source column as a mapping from feature index to encoded value."""
        return {
            index: self.features[index].encode(raw_value)
            for index in self.places(parent)
        }

    def vector(self, parents: Sequence[str] | None = None) -> Column:
        """Assemble the features of the given source columns (all by default) into an array of doubles."""
        selected = (
            self.features[index]
            for index in self.places(
                *(self.spec.parents if parents is None else parents)
            )
        )
        return F.expr(f"array({', '.join(map(self._formula, selected))})").cast(
            "array<double>"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        return df.withColumn(FEATURES, self.vector())

    def describe(
        self, spark: SparkSession, coefficients: Sequence[float] | None = None
    ) -> DataFrame:
        """Return the ``position``, ``feature`` name and ``parent`` of each input, plus its ``coefficient`` if given."""
        rows = [
            (position, feature.name, feature.parent)
            for position, feature in enumerate(self.features, start=1)
        ]
        schema = "position int, feature string, parent string"
        if coefficients is None:
            return create_small_df(spark, rows, schema)
        if len(coefficients) != len(rows):
            raise ValueError(
                f"{len(coefficients)} coefficients do not match {len(rows)} encoded features."
            )
        return create_small_df(
            spark,
            [(*row, value) for row, value in zip(rows, coefficients)],
            f"{schema}, coefficient double",
        )

    def _formula(self, feature: EncodedFeature) -> str:
        fill_value = self.fills[feature.parent]
        source = quoted(feature.parent)
        value_expr = (
            source if isinstance(fill_value, str) else f"nanvl(double({source}), NULL)"
        )
        imputed_expr = f"coalesce({value_expr}, {_sql_literal(fill_value)})"
        if feature.level is not None:
            return f"double({imputed_expr} = {_sql_literal(feature.level)})"
        if feature.parent in self.spec.flags:
            return imputed_expr
        return f"({imputed_expr} - {_sql_literal(feature.centre)}) / {_sql_literal(feature.scale)}"


def with_min_max_scale(
    df: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a column min-max scaled to [0, 1] within each group; constant groups map to 0."""
    value = nan_to_null(column)
    ranges_df = df.groupBy(*by).agg(
        F.min(value).alias("_low"), (F.max(value) - F.min(value)).alias("_range")
    )
    scaled = (value - F.col("_low")) / (F.col("_range") + 1e-12)
    return (
        join_group_summary(df, ranges_df, by)
        .withColumn(name, scaled)
        .drop("_low", "_range")
    )
