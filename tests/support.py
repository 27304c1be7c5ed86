"""Test helpers for DataFrame comparison and test data, plus NumPy reference implementations of shared statistics."""

from __future__ import annotations

import math
import tracemalloc
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from statloom.functions.values import NUMBER_PATTERN


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by the given columns, if any."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression, values: Sequence, data_type: str
) -> list:
    """Evaluate an expression over a column ``x`` containing the given values."""
    return [
        row[0]
        for row in spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def numbers(column: pd.Series) -> pd.Series:
    """Cast a column to float, converting strings that do not match ``NUMBER_PATTERN`` to NaN."""
    if column.dtype != object:
        return column.astype(float)
    return column.where(
        column.str.match(NUMBER_PATTERN.replace(r"\z", r"\Z"), na=False)
    ).astype(float)


def write_shuffled_table(
    data_dir: str, name: str, output_dir: Path, num_files: int = 3
) -> str:
    """Copy a table to a new data directory, shuffling its rows and splitting them across multiple files."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for file_index, indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(table)), num_files)
    ):
        pq.write_table(table.take(indices), table_dir / f"{file_index}.parquet")
    return str(output_dir)


def run_check_sql(query: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return pa.table(connection.sql(query))


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares non-float columns first, so floating-point error does not reorder rows."""
    full_key = [
        (value is None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]
    non_float_key = [
        (False, 0) if isinstance(value, float) else entry
        for value, entry in zip(row, full_key)
    ]
    return non_float_key, full_key


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _type_category(data_type: pa.DataType) -> str:
    return "nested" if pa.types.is_nested(data_type) else str(data_type)


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_type_category(field.type) for field in actual.schema] == [
        _type_category(field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    sorted_tables = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed inside the context."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    with patch.object(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    ):
        yield plans


def reference_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.square(column[:, None] - column)
            for column in np.asarray(vectors, float).T
        )
    )


def reference_silhouette_scores(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for distances, label in zip(pairwise_distances(vectors), labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == cluster].mean() for cluster in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist)
            if num_peers and max(inter_dist, intra_dist)
            else 0.0
        )
    return np.array(scores)


def reference_kl_divergence(
    vectors: np.ndarray, embedding: np.ndarray, perplexity: float
) -> float:
    """Compute the exact t-SNE KL divergence over all pairs, finding kernel bandwidths by bisection."""
    n = len(vectors)
    off_diagonal = ~np.eye(n, dtype=bool)
    sq_distances = np.square(pairwise_distances(vectors))[off_diagonal].reshape(n, -1)
    sq_distances -= sq_distances.min(axis=1, keepdims=True)
    low = np.full((n, 1), -20.0)
    high = np.full((n, 1), 20.0)
    for _ in range(25):
        mid = (low + high) / 2
        conditional = np.exp(-np.minimum(np.exp(mid) * sq_distances, 200))
        conditional /= conditional.sum(axis=1, keepdims=True)
        too_wide = -(conditional * np.log(conditional)).sum(
            axis=1, keepdims=True
        ) > math.log(perplexity)
        low = np.where(too_wide, mid, low)
        high = np.where(too_wide, high, mid)
    p = np.zeros((n, n))
    p[off_diagonal] = conditional.ravel()
    p = ((p + p.T) / (2 * n))[off_diagonal]
    q = (1 / (1 + np.square(pairwise_distances(embedding))))[off_diagonal]
    return float(p @ np.log(p / (q / q.sum())))


def reference_r2(target, predicted) -> float:
    return 1 - np.mean(np.square(target - predicted)) / np.var(target)


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def fit_reference_logistic_regression(
    design: np.ndarray, targets: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, treating the first column as the unpenalised intercept."""
    ridge = np.diag([0] + [penalty] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        coefficients += np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (targets - p) - ridge @ coefficients,
        )
    return coefficients
