"""Partitioning helpers: repartitioning small scans, size-checked broadcasts and creating small DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.plans.lineage import truncate_lineage

MAX_BROADCAST_ROWS = 250_000
MAX_TASKS_PER_CORE = 4
TASKS_PER_PARTITION = 16


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. A larger scan is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a small but compute-heavy shuffle, which adaptive execution would coalesce."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores),
        MAX_TASKS_PER_CORE * cores,
    )


def group_by_task(df: DataFrame, task_col: str, n_tasks: int) -> GroupedData:
    """Group by a column of zero-based task IDs, assigned to partitions round-robin to avoid hash collisions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(min(n_tasks, cores), n_tasks // TASKS_PER_PARTITION, 1), task_col
    ).groupBy(task_col)


def group_evenly(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group equal-sized blocks by zero-based ID, assigned round-robin to at most the session's shuffle partitions."""
    groups_per_partition = math.ceil(
        n_groups / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(
        math.ceil(n_groups / groups_per_partition), number
    ).groupBy(number)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a join input with narrow rows, and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger input is returned without a known partitioning, so that adaptive execution can split skewed join keys.
    """
    materialised_df = truncate_lineage(df)
    return (
        F.broadcast(materialised_df)
        if materialised_df.count() <= max_rows
        else materialised_df.hint("merge")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters. NumPy scalars are accepted and NaN becomes null."""
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), schema
    )
