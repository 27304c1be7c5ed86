"""Apply user-defined Python functions to column values and groups using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from statloom.functions.values import ColumnLike
from statloom.operators.columns import columns_except
from statloom.plans.placement import as_schema, task_count

TableFunction = Callable[[pd.DataFrame], pd.DataFrame]


def _parse_data_type(result_type: DataType | str) -> DataType:
    return (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )


def vectorize(
    function: Callable[[Any], Any], result_type: DataType | str
) -> Callable[[ColumnLike], Column]:
    """Wrap a pure scalar function in an Arrow UDF.

    Null and NaN inputs return null without calling the function. For non-nested types, it is called once per distinct
    value in each batch.
    """
    result_type = _parse_data_type(result_type)
    arrow_type = to_arrow_type(result_type)

    def map_values(values: pa.Array) -> pa.Array:
        results = [
            None if value is None or value != value else function(value)
            for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return map_values(values)
        encoded = pc.dictionary_encode(values)
        return map_values(encoded.dictionary).take(encoded.indices)

    return F.arrow_udf(apply, result_type)


def flat_map_column(
    df: DataFrame,
    column: str,
    function: Callable[[Any], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Explode each non-missing value of ``column`` into the ``schema`` tuples that ``function`` returns for it."""
    rows_udf = vectorize(
        lambda value: list(function(value)), ArrayType(as_schema(schema))
    )
    return df.select(*columns_except(df, [column]), F.inline(rows_udf(column)))


def _build_keyed_output(
    df: DataFrame, by: Sequence[str], schema: StructType | str
) -> tuple[StructType, Callable]:
    """Return the output schema including group keys, and a function that prepends those keys to a pandas result."""
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in as_schema(schema)
    }

    def add_keys(
        group: pa.Table | pa.RecordBatch, result: pd.DataFrame
    ) -> pa.RecordBatch:
        keys = {key: pa.repeat(group[key][0], len(result)) for key in by}
        values = {
            name: pa.array(result[name], dtype, from_pandas=True)
            for name, dtype in arrow_types.items()
        }
        return pa.record_batch(keys | values)

    return (
        StructType([*(df.schema[key] for key in by), *as_schema(schema)]).toNullable(),
        add_keys,
    )


def _to_pandas_without_keys(
    rows: pa.Table | pa.RecordBatch, by: Sequence[str]
) -> pd.DataFrame:
    return rows.drop_columns(list(by)).to_pandas(use_threads=False)


def apply_to_groups(
    df: DataFrame, by: Sequence[str], function: TableFunction, schema: StructType | str
) -> DataFrame:
    """Apply a pandas function to each group and return the group keys followed by the ``schema`` columns.

    ``function`` receives an entire group without its key columns, so the largest group must fit in one task's memory.
    For groups of any size, use :func:`map_reduce_groups`.
    """
    output_schema, add_keys = _build_keyed_output(df, by, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(add_keys(group, function(_to_pandas_without_keys(group, by))))

    return (
        df.repartition(task_count(df.sparkSession), *by)
        .groupBy(*by)
        .applyInArrow(apply_to_group, output_schema)
    )


def as_table_function(
    function: Callable[[pd.DataFrame], Any], name: str
) -> TableFunction:
    """Wrap a scalar-returning function so that it returns a one-row pandas DataFrame with the column ``name``."""
    return lambda pdf: pd.DataFrame({name: [function(pdf)]})


def reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[[pd.DataFrame], Any],
    result_type: DataType | str,
    name: str = "value",
) -> DataFrame:
    """Reduce each group to a single value using :func:`apply_to_groups`."""
    schema = StructType([StructField(name, _parse_data_type(result_type))])
    return apply_to_groups(df, by, as_table_function(function, name), schema)


def map_reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    aggregate: TableFunction,
    merge: TableFunction,
    schema: StructType | str,
    finalise: TableFunction = pd.DataFrame,
    result_schema: StructType | str | None = None,
) -> DataFrame:
    """Aggregate groups of any size, computing partial aggregates before the shuffle.

    ``aggregate`` reduces a chunk of a group to a small partial aggregate matching ``schema``. ``merge`` combines
    concatenated partial aggregates into one. ``finalise`` converts the merged aggregate to the result, and by default
    returns it unchanged.
    """
    partial_schema, add_partial_keys = _build_keyed_output(df, by, schema)
    output_schema, add_output_keys = _build_keyed_output(
        df, by, result_schema or schema
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                [*(batch[key] for key in by), pa.array(range(len(batch)))], [*by, ""]
            )
            for row_indices in (
                keys.group_by(by, use_threads=False)
                .aggregate([("", "list")])
                .columns[-1]
            ):
                chunk = batch.take(row_indices.values)
                yield add_partial_keys(
                    chunk, aggregate(_to_pandas_without_keys(chunk, by))
                )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            merged = [
                merge(
                    pd.concat(
                        [*merged, _to_pandas_without_keys(batch, by)], ignore_index=True
                    )
                )
            ]
        yield add_output_keys(batch, finalise(merged[0]))

    partial_df = df.sortWithinPartitions(*by).mapInArrow(
        aggregate_batches, partial_schema
    )
    return partial_df.groupBy(*by).applyInArrow(merge_batches, output_schema)
