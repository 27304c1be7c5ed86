"""Cast raw columns to numeric types, filter out non-numeric rows and union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import (
    all_of,
    is_numeric_string,
    nan_to_null,
    quoted,
    to_number,
)
from statloom.operators.columns import named


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. NaN and non-numeric strings become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (to_number if dtypes[name] == "string" else nan_to_null)(quoted(name))
            for name in named(df, columns)
        }
    )


def filter_numeric_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a numeric value in all of ``columns``, and cast those columns to double."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in named(df, columns) if dtypes[name] == "string"]
    non_null_df = df.dropna(subset=[quoted(name) for name in columns])
    numeric_df = non_null_df.filter(
        all_of(*(is_numeric_string(quoted(name)) for name in string_columns))
    )
    return numeric_df.withColumns(
        {name: F.expr(f"try_cast({quoted(name)} AS double)") for name in columns}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
