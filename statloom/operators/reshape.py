"""Reshape DataFrames between long, wide and nested formats."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.values import quoted
from statloom.operators.columns import named, columns_except
from statloom.operators.ordering import with_row_number

MAX_LEVELS = 1_000


def collect_sorted_levels(
    df: DataFrame, column: str, max_levels: int = MAX_LEVELS
) -> list:
    """Collect the distinct non-null values of a categorical column in ascending order.

    Raises ``ValueError`` if there are more than ``max_levels``.
    """
    rows = df.select(column).dropna().distinct().orderBy(column).take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(
            f"Column {column} has more than {max_levels} different values; is it a category?"
        )
    return [row[0] for row in rows]


def pivot_longer(
    df: DataFrame,
    columns: Sequence[str],
    names_to: str = "name",
    values_to: str = "value",
    keep: Sequence[str] | None = None,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, including nulls. ``keep`` defaults to all other columns."""
    value_cols = [
        F.col(quoted(name)).alias(rename(name)) for name in named(df, columns)
    ]
    return df.unpivot(
        list(map(quoted, columns_except(df, columns) if keep is None else keep)),
        value_cols,
        names_to,
        values_to,
    )


def pivot_table(
    df: DataFrame,
    by: Sequence[str],
    names_from: str,
    agg_expr: Column,
    levels: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot to one column per level, aggregating with ``agg_expr``. Cells with no input rows are null.

    Passing ``levels`` fixes the output columns and avoids an extra pass over the data.
    """
    levels = collect_sorted_levels(df, names_from) if levels is None else list(levels)
    wide_df = df.groupBy(*by).pivot(names_from, levels).agg(agg_expr)
    return wide_df.toDF(*by, *(f"{prefix}{level}" for level in levels))


def pivot_wider(
    df: DataFrame,
    names_from: str,
    values_from: str,
    levels: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot name/value rows into columns. The job fails if multiple rows map to the same cell."""
    id_cols = columns_except(df, [names_from, values_from])
    duplicate_error = F.raise_error(
        f"pivot_wider found several values of {values_from} for one cell; use pivot_table."
    )
    cells_df = df.groupBy(*id_cols, names_from).agg(
        F.when(F.count("*") > 1, duplicate_error)
        .otherwise(F.first(values_from))
        .alias(values_from)
    )
    return pivot_table(
        cells_df, id_cols, names_from, F.first(values_from), levels, prefix
    )


def nest(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    name: str = "data",
    page_rows: int | None = None,
) -> DataFrame:
    """Collect each group's rows into an array of structs, sorted by ``columns``.

    Each array must fit in the memory of one task. For arbitrarily large groups, set ``page_rows`` to paginate: each
    group then produces one row per ``page``, with at most that many elements.
    """
    keys = list(by)
    if page_rows is not None:
        numbered_df = with_row_number(
            df.select(*by, *columns),
            [F.asc_nulls_first(c) for c in columns],
            by,
            "page",
        )
        df = numbered_df.withColumn(
            "page", F.expr(f"(page - 1) div {int(page_rows)} + 1")
        )
        keys = [*by, "page"]
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias(name)
    )


def unnest(df: DataFrame, name: str) -> DataFrame:
    """Explode an array column into one row per element, expanding struct fields into columns."""
    is_struct_array = isinstance(df.schema[name].dataType.elementType, StructType)
    return df.select(
        *columns_except(df, [name]),
        F.inline(name) if is_struct_array else F.explode(name).alias(name),
    )
