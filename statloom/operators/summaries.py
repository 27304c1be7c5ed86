"""Frequency counts, proportions and multi-column summaries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StructField,
)

from statloom.functions.aggregates import best, sum_or_zero
from statloom.functions.values import ColumnLike, nan_to_null, quoted
from statloom.operators.columns import named
from statloom.operators.joins import join_group_summary
from statloom.operators.quantiles import describe_counts
from statloom.plans.lineage import truncate_lineage
from statloom.plans.placement import create_small_df


def count_by(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Return the row count ``n`` for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def with_share(
    df: DataFrame, amount: str, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add each row's share of its group's total amount."""
    totals = df.groupBy(*by).agg(F.sum(amount).alias("_total"))
    return (
        join_group_summary(df, totals, by)
        .withColumn(name, F.try_divide(amount, "_total"))
        .drop("_total")
    )


def most_frequent(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's non-null mode with its count ``n`` and ``share``. Ties resolve to the smallest value."""
    counts = count_by(df.filter(F.col(value).isNotNull()), *by, value)
    modes_df = counts.groupBy(*by).agg(
        best("n", value).alias("top"), F.sum("n").alias("total")
    )
    top = F.col("top")
    return modes_df.select(
        *by,
        top.label.alias(value),
        top.score.alias("n"),
        (top.score / F.col("total")).alias("share"),
    )


def stacked_bar_segments(
    df: DataFrame,
    bar_keys: Sequence[str],
    fill: str,
    weight: ColumnLike | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the segments of a stacked bar chart.

    Columns: ``n`` (row count, or sum of ``weight``), ``share``, ``stack_low``, ``stack_high``. ``fill`` is the
    low-cardinality column that determines segment colour; its values are stacked in ascending order.
    """
    segment_size = F.count("*") if weight is None else sum_or_zero(weight)
    bar_window = Window.partitionBy(*bar_keys)
    running_total = F.sum("n").over(bar_window.orderBy(F.asc_nulls_last(fill)))
    segments = df.groupBy(*bar_keys, fill).agg(segment_size.alias("n"), *extra)
    return segments.withColumns(
        {
            "share": F.try_divide("n", F.sum("n").over(bar_window)),
            "stack_low": running_total - F.col("n"),
            "stack_high": running_total,
        }
    )


def _normalise_missing(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    return (
        nan_to_null(column)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else column
    )


def summarise_across(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to multiple columns in one pass, treating NaN as null.

    Returns one row per group and ``column_name``.
    """
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                aggregate(_normalise_missing(df.schema[name])).alias(label)
                for label, aggregate in statistics.items()
            ),
        )
        for name in named(df, columns)
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*results).alias("_results"))
        .select(*by, F.inline("_results"))
    )


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_missing`` and ``n_present`` for every non-grouping column."""
    statistics = {
        "n_missing": lambda column: F.count_if(column.isNull()),
        "n_present": F.count,
    }
    return summarise_across(
        df, [name for name in df.columns if name not in by], statistics, by
    )


def _count_column_values(
    df: DataFrame,
    columns: Sequence[str],
    build_exprs: Callable[[StructField], tuple[str, str]],
) -> DataFrame:
    """Unpivot ``columns`` and count rows by column index (``place``), ``value`` and ``text``.

    ``build_exprs`` returns the SQL expressions for a field's numeric ``value`` and string ``text``.
    """
    expr_pairs = (build_exprs(df.schema[name]) for name in columns)
    stack_args = ", ".join(
        f"{i}, nanvl(double({v}), NULL), string({t})"
        for i, (v, t) in enumerate(expr_pairs)
    )
    long_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (place, value, text)"
    )
    return count_by(long_df, "place", "value", "text")


def most_common_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode as a string, with ``top_count``, ``n_missing`` and ``n_distinct`` (including null).

    Ties resolve to the smallest value, compared numerically for numeric columns.
    """

    def build_exprs(field: StructField) -> tuple[str, str]:
        name = quoted(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return (
            (name, f"if(isnan({name}), NULL, {name})") if is_numeric else ("NULL", name)
        )

    is_missing = F.col("text").isNull()
    column_stats = (
        _count_column_values(df, named(df, columns), build_exprs)
        .groupBy("place")
        .agg(
            best(F.when(~is_missing, F.col("n")), F.struct("value", "text")).alias(
                "top"
            ),
            F.sum(F.when(is_missing, F.col("n"))).alias("n_missing"),
            F.count("*").alias("n_distinct"),
        )
    )
    return (
        create_small_df(
            df.sparkSession, enumerate(columns), "place int, column_name string"
        )
        .join(column_stats, "place", "left")
        .selectExpr(
            "column_name",
            "top.label.text AS top_value",
            "top.score AS top_count",
            "n_missing",
            "n_distinct",
        )
        .fillna(0)
    )


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile each column: position, kind, missing and distinct counts and, if numeric, moments and exact quartiles.

    Choose ``columns`` with the selectors in :mod:`statloom.operators.columns`; the default is all columns. The table is
    scanned once.
    """

    def build_exprs(field: StructField) -> tuple[str, str]:
        name = quoted(field.name)
        if not isinstance(field.dataType, NumericType):
            return "NULL", name
        # Longs and decimals can lose precision as doubles, so keep their string form for an exact distinct count.
        return name, (
            name if isinstance(field.dataType, (LongType, DecimalType)) else "NULL"
        )

    def get_kind(name: str) -> str:
        return "number" if isinstance(df.schema[name].dataType, NumericType) else "text"

    columns = df.columns if columns is None else named(df, columns)
    if not columns:
        raise ValueError("No columns were chosen for the profile.")
    counts = truncate_lineage(_count_column_values(df, columns, build_exprs))
    is_present = F.col("value").isNotNull() | F.col("text").isNotNull()
    count_stats = counts.groupBy("place").agg(
        F.sum(F.when(~is_present, F.col("n"))).alias("n_missing"),
        F.sum(F.when(is_present, F.col("n"))).alias("n_present"),
        F.count_if(is_present).alias("n_distinct"),
    )
    numeric_stats = describe_counts(
        counts.filter(F.col("value").isNotNull()).drop("text"), ["place"]
    ).selectExpr(
        "place",
        "mean AS mean_value",
        "sd AS sd_value",
        "min AS min_value",
        "q1",
        "median AS median_value",
        "q3",
        "max AS max_value",
    )
    column_metadata = [
        (i, name, df.columns.index(name) + 1, get_kind(name))
        for i, name in enumerate(columns)
    ]
    return (
        create_small_df(
            df.sparkSession,
            column_metadata,
            "place int, column_name string, position int, kind string",
        )
        .join(count_stats, "place", "left")
        .fillna(0)
        .join(numeric_stats, "place", "left")
        .drop("place")
    )


def build_load_report(df: DataFrame) -> DataFrame:
    """Report each loaded column's inferred type, null and non-null counts, and mean or total string length."""

    def summarise_field(position: int, field: StructField) -> Column:
        column = F.col(quoted(field.name))
        is_numeric = isinstance(field.dataType, NumericType)
        n_chars = F.coalesce(F.sum(F.length(column.cast("string"))), F.lit(0))
        metrics = {
            "column_name": F.lit(field.name),
            "position": F.lit(position),
            "inferred_type": F.lit(field.dataType.simpleString()),
            "n_missing": F.count("*") - F.count(column),
            "n_present": F.count(column),
            "mean_value": (F.avg(column) if is_numeric else F.lit(None)).cast("double"),
            "n_chars": (F.lit(None) if is_numeric else n_chars).cast("bigint"),
        }
        return F.struct(*(value.alias(name) for name, value in metrics.items()))

    summaries = F.array(
        *(
            summarise_field(position, field)
            for position, field in enumerate(df.schema, start=1)
        )
    )
    return df.agg(summaries.alias("columns")).select(F.inline("columns"))
