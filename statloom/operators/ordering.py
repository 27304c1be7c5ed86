"""Row numbers, running totals and top-k rows, without a window over an entire table or group.

Rows are range-partitioned and sorted, so a group may span partitions. Each partition is then offset by the totals of
the preceding ones. ``order`` is a list of column names or sort expressions such as ``F.desc_nulls_last("delay")``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, quoted
from statloom.operators.joins import join, join_group_summary
from statloom.plans.lineage import truncate_lineage

# Maximum top rows per group that each task emits for merging. Larger limits use distributed row numbering.
MAX_MERGED_ROWS = 1_000

_SLICE = "_slice"
_SEQUENCE = "_sequence"
_SOURCE = "_source"
_PLACE = "_place"


def sort_keys_nulls_last(order: Sequence[ColumnLike]) -> list[Column]:
    """Build sort expressions, treating plain column names as ascending with nulls last."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order]


def _range_sort(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    # Break ties on the source partition ID so that heavily duplicated sort keys still spread over several partitions.
    sorted_df = df.withColumn(_SOURCE, F.spark_partition_id()).orderBy(
        *by, *sort_keys_nulls_last(order), _SOURCE
    )
    indexed = sorted_df.withColumns(
        {_SLICE: F.spark_partition_id(), _SEQUENCE: F.monotonically_increasing_id()}
    )
    return indexed.drop(_SOURCE)


def _sort_and_checkpoint(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    # Range partition boundaries are sampled, so checkpoint before two branches of the plan depend on them.
    return truncate_lineage(_range_sort(df, order, by))


def _is_single_partition(df: DataFrame) -> bool:
    """Return whether adaptive query execution coalesced the data into one partition, so no offsets are needed."""
    return df.rdd.getNumPartitions() <= 1


def _partition_offset(column: str, by: Sequence[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*by).orderBy(_SLICE)) - F.col(column)


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. If ``size`` is given, add the group's row count under that name."""
    sorted_df = _sort_and_checkpoint(df, order, by)
    if _is_single_partition(sorted_df):
        window = Window.partitionBy(_SLICE, *by)
        numbered = sorted_df.coalesce(1).withColumn(
            name, F.row_number().over(window.orderBy(_SEQUENCE)).cast("bigint")
        )
        return (
            numbered.withColumn(size, F.count("*").over(window)) if size else numbered
        ).drop(_SLICE, _SEQUENCE)
    offsets = (
        sorted_df.groupBy(_SLICE, *by)
        .agg(F.count("*").alias("_rows"), F.min(_SEQUENCE).alias("_first"))
        .select(
            _SLICE,
            *by,
            (_partition_offset("_rows", by) - F.col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(Window.partitionBy(*by)).alias("_size"),
        )
    )
    new_columns = [
        (F.col(_SEQUENCE) + F.col("_shift")).alias(name),
        *([F.col("_size").alias(size)] if size else []),
    ]
    return join_group_summary(sorted_df, offsets, [_SLICE, *by]).select(
        *map(quoted, df.columns), *new_columns
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnLike], groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add several row numbers with one global sort. ``groupings`` maps each new column name to its group keys."""
    indexed = _range_sort(df, order, ())
    for name, by in groupings.items():
        locally_sorted = indexed.sortWithinPartitions(*by, _SEQUENCE) if by else indexed
        indexed = locally_sorted.withColumn(
            name, F.monotonically_increasing_id() if by else F.col(_SEQUENCE)
        )
    numbered = sorted_df = truncate_lineage(indexed)
    for name, by in groupings.items():
        counts = sorted_df.groupBy(_SLICE, *by).agg(
            F.count("*").alias("_rows"), F.min(name).alias("_first")
        )
        offsets = counts.select(
            _SLICE,
            *by,
            (_partition_offset("_rows", by) - F.col("_first") + 1).alias("_shift"),
        )
        joined = join_group_summary(numbered, offsets, [_SLICE, *by])
        numbered = joined.withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")
    return numbered.drop(_SLICE, _SEQUENCE)


def _cumsum_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute each struct field's cumulative sum over a partition. A window would re-sort the already sorted rows."""
    carry = {}
    for batch in batches:
        sums = {
            name: batch.field(name).to_numpy().cumsum() + carry.get(name, 0)
            for name in batch.type.names
        }
        carry = {name: values[-1] for name, values in sums.items()}
        yield pa.StructArray.from_arrays(list(sums.values()), list(sums))


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_through`` (inclusive running total) and ``<column>_total`` per group. Values must be non-null."""
    sorted_df = _sort_and_checkpoint(df, order, by)
    if _is_single_partition(sorted_df):
        total_window = Window.partitionBy(_SLICE, *by)
        running_window = total_window.orderBy(_SEQUENCE).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = [
            F.sum(column).over(running_window).alias(f"{column}_through")
            for column in columns
        ]
        totals = [
            F.sum(column).over(total_window).alias(f"{column}_total")
            for column in columns
        ]
        return sorted_df.coalesce(1).select(*df.columns, *running_totals, *totals)
    # A group's offset adds its subtotals from earlier partitions and subtracts the preceding groups in this partition.
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    partition_window = Window.partitionBy(_SLICE).orderBy(_SEQUENCE)
    subtotals = sorted_df.groupBy(_SLICE, *by).agg(
        F.min(_SEQUENCE).alias(_SEQUENCE), *(F.sum(c).alias(c) for c in columns)
    )
    offsets = subtotals.select(
        _SLICE,
        *by,
        *(
            (F.sum(c).over(group_window) - F.sum(c).over(partition_window)).alias(
                f"_{c}_shift"
            )
            for c in columns
        ),
        *(
            F.sum(column).over(Window.partitionBy(*by)).alias(f"{column}_total")
            for column in columns
        ),
    )
    sum_schema = subtotals.select(*columns).schema
    # Mark the UDF as nondeterministic to prevent filter pushdown below the cumulative sums.
    cumsum_udf = F.arrow_udf(_cumsum_partition, sum_schema).asNondeterministic()
    cumsum_df = sorted_df.withColumn(
        "_sums", cumsum_udf(F.struct(*columns).cast(sum_schema))
    )
    return join_group_summary(cumsum_df, offsets, [_SLICE, *by]).select(
        *df.columns,
        *(
            (F.col("_sums")[column] + F.col(f"_{column}_shift")).alias(
                f"{column}_through"
            )
            for column in columns
        ),
        *(f"{column}_total" for column in columns),
    )


def report_rank(*order: ColumnLike, by: Sequence[str] = ()) -> Column:
    """Return a window ``row_number`` for results of bounded size, such as one row per month or per feature."""
    return F.row_number().over(
        Window.partitionBy(*by).orderBy(*sort_keys_nulls_last(order))
    )


def select_row_range(
    df: DataFrame,
    order: Sequence[ColumnLike],
    first: int,
    last: int,
    name: str | None = None,
) -> DataFrame:
    """Return sorted rows ``first`` to ``last``, inclusive. Positions are 1-based; negative ones count from the end.

    If ``name`` is given, add each row's position in the full DataFrame under that name.
    """
    position_col = name or _PLACE
    if 0 < first <= last <= MAX_MERGED_ROWS:
        top_rows = (
            df.orderBy(*sort_keys_nulls_last(order))
            .limit(last)
            .withColumn(position_col, report_rank(*order).cast("bigint"))
        )
        return top_rows.offset(first - 1).drop(_PLACE)
    start, end = (
        F.lit(bound) if bound >= 0 else F.col("_count") + bound + 1
        for bound in (first, last)
    )
    numbered = with_row_number(df, order, name=position_col, size="_count")
    return numbered.filter(F.col(position_col).between(start, end)).drop(
        _PLACE, "_count"
    )


def first_rows(df: DataFrame, order: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order."""
    return select_row_range(df, order, 1, n)


def last_rows(df: DataFrame, order: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the last ``n`` rows in sort order."""
    return select_row_range(df, order, -n, -1) if n else df.limit(0)


def top_k_per_group(
    df: DataFrame,
    k: int,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return each group's top ``k`` rows, numbered from 1. For small ``k``, a task emits at most ``k`` per group."""
    if k > MAX_MERGED_ROWS:
        return (
            with_row_number(df, order, by, name)
            .filter(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("int"))
        )
    candidates = df if by else first_rows(df, order, k)
    return candidates.withColumn(name, report_rank(*order, by=by)).filter(
        F.col(name) <= k
    )


def filter_group_extremes(
    df: DataFrame, value: str, by: Sequence[str] = (), largest: bool = True
) -> DataFrame:
    """Keep the rows with their group's maximum or minimum value, including ties."""
    extremes = df.groupBy(*by).agg(
        (F.max if largest else F.min)(value).alias("_extreme")
    )
    return (
        join_group_summary(df, extremes, by)
        .filter(F.col(value) == F.col("_extreme"))
        .drop("_extreme")
    )


def with_lag(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row. Use this when groups are too large for a ``lag`` window."""
    numbered = with_row_number(df, order, by, _PLACE)
    lagged = numbered.select(
        *by,
        (F.col(_PLACE) + 1).alias(_PLACE),
        *(F.col(name).alias(f"previous_{name}") for name in columns),
    )
    return join(numbered, lagged, [*by, _PLACE], "left", match_nulls=True).drop(_PLACE)


def bind_columns(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[ColumnLike],
    right_order: Sequence[ColumnLike],
    name: str = "place",
) -> DataFrame:
    """Sort two DataFrames with equal row counts and join them on row number, which becomes the first column."""
    left = with_row_number(left, left_order, name=name)
    right = with_row_number(right, right_order, name=name)
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"Cannot put {n_left} rows beside {n_right}.")
    return join(left.select(name, *map(quoted, left.columns[:-1])), right, name)
