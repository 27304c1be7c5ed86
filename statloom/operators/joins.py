"""Equi-joins with unambiguous output columns, plus join audits and table comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.aggregates import sum_or_zero
from statloom.functions.values import all_of, quoted
from statloom.operators.columns import named, columns_except, unused_column_prefix
from statloom.plans.lineage import truncate_lineage
from statloom.plans.placement import MAX_BROADCAST_ROWS

JoinKeys = str | Sequence[str] | Mapping[str, str] | None

# Whether each join type keeps unmatched rows from its (left, right) side.
KEEPS_UNMATCHED = {
    "inner": (False, False),
    "left": (True, False),
    "right": (False, True),
    "full": (True, True),
}
_FILTERING_JOIN_TYPES = ("semi", "anti")

# A join key gets one salt bucket per HOT_KEY_ROWS rows. No key outside the top 10,000 can exceed 0.01% of a table.
HOT_KEY_ROWS = 500_000
MAX_HOT_KEYS = 10_000


def resolve_join_keys(
    left: DataFrame, right: DataFrame, by: JoinKeys
) -> dict[str, str]:
    """Map left join key names to right join key names. If ``by`` is None, all shared columns are used."""
    if by is None:
        by = [name for name in left.columns if name in right.columns]
    elif isinstance(by, str):
        by = [by]
    key_map = dict(by) if isinstance(by, Mapping) else {name: name for name in by}
    if not key_map:
        raise ValueError(
            "A join needs at least one key, and the tables share no column name."
        )
    return dict(zip(named(left, key_map), named(right, key_map.values())))


def join(
    left: DataFrame,
    right: DataFrame,
    by: JoinKeys = None,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``right``, ``full``, ``semi`` or ``anti`` join.

    ``by`` is a column name, a sequence of names or a mapping from left to right names. Each join key appears once,
    under its left name, and other overlapping columns get ``suffixes``. ``match_nulls`` enables null-safe equality.
    """
    if how not in (*KEEPS_UNMATCHED, *_FILTERING_JOIN_TYPES):
        raise ValueError(f"Unknown kind of join: {how!r}.")
    key_map = resolve_join_keys(left, right, by)
    value_columns = (
        []
        if how in _FILTERING_JOIN_TYPES
        else columns_except(right, list(key_map.values()))
    )
    overlapping = set(value_columns) & set(left.columns)
    right_names = {
        name: name + suffixes[1] if name in overlapping else name
        for name in value_columns
    }
    right_keys = {
        name: f"{unused_column_prefix(left, right)}key_{index}"
        for index, name in enumerate(key_map)
    }
    right = right.select(
        *(
            F.col(quoted(key_map[name])).alias(alias)
            for name, alias in right_keys.items()
        ),
        *(F.col(quoted(name)).alias(alias) for name, alias in right_names.items()),
    )
    equality_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"{quoted(name)} {equality_op} {alias}"
            for name, alias in right_keys.items()
        )
    )

    def build_left_expr(name: str) -> str:
        if name not in key_map:
            return (
                f"{quoted(name)} AS {quoted(name + suffixes[0])}"
                if name in overlapping
                else quoted(name)
            )
        if how in ("right", "full"):
            return f"coalesce({quoted(name)}, {right_keys[name]}) AS {quoted(name)}"
        return quoted(name)

    joined = left.join(right, condition, how)
    return joined.selectExpr(
        *map(build_left_expr, left.columns), *map(quoted, right_names.values())
    )


def salt_hot_keys(
    rows: DataFrame, table: DataFrame, key_map: Mapping[str, str]
) -> tuple[DataFrame, DataFrame, str]:
    """Add a salt column to both sides of a skewed join, and return both DataFrames and the salt column's name.

    Each hot key in ``rows`` is spread over several salt buckets, and its rows in ``table`` are replicated per bucket.
    """
    buckets_col, salt_col = (
        unused_column_prefix(rows, table) + name for name in ("parts", "salt")
    )
    bucket_counts = rows.groupBy(*map(quoted, key_map)).agg(
        F.ceil(F.count("*") / HOT_KEY_ROWS).alias(buckets_col)
    )
    hot_keys = F.broadcast(
        truncate_lineage(
            bucket_counts.filter(F.col(buckets_col) > 1)
            .orderBy(F.desc(buckets_col))
            .limit(MAX_HOT_KEYS)
        )
    )
    n_buckets = F.coalesce(buckets_col, F.lit(1))
    salted = join(rows, hot_keys, list(key_map), "left", match_nulls=True).withColumn(
        salt_col, F.spark_partition_id() % n_buckets
    )
    table_with_buckets = join(
        table,
        hot_keys,
        {right: left for left, right in key_map.items()},
        "left",
        match_nulls=True,
    )
    replicated = table_with_buckets.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop(buckets_col),
        replicated.drop(buckets_col).hint("merge"),
        salt_col,
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    by: JoinKeys = None,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_nulls: bool = False,
    row_weight: int = 1,
    is_scan: bool = False,
) -> DataFrame:
    """Join large, possibly skewed data to a narrow table with a ``left``, ``inner``, ``semi`` or ``anti`` :func:`join`.

    ``table`` is broadcast if its row count times ``row_weight`` is within the broadcast limit; otherwise hot keys are
    salted. It is materialised once, unless ``is_scan`` indicates that re-reading it is just as cheap.
    """
    if how in ("right", "full"):
        raise ValueError("A lookup cannot keep the unmatched rows of its table.")
    key_map = resolve_join_keys(rows, table, by)
    table = table if is_scan else truncate_lineage(table)
    if table.count() * row_weight <= MAX_BROADCAST_ROWS:
        return join(rows, F.broadcast(table), key_map, how, suffixes, match_nulls)
    rows, table, salt_col = salt_hot_keys(rows, table, key_map)
    return join(
        rows, table, {**key_map, salt_col: salt_col}, how, suffixes, match_nulls
    ).drop(salt_col)


def require_unique_keys(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``table`` after validating that its non-null keys are unique, so joining to it cannot duplicate rows."""
    duplicate = (
        table.dropna(subset=list(by))
        .groupBy(*by)
        .count()
        .filter(F.col("count") > 1)
        .select(*by)
        .first()
    )
    if duplicate:
        raise ValueError(f"The key {duplicate.asDict()} occurs more than once.")
    return table


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = (), row_weight: int = 1
) -> DataFrame:
    """Join each row to its group's summary row, or to the single summary row if ``by`` is empty.

    This replaces a window over the group, which would send a skewed group to a single task. If summary rows contain
    arrays, set ``row_weight`` to the number of elements so that they count towards the broadcast limit.
    """
    if by:
        return lookup(rows, summary, by, match_nulls=True, row_weight=row_weight)
    return rows.withColumn("_summary", summary.select(F.struct("*")).scalar()).select(
        *rows.columns, "_summary.*"
    )


def count_join_keys(
    left: DataFrame, right: DataFrame, by: JoinKeys = None
) -> DataFrame:
    """Count rows per join key on each side, as ``n_left`` and ``n_right``. Only the counts are shuffled."""
    key_map = resolve_join_keys(left, right, by)
    left_keys = left.select(*key_map, F.lit(True).alias("_is_left"))
    right_keys = right.select(*key_map.values(), F.lit(False))
    return (
        left_keys.union(right_keys)
        .groupBy(*key_map)
        .agg(
            F.count_if("_is_left").alias("n_left"),
            F.count_if(~F.col("_is_left")).alias("n_right"),
        )
    )


def join_audit(left: DataFrame, right: DataFrame, by: JoinKeys = None) -> DataFrame:
    """Compute the row counts of inner, left, right and full joins without running them.

    Columns: ``join_type``, ``n_rows``, ``n_matched``, ``n_left_only``, ``n_right_only``. Null keys never match.
    """
    key_map = resolve_join_keys(left, right, by)
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    is_matched = all_of(
        n_left > 0, n_right > 0, *(F.col(key).isNotNull() for key in key_map)
    )
    totals = count_join_keys(left, right, key_map).agg(
        sum_or_zero(F.when(is_matched, n_left * n_right)).alias("n_matched"),
        sum_or_zero(F.when(~is_matched, n_left)).alias("n_left"),
        sum_or_zero(F.when(~is_matched, n_right)).alias("n_right"),
    )
    join_type_stats = [
        F.struct(
            F.lit(join_type).alias("join_type"),
            (n_left * int(keeps_left)).alias("n_left_only"),
            (n_right * int(keeps_right)).alias("n_right_only"),
        )
        for join_type, (keeps_left, keeps_right) in KEEPS_UNMATCHED.items()
    ]
    return totals.select("n_matched", F.inline(F.array(*join_type_stats))).selectExpr(
        "join_type",
        "n_matched + n_left_only + n_right_only AS n_rows",
        "n_matched",
        "n_left_only",
        "n_right_only",
    )


def paired_differences(
    df: DataFrame,
    before: str,
    after: str,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compare matching fields of two struct columns, returning one row per field and an ``overall`` row per group.

    ``n_pairs`` counts rows where both values are non-null, ``n_changed`` counts those that differ, and ``difference``
    is the sum of ``after`` minus ``before``.
    """
    column_stats = []
    for name in columns:
        diff_expr = (
            f"({quoted(after)}.{quoted(name)} + 0L - {quoted(before)}.{quoted(name)})"
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"count({diff_expr})").alias("n_pairs"),
                F.expr(f"count_if({diff_expr} <> 0)").alias("n_changed"),
                F.expr(f"coalesce(sum({diff_expr}), 0)").alias("difference"),
            )
        )
    overall = F.struct(
        F.lit("overall").alias("column_name"),
        *(
            F.expr(
                " + ".join(
                    f"results[{index}].{metric}" for index in range(len(columns))
                )
            ).alias(metric)
            for metric in ("n_pairs", "n_changed", "difference")
        ),
    )
    results = df.groupBy(*group_by).agg(F.array(*column_stats).alias("results"))
    return results.select(*group_by, F.inline(F.concat("results", F.array(overall))))


def compare_tables(
    before: DataFrame,
    after: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`paired_differences` for two tables that are unique on ``by``, grouped by the keys ``group_by``."""
    before_df = before.select(*by, F.struct(*columns).alias("before"))
    after_df = after.select(*by, F.struct(*columns).alias("after"))
    return paired_differences(
        join(before_df, after_df, by), "before", "after", columns, group_by
    )
