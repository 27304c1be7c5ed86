"""Deterministic salting for hot keys, such as null or the id of a row that was loaded many times.

Hashing cannot distribute identical rows across partitions, but row numbers can. Unlike a random salt, they are the same
for any partitioning of the input and after the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, quoted
from statloom.operators.joins import lookup
from statloom.operators.ordering import with_row_numbers
from statloom.plans.lineage import truncate_lineage

HOT_KEY_THRESHOLD = 16


def number_hot_key_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    output_col: str,
    threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``output_col``: a 0-based row number within each hot key, and null for all other rows.

    A key, including null, is hot if it has more than ``threshold`` rows. Counting reads only the key column, and only
    rows with hot keys are sorted, using a distributed ascending sort.
    """
    key_counts = df.groupBy(F.col(quoted(key)).alias("key")).count()
    hot_keys = truncate_lineage(
        key_counts.filter(F.col("count") > threshold).select("key")
    )
    null_row_number = F.lit(None).cast("bigint")
    if hot_keys.isEmpty():
        return df.withColumn(output_col, null_row_number)
    hot_rows, other_rows = (
        lookup(df, hot_keys, {key: "key"}, how, match_nulls=True, is_scan=True)
        for how in ("semi", "anti")
    )
    # Pack each row into a struct to avoid column name collisions.
    packed = hot_rows.select(F.struct("*"), quoted(key), F.struct(*order_by)).toDF(
        "row", "key", "order"
    )
    numbered = with_row_numbers(packed, ["key", "order"], {"place": ["key"]})
    return other_rows.withColumn(output_col, null_row_number).union(
        numbered.select("row.*", F.col("place") - 1)
    )


def salt_hash(base_hash: Column, number: str) -> Column:
    """Salt the hash of hot-key rows with their row ``number``, leaving it unchanged for all other rows."""
    return F.when(F.col(number).isNull(), base_hash).otherwise(
        F.xxhash64(base_hash, number)
    )
