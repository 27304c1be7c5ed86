"""Schema inference and type casting for string columns read from files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from statloom.functions.values import NUMBER_PATTERN, is_numeric_string, quoted
from statloom.plans.placement import as_schema

# Tried in order; a column gets the first type for which all its values match the pattern and cast successfully.
NUMERIC_TYPE_PATTERNS = {"long": r"\A *[+-]?[0-9]+ *\z", "double": NUMBER_PATTERN}
ALL_TYPE_PATTERNS = {
    **NUMERIC_TYPE_PATTERNS,
    "double": rf"{NUMBER_PATTERN}|\ANaN\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?\z",
}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, or null if invalid. Integer types accept ``3.0`` and ``1e3``, but not ``3.5``."""
    if isinstance(data_type, IntegralType):
        decimal_value = F.when(is_numeric_string(text), text.try_cast("decimal(38,12)"))
        return F.coalesce(
            text.try_cast(data_type),
            F.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)),
        )
    if isinstance(data_type, NumericType):
        return F.when(is_numeric_string(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def infer_schema(
    raw_df: DataFrame,
    columns: Sequence[str],
    type_patterns: Mapping[str, str] = ALL_TYPE_PATTERNS,
) -> StructType:
    """Infer the narrowest type of each string column, checking all values in a single pass so that none is lost."""

    def count_mismatches(text: Column) -> Column:
        conditions = (
            ~text.rlike(pattern) | text.try_cast(dtype).isNull()
            for dtype, pattern in type_patterns.items()
        )
        return F.array(
            F.count(text),
            *(F.count_if(text.isNotNull() & is_mismatch) for is_mismatch in conditions),
        )

    schema = StructType()
    agg_exprs = [count_mismatches(F.col(quoted(name))) for name in columns]
    for name, (n_non_null, *mismatch_counts) in zip(
        columns, raw_df.agg(*agg_exprs).first() if agg_exprs else ()
    ):
        schema.add(
            name,
            next(
                (
                    dtype
                    for dtype, n in zip(type_patterns, mismatch_counts)
                    if n_non_null and not n
                ),
                "string",
            ),
        )
    return schema


def apply_types(
    raw_df: DataFrame, schema: StructType | str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to ``schema`` (inferred if ``None``). Missing columns are null; ``keep`` passes through."""
    source_columns = [name for name in raw_df.columns if name not in keep]
    schema = (
        infer_schema(raw_df, source_columns) if schema is None else as_schema(schema)
    )
    typed_columns = [
        (
            parse_field(F.col(quoted(field.name)), field.dataType).alias(field.name)
            if field.name in source_columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    return raw_df.select(*typed_columns, *keep)
