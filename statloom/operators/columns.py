"""Select, rename and align columns. Selectors return lists of names for ``select``, ``drop`` and similar methods."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from statloom.functions.values import quoted
from statloom.plans.placement import as_schema

TYPES_BY_KIND = {
    "number": NumericType,
    "text": StringType,
    "flag": BooleanType,
    "time": DatetimeType,
}


def named(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given column names, raising ``ValueError`` if any are missing from ``df``."""
    names, available = list(names), df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"No such column: {', '.join(missing)}. The table has {', '.join(available)}."
        )
    return names


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name)]


def columns_starting_with(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``."""
    return [name for name in df.columns if name.startswith(prefix)]


def columns_ending_with(df: DataFrame, suffix: str) -> list[str]:
    """Return the column names that end with ``suffix``."""
    return [name for name in df.columns if name.endswith(suffix)]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in df.columns if substring in name]


def between(df: DataFrame, first: str | int, last: str | int) -> list[str]:
    """Return an inclusive range of columns. Bounds are names or 1-based positions, and the range may be reversed."""
    names = df.columns

    def resolve_index(bound: str | int) -> int:
        if isinstance(bound, str):
            return names.index(*named(df, [bound]))
        if not 1 <= bound <= len(names):
            raise ValueError(
                f"No column at position {bound}; the table has {len(names)}."
            )
        return bound - 1

    start = resolve_index(first)
    stop = resolve_index(last)
    return names[start : stop + 1] if start <= stop else names[stop : start + 1][::-1]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given Spark types, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def resolve_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    pattern: str | None = None,
    span: Sequence[str | int] | None = None,
    kind: str | None = None,
) -> list[str]:
    """Return the columns that match all given selectors: name list, regex, inclusive range and type category."""
    selections = [
        df.columns if names is None else named(df, names),
        df.columns if pattern is None else columns_matching(df, pattern),
        df.columns if span is None else between(df, *span),
        df.columns if kind is None else columns_of_type(df, TYPES_BY_KIND[kind]),
    ]
    return [
        name
        for name in selections[0]
        if all(name in selection for selection in selections)
    ]


def normalise_names(names: Iterable[str]) -> list[str]:
    """Convert names to snake_case and strip accents. Duplicates get the suffixes ``_2``, ``_3`` and so on."""
    normalised: list[str] = []
    for name in names:
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFKD", name)
            if not unicodedata.combining(char)
        )
        expanded = (
            unaccented.replace("%", " percent ")
            .replace("#", " number ")
            .replace("'", "")
        )
        words = re.findall(
            r"[^\W_]+",
            re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", expanded),
        )
        base = "_".join(words).lower()
        if not base or base[0].isdigit():
            base = "x" + base
        candidate, suffix = base, 1
        while candidate in normalised:
            suffix += 1
            candidate = f"{base}_{suffix}"
        normalised.append(candidate)
    return normalised


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns with :func:`normalise_names`."""
    return df.toDF(*normalise_names(df.columns))


def align_to_schema(
    df: DataFrame, schema: StructType | str, fill: Any = None
) -> DataFrame:
    """Conform to a schema by name: fill missing columns, drop extra columns and return null for failed casts."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (
                F.col(quoted(field.name))
                if field.name in existing_columns
                else F.lit(fill)
            )
            .try_cast(field.dataType)
            .alias(field.name)
            for field in as_schema(schema)
        ]
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return all column names except those in ``names``."""
    return [name for name in df.columns if name not in names]


def unused_column_prefix(*dfs: DataFrame) -> str:
    """Return a prefix that no column in ``dfs`` starts with, so temporary columns cannot collide with existing ones."""
    underscore_counts = (
        len(name) - len(name.lstrip("_")) for df in dfs for name in df.columns
    )
    return "_" * (max(underscore_counts, default=0) + 1)
