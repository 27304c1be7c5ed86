"""Null handling and string-to-number conversion."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A decimal with optional sign, exponent and surrounding spaces. Spark's cast alone also accepts 'NaN' and '8d'.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is safe to use in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> Column:
    """Create a double literal. ``None`` and NaN become a typed null."""
    return (
        F.lit(None).cast("double")
        if value is None or value != value
        else F.lit(float(value))
    )


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND. Return true if none are given."""
    return reduce(and_, conditions) if conditions else F.lit(True)


def nan_to_null(value: ColumnLike) -> Column:
    """Cast to double and replace NaN with null so that aggregates and comparisons skip it."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def is_numeric_string(text: ColumnLike) -> Column:
    """Check whether a string is a plain decimal number."""
    return as_column(text).rlike(NUMBER_PATTERN)


def to_number(text: ColumnLike) -> Column:
    """Parse a string as a double. Return null if it is not numeric."""
    return F.when(is_numeric_string(text), as_column(text).try_cast("double"))


def to_integer(text: ColumnLike) -> Column:
    """Parse a numeric string and truncate it towards zero. Return null if it cannot be converted to a bigint."""
    return to_number(text).try_cast("bigint")
