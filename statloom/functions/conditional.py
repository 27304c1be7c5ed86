"""Conditional and lookup expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column


def if_else(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Return ``true_value`` or ``false_value`` depending on the condition, or null if the condition is null."""
    return F.when(condition, true_value).when(~condition, false_value)


def case_when(*branches: tuple[Column, Any], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` branch, or ``default`` if none matches."""
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def is_in(value: ColumnLike, members: Iterable) -> Column:
    """Test set membership without ever returning null. A null value matches only if ``members`` contains ``None``."""
    members = list(members)
    is_member = as_column(value).isin(
        [member for member in members if member is not None]
    )
    return F.when(as_column(value).isNull(), None in members).otherwise(is_member)


def recode(value: ColumnLike, mapping: Mapping) -> Column:
    """Replace values using a mapping. Unmapped values become null."""
    return case_when(*((as_column(value) == old, new) for old, new in mapping.items()))


def level_code(value: ColumnLike, levels: Sequence) -> Column:
    """Return a value's 1-based index in the ordered category levels, for sorting, or null if it is not a level."""
    return recode(value, {level: code for code, level in enumerate(levels, start=1)})
