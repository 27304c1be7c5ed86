"""String functions whose Unicode or no-match behaviour differs from Spark's built-ins.

For length, case conversion, pattern matching, splitting and replace-all, use Spark's ``length``, ``upper``, ``lower``,
``rlike``, ``split`` and ``regexp_replace`` directly. Patterns are Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"

# The lookbehind ensures each whitespace run is scanned only once, which keeps trimming linear in the string length.
_OUTER_SPACE_PATTERN = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"
_IRREGULAR_SPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"


def trim_space(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace, not just spaces."""
    return F.regexp_replace(text, _OUTER_SPACE_PATTERN, "")


def normalize_whitespace(text: ColumnLike) -> Column:
    """Trim Unicode whitespace and collapse each internal run of it into a single space."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " "))


def title_case(text: ColumnLike) -> Column:
    """Capitalise every run of letters, including those after a hyphen, digit or apostrophe."""
    return F.array_join(
        F.transform(
            F.split(text, r"(?<![\p{L}\p{M}])(?=\p{L})"), lambda token: F.initcap(token)
        ),
        "",
    )


def replace_first(text: ColumnLike, pattern: str, replacement: str) -> Column:
    """Replace only the first match. The replacement may reference capture groups, such as ``$1``."""
    return F.regexp_replace(
        text, rf"(?:{pattern})(?<rest>(?s:.*))", replacement + "${rest}"
    )


def extract_first(text: ColumnLike, pattern: str) -> Column:
    """Return the first match, or null (not an empty string) if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def extract_all(text: ColumnLike, pattern: str) -> Column:
    """Return an array of all full matches, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: ColumnLike, pattern: str) -> Column:
    """Count the non-overlapping matches of a pattern."""
    return F.regexp_count(text, F.lit(pattern))


def concat_with_null_placeholder(
    *parts: ColumnLike, separator: str = " ", placeholder: str = "NA"
) -> Column:
    """Concatenate values as strings, replacing nulls with ``placeholder`` instead of skipping them."""
    return F.concat_ws(
        separator,
        *(
            F.coalesce(as_column(part).cast("string"), F.lit(placeholder))
            for part in parts
        ),
    )


def substring_between(text: ColumnLike, start: int, end: int) -> Column:
    """Return the substring from ``start`` to ``end`` (1-based, inclusive). Negative positions count from the end."""
    start_pos, end_pos = (
        F.lit(pos) if pos >= 0 else F.length(text) + pos + 1 for pos in (start, end)
    )
    start_pos = F.greatest(start_pos, F.lit(1))
    return as_column(text).substr(start_pos, end_pos - start_pos + 1)
