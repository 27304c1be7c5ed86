"""Functions for dates and timezone-naive timestamps. All are independent of the session time zone.

Formats use ``strftime`` codes; ``%-m`` and ``%-d`` omit the leading zero. For date parts and day offsets use
Spark's ``year``, ``month``, ``day``, ``hour``, ``minute``, ``dayofweek`` (Sunday is 1), ``dayname`` and ``date_add``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.conditional import case_when
from statloom.functions.values import ColumnLike, as_column

MONTH_DAY_YEAR = "%-m/%-d/%Y"
MINUTES_PER_DAY = 1440
SECONDS_PER_UNIT = {
    "seconds": 1,
    "minutes": 60,
    "hours": 3600,
    "days": 86_400,
    "weeks": 604_800,
}

# Maps each strftime code to (Spark format pattern, Spark parse pattern, regex that validates the input).
_FORMAT_CODES = {
    "%Y": ("yyyy", "yyyy", "(?!0000)[0-9]{4}"),
    "%m": ("MM", "MM", "[0-9]{2}"),
    "%-m": ("M", "M", "[0-9]{1,2}"),
    "%d": ("dd", "dd", "[0-9]{2}"),
    "%-d": ("d", "d", "[0-9]{1,2}"),
    "%b": ("MMM", "MMM", "[A-Z][a-z]{2}"),
    "%B": ("MMMM", "MMMM", "[A-Z][a-z]+"),
    "%a": ("E", None, None),
    "%A": ("EEEE", None, None),
    "%H": (None, "HH", "[0-9]{2}"),
    "%M": (None, "mm", "[0-9]{2}"),
    "%S": (None, "ss", "[0-9]{2}"),
}
_CLOCK_PARTS = {"%H": F.hour, "%M": F.minute, "%S": F.second}


def _tokenize_format(layout: str) -> list[str]:
    tokens = re.findall(r"%-?.?|[^%]+", layout)
    unknown = [
        token
        for token in tokens
        if token.startswith("%") and token not in _FORMAT_CODES
    ]
    if unknown:
        raise ValueError(
            f"Unknown codes {unknown} in layout {layout!r}; known are {list(_FORMAT_CODES)}."
        )
    return tokens


def _build_pattern_and_regex(layout: str) -> tuple[str, str]:
    pattern = regex = ""
    for token in _tokenize_format(layout):
        _, token_pattern, token_regex = _FORMAT_CODES.get(
            token, (None, "'" + token.replace("'", "''") + "'", re.escape(token))
        )
        if token_pattern is None:
            raise ValueError(f"{token} can be written but not read.")
        pattern = pattern + token_pattern
        regex = regex + token_regex
    return pattern, rf"\A{regex}\z"


def parse_timestamp(text: ColumnLike, *layouts: str) -> Column:
    """Parse a timestamp using the first matching format. Return null if none matches or the timestamp is invalid."""
    text = as_column(text)
    # Parse as UTC so that daylight-saving gaps in the session time zone cannot shift the value.
    utc_text = F.concat(text, F.lit("Z"))
    formats = map(_build_pattern_and_regex, layouts)
    instant = case_when(
        *(
            (text.rlike(regex), F.try_to_timestamp(utc_text, F.lit(pattern + "X")))
            for pattern, regex in formats
        )
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.unix_seconds(instant).cast(
        "interval second"
    )


def parse_date(text: ColumnLike, layout: str = MONTH_DAY_YEAR) -> Column:
    """Parse a date, by default as month/day/year with optional leading zeros. Return null for invalid input."""
    if layout != MONTH_DAY_YEAR:
        return parse_timestamp(text, layout).cast("date")
    # Reorder to year-month-day and cast, which is several times faster than Spark's pattern parser.
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat(
        F.substring_index(text, "/", -1), F.lit("-"), month_and_day
    )
    return F.when(
        as_column(text).rlike(_build_pattern_and_regex(layout)[1]),
        year_month_day.try_cast("date"),
    )


def format_datetime(timestamp: ColumnLike, layout: str) -> Column:
    """Format a date or timestamp as a string, using English month and day names."""

    def format_token(token: str) -> Column:
        if token in _CLOCK_PARTS:
            return F.lpad(
                _CLOCK_PARTS[token](as_column(timestamp).cast("timestamp_ntz")).cast(
                    "string"
                ),
                2,
                "0",
            )
        return (
            F.date_format(as_column(timestamp).cast("date"), _FORMAT_CODES[token][0])
            if token in _FORMAT_CODES
            else F.lit(token)
        )

    return F.concat(*map(format_token, _tokenize_format(layout)))


def date_from_parts(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """Build a date from its parts. Return null if the date is invalid or outside the years 1 to 9999."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(as_column(year).between(1, 9999), midnight.cast("date"))


def hhmm_to_minutes(hhmm: ColumnLike) -> Column:
    """Convert an HHMM number to minutes since midnight, or null if invalid. 5 is 00:05 and 2400 is end of day."""
    hhmm = as_column(hhmm)
    return F.when(
        hhmm.between(0, 2400) & (hhmm % 100 < 60), F.floor(hhmm / 100) * 60 + hhmm % 100
    )


def add_minutes(timestamp: ColumnLike, minutes: ColumnLike) -> Column:
    """Add a whole number of minutes to a timestamp. A date is treated as midnight."""
    return F.try_add(
        as_column(timestamp).cast("timestamp_ntz"),
        as_column(minutes).try_cast("interval minute"),
    )


def nearest_clock_diff(
    from_minutes: Column, to_minutes: Column, expected_diff: Column
) -> Column:
    """Return the minutes between two times of day, using the day offset that comes closest to ``expected_diff``.

    Ties resolve to the earlier day.
    """
    same_day_diff = to_minutes - from_minutes
    day_offset = F.ceil((expected_diff - same_day_diff) / MINUTES_PER_DAY - 0.5)
    return F.try_add(same_day_diff, F.try_multiply(day_offset, F.lit(MINUTES_PER_DAY)))


def time_between(start: ColumnLike, end: ColumnLike, unit: str = "seconds") -> Column:
    """Return the signed, fractional duration between two dates or timestamps in the given unit."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return elapsed.cast("decimal(18,6)").cast("double") / SECONDS_PER_UNIT[unit]


def time_span(start: ColumnLike, end: ColumnLike) -> Column:
    """Build a time range as a struct of ``start`` and ``end`` timestamps. Return null if either is null."""
    start = as_column(start).cast("timestamp_ntz")
    end = as_column(end).cast("timestamp_ntz")
    return F.when(
        start.isNotNull() & end.isNotNull(),
        F.struct(start.alias("start"), end.alias("end")),
    )


def floor_date(date: ColumnLike, unit: str) -> Column:
    """Truncate a date to the start of its ``week`` (Sunday), ``month``, ``quarter`` or ``year``."""
    if unit == "week":
        return F.date_sub(date, F.dayofweek(date) - 1)
    if unit not in ("month", "quarter", "year"):
        raise ValueError(f"Cannot floor a date to {unit!r}.")
    return F.trunc(date, unit)
