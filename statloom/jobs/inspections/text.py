"""Free-text and date parsing for food inspections. These jobs do not truncate text or deduplicate records."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import strings
from statloom.functions.dates import (
    floor_date,
    format_datetime,
    parse_date,
    parse_timestamp,
    time_between,
    time_span,
)
from statloom.operators.apply import flat_map_column
from statloom.plans.placement import ensure_parallelism
from statloom.sources.catalog import load_table

LOG_TIMESTAMP_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%b %-d, %Y %H:%M:%S")
DAYS_UNTIL_DUE = 7
FINDING_SEPARATOR = r" \| "
FINDING_NUMBER_PATTERN = r"\A[0-9]{1,9}(?=\. )"
FINDING_SCHEMA = "finding_no int, code int, finding string"


def _load_inspections(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_parallelism(
        load_table(spark, data_dir, "inspections").select("inspection_id", *columns)
    )


def inspection_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, substring flags, t/T count and numbers from ``violations``, and the business name's first word."""
    text = F.col("violations")
    return _load_inspections(spark, data_dir, "violations", "business_name").select(
        "inspection_id",
        F.length(text).alias("n_chars"),
        text.contains(",").alias("has_comma"),
        text.contains("and").alias("has_and"),
        strings.count_matches(text, "[tT]").alias("t_count"),
        strings.extract_all(text, "[0-9]+").alias("numbers"),
        strings.extract_first("business_name", strings.WORD_PATTERN).alias(
            "first_word"
        ),
    )


def inspection_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ``violations``: text count, fraction with a comma, maximum t/T count and number without a t/T."""
    return inspection_text_stats(spark, data_dir).agg(
        F.count("n_chars").alias("n_texts"),
        F.avg(F.col("has_comma").cast("int")).alias("comma_share"),
        F.max("t_count").alias("max_t_count"),
        F.count_if(F.col("t_count") == 0).alias("n_without_t"),
    )


def inspection_text_cleanup(
    spark: SparkSession, data_dir: str, pattern: str = "good", new: str = "excellent"
) -> DataFrame:
    """Normalise whitespace and replace ``pattern`` in violations; add upper/lowercase names and a composite label."""
    label_cols = ("facility_type", "inspection_type", "results")
    return (
        _load_inspections(spark, data_dir, "violations", "business_name", *label_cols)
        .withColumns(
            {
                "squished": strings.normalize_whitespace("violations"),
                "name": strings.trim_space("business_name"),
            }
        )
        .select(
            "inspection_id",
            "squished",
            strings.replace_first("squished", pattern, new).alias("replaced_first"),
            F.regexp_replace("squished", pattern, new).alias("replaced_all"),
            F.upper("name").alias("name_upper"),
            F.lower("name").alias("name_lower"),
            strings.concat_with_null_placeholder(*label_cols, separator="-").alias(
                "label"
            ),
        )
    )


def inspection_findings(
    spark: SparkSession,
    data_dir: str,
    split: Callable[[str], Iterable[tuple]] | None = None,
) -> DataFrame:
    """Explode ``violations`` into one row per finding, extracting the leading numeric code into its own column.

    For other formats, pass a ``split`` function that parses a text into ``(finding_no, code, finding)`` rows.
    """
    violations_df = _load_inspections(spark, data_dir, "violations")
    if split is not None:
        return flat_map_column(violations_df, "violations", split, FINDING_SCHEMA)
    raw_findings = F.transform(
        F.split("violations", FINDING_SEPARATOR), strings.trim_space
    )
    raw_finding = F.col("piece")
    raw_code = F.col("number")
    return (
        violations_df.select(
            "inspection_id", F.posexplode(raw_findings).alias("place", "piece")
        )
        .filter(raw_finding != "")
        .withColumn(
            "number", strings.extract_first(raw_finding, FINDING_NUMBER_PATTERN)
        )
        .select(
            "inspection_id",
            (F.col("place") + 1).alias("finding_no"),
            raw_code.cast("int").alias("code"),
            F.coalesce(
                F.substr(raw_finding, F.length(raw_code) + len(". ") + 1), raw_finding
            ).alias("finding"),
        )
    )


def word_counts(text: str) -> list[tuple[str, int, int]]:
    """Return each distinct alphabetic word with its count and the 1-based word position of its first occurrence."""
    words = re.findall(r"[^\W\d_]+", text)
    if not all(map(str.isalpha, words)):
        # The regex also matches Unicode numerics such as fractions, so re-tokenise on letters only.
        words = "".join(char if char.isalpha() else " " for char in text).split()
    first_positions = dict(zip(reversed(words), range(len(words), 0, -1)))
    return [
        (word, count, first_positions[word]) for word, count in Counter(words).items()
    ]


def user_function_rows(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str], Iterable[tuple]] = word_counts,
    schema: str = "word string, n int, first_position int",
) -> DataFrame:
    """Flat-map a Python function over the ``violations`` column. Defaults to :func:`word_counts`."""
    return flat_map_column(
        _load_inspections(spark, data_dir, "violations"), "violations", function, schema
    )


def inspection_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inspection dates and log timestamps, and derive calendar fields, the due date and logging lag in hours."""
    inspected_on = F.col("inspected_on")
    logged_at = F.col("logged")
    parsed_df = _load_inspections(
        spark, data_dir, "inspection_date", "logged_at"
    ).select(
        "inspection_id",
        parse_date("inspection_date").alias("inspected_on"),
        parse_timestamp("logged_at", *LOG_TIMESTAMP_FORMATS).alias("logged"),
    )
    return parsed_df.withColumns(
        {
            "weekday": F.dayofweek(inspected_on),
            "week_start": floor_date(inspected_on, "week"),
            "month_start": floor_date(inspected_on, "month"),
            "due_on": F.date_add(inspected_on, DAYS_UNTIL_DUE),
            "long_date": format_datetime(inspected_on, "%A, %B %d, %Y"),
            "log_hour": F.hour(logged_at),
            "log_minute": F.minute(logged_at),
            "lag_hours": time_between(inspected_on, logged_at, "hours"),
        }
    )


def inspection_log_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (start, end) interval from the start of each inspection date to its log timestamp."""
    log_times = inspection_log_times(spark, data_dir)
    return log_times.select(
        "inspection_id", time_span("inspected_on", "logged").alias("span")
    )
