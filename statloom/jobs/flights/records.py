"""Jobs that return one row per flight record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.conditional import case_when, if_else
from statloom.functions.dates import (
    add_minutes,
    hhmm_to_minutes,
    date_from_parts,
    format_datetime,
    nearest_clock_diff,
)
from statloom.functions.numeric import (
    floored_mod,
    real_sqrt,
    round_half_even,
    safe_ratio,
)
from statloom.functions.values import nan_to_null
from statloom.operators.apply import vectorize
from statloom.operators.cleaning import coerce_numbers
from statloom.operators.ordering import select_row_range, with_row_numbers
from statloom.sources.catalog import load_table

FLIGHT_KEY_COLUMNS = ("year", "month", "day", "carrier", "flight", "dest")
MEDIUM_HAUL_MILES = 500
LONG_HAUL_MILES = 1500


def flight_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled and actual departure times as timestamps.

    The actual time has no date component, so it is assigned the date that best matches the recorded delay. This
    handles both early and late departures that cross midnight.
    """
    scheduled_minutes = F.col("planned")
    actual_minutes = F.col("actual")
    minutes_late = nearest_clock_diff(
        scheduled_minutes,
        actual_minutes,
        F.coalesce(nan_to_null("dep_delay"), F.lit(0.0)),
    )
    return (
        load_table(spark, data_dir, "flights")
        .withColumns(
            {
                "planned": hhmm_to_minutes("sched_dep_time"),
                "actual": hhmm_to_minutes("dep_time"),
            }
        )
        .withColumns(
            {
                "scheduled": add_minutes(
                    date_from_parts("year", "month", "day"), scheduled_minutes
                ),
                "late": minutes_late,
            }
        )
        .withColumn("departed", add_minutes("scheduled", "late"))
        .withColumn("dep_clock", format_datetime("departed", "%H:%M:%S"))
        .withColumn(
            "minutes_late", F.when(F.col("departed").isNotNull(), F.col("late"))
        )
        .select(
            "carrier",
            "flight",
            "origin",
            "scheduled",
            "departed",
            "dep_clock",
            "minutes_late",
        )
    )


def flight_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive delay recovery, rounded and transformed delays, and status and haul labels. Missing inputs yield nulls."""
    flights = coerce_numbers(
        load_table(spark, data_dir, "flights"), ["dep_delay", "arr_delay", "distance"]
    )
    delay = F.col("dep_delay")
    distance = F.col("distance")
    gain = delay - F.col("arr_delay")
    haul = case_when(
        (distance < MEDIUM_HAUL_MILES, "short"),
        (distance < LONG_HAUL_MILES, "medium"),
        (distance.isNotNull(), "long"),
    )
    return flights.select(
        "carrier",
        "flight",
        "dep_delay",
        gain.alias("gain"),
        safe_ratio(gain, distance).alias("gain_per_mile"),
        F.abs(delay).alias("abs_delay"),
        F.floor(delay / 60).alias("hours_down"),
        F.ceil(delay / 60).alias("hours_up"),
        floored_mod(delay, 60.0).alias("minutes_over"),
        round_half_even(delay / 10).try_cast("bigint").alias("delay_tens"),
        F.log10(delay).alias("log_delay"),
        real_sqrt(distance).alias("root_distance"),
        if_else(delay > 0, "late", "on_time").alias("status"),
        haul.alias("haul"),
    )


def _load_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights").select(
        *FLIGHT_KEY_COLUMNS, nan_to_null("arr_delay").alias("arr_delay")
    )


def _order_by_delay_desc() -> list[Column | str]:
    return [F.desc_nulls_last("arr_delay"), *FLIGHT_KEY_COLUMNS]


def flight_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to flights by descending arrival delay, both overall and per destination."""
    ranked = with_row_numbers(
        _load_arrival_delays(spark, data_dir),
        _order_by_delay_desc(),
        {"position": [], "dest_position": ["dest"]},
    )
    return ranked.select("position", "dest_position", *FLIGHT_KEY_COLUMNS, "arr_delay")


def flight_delay_page(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 100
) -> DataFrame:
    """Return rows ``first`` through ``last`` of the arrival delay ranking.

    Negative positions count from the end, so -10 to -1 selects the last ten rows.
    """
    page = select_row_range(
        _load_arrival_delays(spark, data_dir),
        _order_by_delay_desc(),
        first,
        last,
        name="position",
    )
    return page.select("position", *FLIGHT_KEY_COLUMNS, "arr_delay")


def square_or_cube(x: float) -> float:
    """Return the square of ``x`` if it is even, otherwise its cube."""
    x = float(x)
    return x * x if x % 2 == 0 else x * x * x


def user_function_values(
    spark: SparkSession,
    data_dir: str,
    function: Callable = square_or_cube,
    result_type: str = "double",
) -> DataFrame:
    """Apply a scalar Python function to every flight number and departure delay."""
    scalar_udf = vectorize(function, result_type)
    return load_table(spark, data_dir, "flights").select(
        "carrier",
        "flight",
        nan_to_null("dep_delay").alias("dep_delay"),
        scalar_udf("flight").alias("mapped_flight"),
        scalar_udf("dep_delay").alias("mapped_delay"),
    )
