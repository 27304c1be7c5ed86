"""Flight delay statistics. Cancelled flights have no delay value but are included in flight counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.aggregates import best
from statloom.functions.dates import date_from_parts
from statloom.functions.values import nan_to_null
from statloom.operators.apply import (
    TableFunction,
    apply_to_groups,
    as_table_function,
    map_reduce_groups,
)
from statloom.operators.distributions import histogram
from statloom.operators.joins import join_group_summary
from statloom.operators.ordering import first_rows, report_rank
from statloom.operators.quantiles import approximate_quantiles, describe_counts
from statloom.operators.reshape import pivot_table
from statloom.operators.summaries import count_by, most_frequent
from statloom.plans.lineage import truncate_lineage
from statloom.sources.catalog import MONTHS, SCHEMAS, load_table
from statloom.streaming.maintained import StreamingJob

DELAY_COLUMNS = ("dep_delay", "arr_delay")
NOON = 1200
MOMENTS_SCHEMA = "measure string, n bigint, mean_value double, sd_value double"


def flight_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean departure and arrival delay per calendar month, each ranked in ascending order."""
    return (
        load_table(spark, data_dir, "flights")
        .groupBy("month")
        .agg(
            F.count("*").alias("n_flights"),
            *(
                F.avg(nan_to_null(column)).alias(f"mean_{column}")
                for column in DELAY_COLUMNS
            ),
        )
        .withColumn("dep_rank", report_rank("mean_dep_delay", "month"))
        .withColumn("arr_rank", report_rank("mean_arr_delay", "month"))
    )


def flight_delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean departure delay per scheduled weekday (Sunday = 1). Invalid dates are grouped under null."""
    delay = nan_to_null("dep_delay")
    date = date_from_parts("year", "month", "day")
    daily_totals = (
        load_table(spark, data_dir, "flights")
        .groupBy("year", "month", "day")
        .agg(
            F.count("*").alias("flights"),
            F.count(delay).alias("departed"),
            F.sum(delay).alias("minutes"),
        )
    )
    return daily_totals.groupBy(
        F.dayofweek(date).alias("weekday"), F.dayname(date).alias("weekday_name")
    ).agg(
        F.sum("flights").alias("n_flights"),
        F.sum("departed").alias("n_departed"),
        F.try_divide(F.sum("minutes"), F.sum("departed")).alias("mean_dep_delay"),
    )


def flight_late_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of late departures per origin and late arrivals per destination, flagging the highest of each."""
    movements = load_table(spark, data_dir, "flights").selectExpr(
        "stack(2, 'departure', origin, dep_delay, 'arrival', dest, arr_delay) AS (direction, airport, delay)"
    )
    shares = truncate_lineage(
        movements.groupBy("direction", "airport")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(nan_to_null("delay") > 0).alias("n_late"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_flights"))
    )
    max_shares = shares.groupBy("direction").agg(F.max("late_share").alias("worst"))
    return join_group_summary(shares, max_shares, ["direction"]).selectExpr(
        *shares.columns, "late_share = worst AS is_worst"
    )


def flight_delay_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int | Sequence[float] = 30,
    by: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute a histogram of positive departure delays per group, by month by default.

    All groups share the same bins. ``bins`` is either a bin count or a sequence of bin edges.
    """
    late_flights = load_table(spark, data_dir, "flights").filter(F.col("dep_delay") > 0)
    return histogram(
        late_flights, "dep_delay", bins, by, centred=True, shared_range=True
    )


def flight_delay_bands(
    spark: SparkSession,
    data_dir: str,
    breaks: Sequence[float] = (0, 15, 30, 60, 120, 240, 480, 1440, 10_080, inf),
) -> DataFrame:
    """Count positive departure delays across all months, binned by ``breaks`` (minutes).

    By default the last bin has no upper bound.
    """
    return flight_delay_histogram(spark, data_dir, breaks, by=())


def flight_delay_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles per destination, using single-pass sketches with at most 0.1% rank error."""
    flights = load_table(spark, data_dir, "flights")
    quantiles = approximate_quantiles(
        flights, "arr_delay", [percent / 100 for percent in percents], ["dest"]
    )
    return quantiles.selectExpr(
        "dest", "int(round(probability * 100)) AS percent", "n", "value AS delay"
    )


def top_carrier_delay_boxes(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return box plot statistics of departure delay for the ``top_n`` carriers by flight count.

    Flights scheduled up to and after noon are summarized separately. Rows with a null carrier pool the top carriers.
    """
    period = (
        F.when(F.col("sched_dep_time") > NOON, "afternoon")
        .otherwise("beforenoon")
        .alias("period")
    )
    flights = load_table(spark, data_dir, "flights")
    counts = truncate_lineage(
        count_by(flights, "carrier", period, nan_to_null("dep_delay").alias("value"))
    )
    carrier_totals = counts.groupBy("carrier").agg(F.sum("n").alias("flights"))
    top_carriers = first_rows(carrier_totals, [F.desc("flights"), "carrier"], top_n)
    carrier_and_pooled_counts = (
        counts.dropna(subset="value")
        .join(top_carriers, "carrier", "semi")
        .groupingSets(
            [("carrier", "period", "value"), ("period", "value")],
            "carrier",
            "period",
            "value",
        )
        .agg(F.sum("n").alias("n"))
    )
    return describe_counts(carrier_and_pooled_counts, ["carrier", "period"]).selectExpr(
        "carrier",
        "period",
        "n",
        "q1",
        "median AS median_delay",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def carrier_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each carrier's flight counts by month and add its busiest month, breaking ties by earliest month."""
    counts = count_by(load_table(spark, data_dir, "flights"), "carrier", "month")
    pivoted = pivot_table(
        counts, ["carrier"], "month", F.sum("n"), MONTHS, prefix="month_"
    )
    monthly_counts = F.array(*pivoted.columns[1:])
    return pivoted.withColumn(
        "busiest_month",
        F.array_position(monthly_counts, F.array_max(monthly_counts)).cast("int"),
    )


def origin_carrier_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's busiest carrier, most frequent destination and carrier with the highest mean delay."""
    flights = load_table(spark, data_dir, "flights")
    carrier_leaders = (
        flights.groupBy("origin", "carrier")
        .agg(F.count("*").alias("n"), F.avg(nan_to_null("dep_delay")).alias("delay"))
        .groupBy("origin")
        .agg(
            F.sum("n").alias("n_flights"),
            best("n", "carrier").alias("busy"),
            best("delay", "carrier").alias("slow"),
        )
    )
    return carrier_leaders.join(
        most_frequent(flights, "dest", ["origin"]), "origin", "left"
    ).selectExpr(
        "origin",
        "n_flights",
        "busy.label AS busiest_carrier",
        "busy.score / n_flights AS busiest_share",
        "dest AS top_dest",
        "slow.label AS slowest_carrier",
        "slow.score AS slowest_mean_delay",
    )


def delay_moments(route: pd.DataFrame) -> pd.DataFrame:
    """Compute the count, mean and sample standard deviation of departure and arrival delays for one route."""
    rows = []
    for measure in DELAY_COLUMNS:
        values = route[measure].to_numpy()
        values = values[~np.isnan(values)]
        n = len(values)
        rows.append(
            (
                measure,
                n,
                values.mean() if n else np.nan,
                values.std(ddof=1) if n > 1 else np.nan,
            )
        )
    return pd.DataFrame(rows, columns=["measure", "n", "mean_value", "sd_value"])


def user_function_groups(
    spark: SparkSession,
    data_dir: str,
    function: TableFunction = delay_moments,
    schema: str = MOMENTS_SCHEMA,
    by: Sequence[str] = ("origin", "dest"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a pandas function to each group of flights. By default, compute :func:`delay_moments` per route.

    A custom function receives all columns unless ``columns`` selects a subset.
    """
    flights = load_table(spark, data_dir, "flights")
    input_columns = columns or (
        DELAY_COLUMNS if function is delay_moments else flights.drop(*by).columns
    )
    return apply_to_groups(flights.select(*by, *input_columns), by, function, schema)


def carrier_best_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's maximum delay recovery (departure delay minus arrival delay), in minutes."""
    minutes_recovered = nan_to_null(F.col("dep_delay") - F.col("arr_delay"))
    return (
        load_table(spark, data_dir, "flights")
        .groupBy("carrier")
        .agg(F.max(minutes_recovered).alias("minutes"))
    )


def carrier_punctual_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's longest streak of consecutive days on which over half of its flights departed on time."""

    def sum_by_day(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("day", as_index=False).sum()

    def get_longest_streak(daily_totals: pd.DataFrame) -> int:
        on_time_days = np.sort(daily_totals.day[daily_totals.balance > 0])
        return np.unique(
            on_time_days - np.arange(len(on_time_days)), return_counts=True
        )[1].max(initial=0)

    flights = load_table(spark, data_dir, "flights").select(
        "carrier",
        F.unix_date(date_from_parts("year", "month", "day")).alias("day"),
        F.when(F.col("dep_delay") <= 0, 1)
        .otherwise(-1)
        .cast("bigint")
        .alias("balance"),
    )
    finalize = as_table_function(get_longest_streak, "n_days")
    partial_schema = "day int, balance bigint"
    return map_reduce_groups(
        flights.dropna(),
        ["carrier"],
        sum_by_day,
        sum_by_day,
        partial_schema,
        finalize,
        "n_days bigint",
    )


def daily_departure_delays(flights: DataFrame) -> DataFrame:
    """Aggregate flight count, late departures and mean departure delay per origin and scheduled date.

    Accepts a batch or streaming DataFrame.
    """
    delay = nan_to_null("dep_delay")
    return flights.groupBy(
        "origin", date_from_parts("year", "month", "day").alias("flight_date")
    ).agg(
        F.count("*").alias("n_flights"),
        F.count_if(delay > 0).alias("n_late"),
        (F.count_if(delay > 0) / F.count("*")).alias("late_share"),
        F.avg(delay).alias("mean_dep_delay"),
    )


def departure_delay_feed() -> StreamingJob:
    """Build a streaming job that updates :func:`daily_departure_delays`, accepting arbitrarily late records."""
    return StreamingJob(
        SCHEMAS["flights"], daily_departure_delays, ["origin", "flight_date"]
    )
