"""Joins between flights and the plane registry. Tail numbers must match exactly, and null join keys never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.conditional import case_when
from statloom.functions.dates import date_from_parts
from statloom.operators.joins import join, join_audit, lookup
from statloom.operators.ordering import filter_group_extremes
from statloom.plans.lineage import truncate_lineage
from statloom.sources.catalog import load_table


def _count_flights_per_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = load_table(spark, data_dir, "flights").filter(
        F.col("tailnum").isNotNull()
    )
    return flights.groupBy("tailnum").agg(F.count("*").alias("n_flights"))


def _load_plane_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "planes").select(
        "tailnum", F.col("year").alias("year_built")
    )


def oldest_plane_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest registered planes that have at least one flight, with their flight counts."""
    active_planes = _load_plane_registry(spark, data_dir).join(
        _count_flights_per_plane(spark, data_dir), "tailnum"
    )
    return filter_group_extremes(
        truncate_lineage(active_planes), "year_built", largest=False
    )


def plane_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tail number as ``both``, ``unregistered`` (only in flights) or ``idle`` (only in the registry)."""
    registry = _load_plane_registry(spark, data_dir).withColumn(
        "registered", F.lit(True)
    )
    status = case_when(
        (F.col("registered").isNull(), "unregistered"),
        (F.col("n_flights").isNull(), "idle"),
        default="both",
    )
    return (
        _count_flights_per_plane(spark, data_dir)
        .join(registry, "tailnum", "full")
        .select(
            "tailnum",
            status.alias("status"),
            F.coalesce("n_flights", F.lit(0)).alias("n_flights"),
            "year_built",
        )
    )


def plane_registry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct planes that have flights, are registered, are unregistered, and are idle."""
    status = F.col("status")
    return plane_registry_coverage(spark, data_dir).agg(
        F.count_if(status != "idle").alias("n_flying"),
        F.count_if(status != "unregistered").alias("n_registered"),
        F.count_if(status == "unregistered").alias("n_unregistered"),
        F.count_if(status == "idle").alias("n_idle"),
    )


def flights_on_recent_planes(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[int] = (3, 5, 9),
    build_years: tuple[int, int] = (2000, 2010),
) -> DataFrame:
    """Return flights in ``months`` on planes built within the inclusive ``build_years`` range.

    ``year_x`` is the year of the flight and ``year_y`` is the year the plane was built.
    """
    flights = load_table(spark, data_dir, "flights").filter(
        F.col("month").isin(*months)
    )
    planes = load_table(spark, data_dir, "planes").filter(
        F.col("year").between(*build_years)
    )
    month_start = date_from_parts("year_x", "month", F.lit(1)).alias("month_start")
    flight_columns = [
        "year_x",
        "month",
        "day",
        month_start,
        "carrier",
        "flight",
        "tailnum",
        "origin",
        "dest",
    ]
    matched = lookup(flights, planes, "tailnum", "inner", is_scan=True)
    return matched.select(*flight_columns, "year_y", "manufacturer", "seats")


def flight_join_audit(
    spark: SparkSession, data_dir: str, min_seats: int = 200
) -> DataFrame:
    """Count matched and unmatched rows for each join type between flights and planes with at least ``min_seats``."""
    large_planes = load_table(spark, data_dir, "planes").filter(
        F.col("seats") >= min_seats
    )
    audit = join_audit(load_table(spark, data_dir, "flights"), large_planes, "tailnum")
    return audit.withColumnsRenamed(
        {"n_left_only": "n_flight_only", "n_right_only": "n_plane_only"}
    )


def large_plane_use(
    spark: SparkSession, data_dir: str, min_seats: int = 200
) -> DataFrame:
    """Return each plane with at least ``min_seats`` seats and its flight count, which is 0 for idle planes."""
    large_planes = load_table(spark, data_dir, "planes").filter(
        F.col("seats") >= min_seats
    )
    return join(
        _count_flights_per_plane(spark, data_dir), large_planes, how="right"
    ).fillna(0, "n_flights")
