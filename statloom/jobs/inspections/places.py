"""Food inspection locations and failure rates, by community area and by premises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.arrays import element, slice_inclusive
from statloom.functions.dates import floor_date, parse_date
from statloom.functions.geometry import great_circle_metres
from statloom.operators.joins import join_group_summary
from statloom.operators.reshape import nest, unnest
from statloom.operators.spatial import (
    join_within,
    get_layer_crs,
    rate_by_area,
    with_point_geometry,
)
from statloom.plans.placement import ensure_parallelism
from statloom.sources.catalog import SCHEMAS, load_table
from statloom.streaming.maintained import StreamingJob

COORDINATES = ("longitude", "latitude")
INSPECTION_CRS = "WGS84"
FAIL = "Fail"
HISTORY_FIELDS = ("inspection_id", "inspection_type", "results")


def inspection_area_join(
    spark: SparkSession, data_dir: str, crs: str = INSPECTION_CRS
) -> DataFrame:
    """Spatially join geocoded inspections to community areas. Points on a boundary or outside all areas get nulls.

    Raises an error if the areas are not in ``crs``, the coordinate reference system (CRS) of the inspections.
    """
    inspections = ensure_parallelism(
        load_table(spark, data_dir, "inspections").select("inspection_id", *COORDINATES)
    )
    areas = load_table(spark, data_dir, "community_areas").select(
        "comarea", "community", "crs", "geometry"
    )
    return join_within(with_point_geometry(inspections, *COORDINATES, crs), areas).drop(
        "point"
    )


def failure_rates(
    inspections: DataFrame, areas: DataFrame, keys: Sequence[str], **periods: Column
) -> DataFrame:
    """Compute ``n``, ``n_fail`` and ``fail_rate`` per area and period. Points are assumed to use the areas' CRS."""
    points = with_point_geometry(
        inspections.withColumns(periods), *COORDINATES, get_layer_crs(areas)
    )
    rates = rate_by_area(points, areas, F.col("results") == FAIL, keys, list(periods))
    return rates.withColumnsRenamed({"n_event": "n_fail", "rate": "fail_rate"})


def inspection_fail_rate_by_area(
    spark: SparkSession,
    data_dir: str,
    by_year: bool = True,
    with_geometry: bool = False,
) -> DataFrame:
    """Compute the failure rate per community area and year. Undated inspections are grouped under a null year."""
    inspections = ensure_parallelism(
        load_table(spark, data_dir, "inspections").select(
            "inspection_date", "results", *COORDINATES
        )
    )
    areas = load_table(spark, data_dir, "community_areas")
    periods = {"year": F.year(parse_date("inspection_date"))} if by_year else {}
    rates = failure_rates(inspections, areas, ["comarea", "community"], **periods)
    return (
        rates.join(areas.select("comarea", "crs", "geometry"), "comarea")
        if with_geometry
        else rates
    )


def inspection_fail_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community area's failure rate across all years, with its geometry for plotting."""
    return inspection_fail_rate_by_area(
        spark, data_dir, by_year=False, with_geometry=True
    )


def monthly_failure_rates(inspections: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute failure rates per area and month from batch or streaming input, deduplicated by ``inspection_id``."""
    month = floor_date(parse_date("inspection_date"), "month")
    dated_df = inspections.select(
        "inspection_id", month.alias("month"), "results", *COORDINATES
    ).dropna(subset="month")
    return failure_rates(
        dated_df.dropDuplicates(["inspection_id"]),
        areas,
        ["comarea"],
        month_start=F.col("month"),
    )


def failure_rate_feed(areas: DataFrame) -> StreamingJob:
    """Create a streaming job that updates :func:`monthly_failure_rates` as inspections arrive."""
    return StreamingJob(
        SCHEMAS["inspections"],
        lambda stream: monthly_failure_rates(stream, areas),
        ["comarea", "month_start"],
    )


def inspection_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inspection's distance in metres from its premises' first location, to spot moves or bad geocodes."""
    inspections = load_table(spark, data_dir, "inspections").filter(
        F.col("license_id").isNotNull()
    )
    points = with_point_geometry(
        inspections.select("inspection_id", "license_id", *COORDINATES),
        *COORDINATES,
        INSPECTION_CRS,
    )
    first_inspections = points.groupBy("license_id").agg(
        F.min("inspection_id").alias("first_inspection_id"),
        F.struct(
            *(F.min_by(f"point.{axis}", "inspection_id").alias(axis) for axis in "xy")
        ).alias("first_point"),
    )
    distance = great_circle_metres("first_point", "point").alias("distance_m")
    joined_df = join_group_summary(points.distinct(), first_inspections, ["license_id"])
    return joined_df.select(
        "inspection_id", "license_id", "first_inspection_id", distance
    )


def _build_histories(
    spark: SparkSession, data_dir: str, page_rows: int | None = None
) -> DataFrame:
    inspections = load_table(spark, data_dir, "inspections").filter(
        F.col("license_id").isNotNull()
    )
    return nest(inspections, ["license_id"], HISTORY_FIELDS, "history", page_rows)


def premises_history_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each premises' inspections into an ordered array and derive summary columns from it.

    Each history is held in a single row. If a premises may have millions of records, use :func:`premises_history_pages`.
    """
    history = F.col("history")
    failures = F.filter(history, lambda entry: entry.results == FAIL)
    return _build_histories(spark, data_dir).withColumns(
        {
            "n": F.array_size(history).cast("bigint"),
            "fail_share": F.array_size(failures) / F.array_size(history),
            "second_result": element(history, 2).results,
            "last_result": element(history, -1).results,
            "first_ids": slice_inclusive(history, 1, 3).inspection_id,
        }
    )


def premises_history_pages(
    spark: SparkSession, data_dir: str, page_rows: int = 20
) -> DataFrame:
    """Split each premises' ordered inspections into numbered pages of at most ``page_rows`` records."""
    return _build_histories(spark, data_dir, page_rows)


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode full or paginated histories into one row per inspection."""
    return unnest(histories.select("license_id", "history"), "history")
