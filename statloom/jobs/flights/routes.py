"""Route network analysis: inferred airport coordinates, destination time zones, and outbound versus return delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.values import nan_to_null
from statloom.operators.joins import join, lookup, require_unique_keys
from statloom.sources.catalog import load_table
from statloom.unsupervised.dissimilarities import dissimilarity_map


def airport_mds_map(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate airport coordinates, in miles, by multidimensional scaling (MDS) of mean route distances."""
    routes = (
        load_table(spark, data_dir, "flights")
        .filter((nan_to_null("distance") > 0) & (F.col("origin") != F.col("dest")))
        .groupBy(
            F.least("origin", "dest").alias("a"),
            F.greatest("origin", "dest").alias("b"),
        )
        # Round off floating-point error that depends on summation order, so the coordinates are exactly reproducible.
        .agg(F.round(F.avg("distance"), 8).alias("dissimilarity"))
    )
    return dissimilarity_map(routes, seed=seed).withColumnRenamed("item", "airport")


def route_direction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bidirectional route, with the flight count and mean arrival delay in each direction."""
    routes = (
        load_table(spark, data_dir, "flights")
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("n"), F.avg(nan_to_null("arr_delay")).alias("delay"))
    )
    outbound = routes.filter("origin < dest")
    inbound = routes.filter("origin > dest")
    route_pairs = join(
        outbound,
        inbound,
        {"origin": "dest", "dest": "origin"},
        suffixes=("_out", "_back"),
    )
    return route_pairs.withColumn("delay_gap", F.col("delay_out") - F.col("delay_back"))


def _load_airports_in_timezone(
    spark: SparkSession, data_dir: str, zone: int
) -> DataFrame:
    return require_unique_keys(
        load_table(spark, data_dir, "airports"), ["code"]
    ).filter(F.col("tz") == zone)


def flights_by_destination_zone(
    spark: SparkSession, data_dir: str, zone: int = -8
) -> DataFrame:
    """Return flights to airports in time zone ``zone``, enriched with airline and destination names.

    Flights with no match in the airlines table are dropped. Duplicate airport or carrier codes raise an error.
    """
    airports = _load_airports_in_timezone(spark, data_dir, zone).withColumnRenamed(
        "name", "dest_name"
    )
    airlines = require_unique_keys(load_table(spark, data_dir, "airlines"), ["carrier"])
    zone_flights = lookup(
        load_table(spark, data_dir, "flights"),
        airports,
        {"dest": "code"},
        "inner",
        is_scan=True,
    )
    enriched = lookup(
        zone_flights,
        airlines.withColumnRenamed("name", "airline_name"),
        "carrier",
        "inner",
        is_scan=True,
    )
    route_columns = [
        "carrier",
        "airline_name",
        "flight",
        "origin",
        "dest",
        "dest_name",
        "tz",
    ]
    return enriched.select(
        "year",
        "month",
        "day",
        *route_columns,
        "dep_time",
        "sched_dep_time",
        "arr_time",
        "sched_arr_time",
    )


def destination_zone_counts(
    spark: SparkSession, data_dir: str, zone: int = -8
) -> DataFrame:
    """Count all flights, flights to airports in time zone ``zone``, and flights to any other destination."""
    dest_counts = (
        load_table(spark, data_dir, "flights")
        .groupBy("dest")
        .agg(F.count("*").alias("n"))
    )
    return join(
        dest_counts,
        _load_airports_in_timezone(spark, data_dir, zone),
        {"dest": "code"},
        "left",
    ).selectExpr(
        "coalesce(sum(n), 0) AS n_flights",
        "coalesce(sum(n) FILTER (WHERE tz IS NOT NULL), 0) AS n_to_zone",
        "coalesce(sum(n) FILTER (WHERE tz IS NULL), 0) AS n_elsewhere",
    )
