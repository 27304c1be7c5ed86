"""Point-in-polygon joins in planar coordinates.

A polygon layer is a DataFrame with a ``geometry`` column (see :mod:`statloom.functions.geometry`) and a ``crs`` column
that names its coordinate reference system (CRS). A point layer has a ``point`` column and stores the CRS in that
column's metadata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions import geometry as G
from statloom.functions.values import all_of
from statloom.operators.columns import columns_except
from statloom.operators.joins import salt_hot_keys
from statloom.plans.lineage import truncate_lineage

BROADCAST_EDGES = 1_000_000


def get_layer_crs(areas: DataFrame) -> str | None:
    """Return the CRS of a polygon layer, or ``None`` if the layer is empty or its CRS is null."""
    crs_names = [row.crs for row in areas.select("crs").distinct().take(2)]
    if len(crs_names) > 1:
        raise ValueError(f"The layer mixes coordinate systems: {crs_names}.")
    return crs_names[0] if crs_names else None


def with_point_geometry(df: DataFrame, x: str, y: str, crs: str | None) -> DataFrame:
    """Add a ``point`` column to create a point layer, dropping rows with a missing coordinate."""
    return df.dropna(subset=[x, y]).select(
        "*", G.point(x, y).alias("point", metadata={"crs": crs} if crs else {})
    )


def join_within(points: DataFrame, areas: DataFrame, how: str = "left") -> DataFrame:
    """Join each point to every area that strictly contains it. ``points`` may be a streaming DataFrame.

    A ``left`` join keeps each unmatched point once, with null area attributes; an ``inner`` join drops it. Areas are
    indexed on a grid, so this runs as an equi-join on the grid cell and tests each point against only a few edges.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A spatial join is 'left' or 'inner', not {how!r}.")
    point_crs = points.schema["point"].metadata.get("crs")
    area_crs = get_layer_crs(areas)
    if point_crs != area_crs and not areas.isEmpty():
        raise ValueError(
            f"The coordinate systems differ: points are in {point_crs}, areas in {area_crs}."
        )
    width = _grid_cell_width(areas)
    grid_index = _build_grid_index(areas, width)
    point_col = F.col("point")
    n_edges = grid_index.agg(
        F.sum(F.array_size(G.vertices("_edges")) + F.array_size(F.flatten("_edges")))
    ).first()[0]
    points = points.withColumns(
        {"_across": F.floor(point_col.x / width), "_up": F.floor(point_col.y / width)}
    )
    join_keys = {"_across": "_column", "_up": "_row"}
    if (n_edges or 0) <= BROADCAST_EDGES:
        grid_index = F.broadcast(grid_index)
    elif points.isStreaming:
        grid_index = grid_index.hint("merge")
    else:
        points, grid_index, salt_col = salt_hot_keys(points, grid_index, join_keys)
        grid_index, join_keys[salt_col] = (
            grid_index.withColumnRenamed(salt_col, "_part"),
            "_part",
        )
    same_cell = all_of(
        *(
            F.col(left_key) == F.col(right_key)
            for left_key, right_key in join_keys.items()
        )
    )
    joined_df = points.join(
        grid_index, same_cell & G.strictly_contains("_edges", point_col), how
    )
    return joined_df.drop(*join_keys, *join_keys.values(), "_edges")


def rate_by_area(
    points: DataFrame,
    areas: DataFrame,
    event: Column,
    keys: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``n_event`` and the event ``rate`` per area (identified by ``keys``) and ``by`` point group."""
    matched_df = join_within(points, areas.select(*keys, "crs", "geometry"), "inner")
    counts = matched_df.groupBy(*keys, *by).agg(
        F.count("*").alias("n"), F.count_if(event).alias("n_event")
    )
    return counts.withColumn("rate", F.col("n_event") / F.col("n"))


def measure_shapes(areas: DataFrame) -> DataFrame:
    """Replace each geometry with its polygon, hole and vertex counts, bounding box and planar area."""
    attribute_cols = columns_except(areas, ["geometry"])
    metrics = {
        "n_polygons": F.array_size("geometry"),
        "n_holes": F.array_size(F.flatten("geometry")) - F.array_size("geometry"),
        "n_points": F.array_size(G.vertices("geometry")),
        "box": G.bounding_box("geometry"),
        "area": G.planar_area("geometry"),
    }
    return areas.withColumns(metrics).select(
        *attribute_cols, "n_polygons", "n_holes", "n_points", "box.*", "area"
    )


def _grid_cell_width(areas: DataFrame) -> float:
    """Choose a cell width that yields about one cell per vertex, so the grid size is proportional to the layer size."""
    bbox = F.col("box")
    bbox_width = bbox.max_x - bbox.min_x
    bbox_height = bbox.max_y - bbox.min_y
    bounds_df = areas.select(
        G.bounding_box("geometry").alias("box"),
        F.array_size(G.vertices("geometry")).alias("n"),
    )
    total_area, total_extent, n_vertices = bounds_df.agg(
        F.sum(bbox_width * bbox_height), F.sum(bbox_width + bbox_height), F.sum("n")
    ).first()
    return (
        max(math.sqrt(total_area / n_vertices), total_extent / n_vertices)
        if total_extent
        else 1.0
    )


def _build_grid_index(areas: DataFrame, width: float) -> DataFrame:
    """Return one row per area and grid cell, with the edges that a ray cast east from the cell can intersect."""

    def to_cell(coordinate: Column) -> Column:
        return F.floor(coordinate / width)

    def explode_cell_range(*fields: str) -> Column:
        coordinates = F.concat(*(G.vertices("_edges")[field] for field in fields))
        return F.explode(
            F.sequence(
                to_cell(F.array_min(coordinates)), to_cell(F.array_max(coordinates))
            )
        )

    def filter_edges(predicate) -> Column:
        return G.map_rings("_edges", lambda ring: F.filter(ring, predicate))

    return truncate_lineage(
        areas.select(
            *columns_except(areas, ["crs", "geometry"]),
            G.to_edges("geometry").alias("_edges"),
        )
        .withColumn("_row", explode_cell_range("y0", "y1"))
        .withColumn(
            "_edges",
            filter_edges(
                lambda edge: F.col("_row").between(to_cell(edge.y0), to_cell(edge.y1))
            ),
        )
        .withColumn("_column", explode_cell_range("x0", "x1"))
        .withColumn(
            "_edges",
            filter_edges(
                lambda edge: F.col("_column") <= to_cell(F.greatest(edge.x0, edge.x1))
            ),
        )
    )
