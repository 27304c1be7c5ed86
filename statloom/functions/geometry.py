"""Geometry functions on native array and struct columns.

A point is a ``struct<x, y>``. A ring is a closed array of points. A polygon is an array of rings: the exterior ring
followed by any holes. A geometry is an array of polygons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, as_column

GEOMETRY_TYPE = "array<array<array<struct<x: double, y: double>>>>"
EARTH_RADIUS_M = 6_371_008.8


def point(x: ColumnLike, y: ColumnLike) -> Column:
    """Build a point struct. For geographic data, ``x`` is the longitude."""
    return F.struct(
        as_column(x).cast("double").alias("x"), as_column(y).cast("double").alias("y")
    )


def great_circle_metres(
    a: ColumnLike, b: ColumnLike, radius: float = EARTH_RADIUS_M
) -> Column:
    """Return the haversine distance between points given in degrees. It stays accurate at very short distances."""
    a, b = as_column(a), as_column(b)
    sin_half_dlat = F.sin(F.radians(b.y - a.y) / 2)
    sin_half_dlon = F.sin(F.radians(b.x - a.x) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(a.y)) * F.cos(F.radians(b.y)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * radius * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))


def vertices(geometry: ColumnLike) -> Column:
    """Return the points of all rings as a flat array, including closing points."""
    return F.flatten(F.flatten(geometry))


def bounding_box(geometry: ColumnLike) -> Column:
    """Return the extent of a geometry as a struct of ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    points = vertices(geometry)
    return F.struct(
        F.array_min(points.x).alias("min_x"),
        F.array_min(points.y).alias("min_y"),
        F.array_max(points.x).alias("max_x"),
        F.array_max(points.y).alias("max_y"),
    )


def _array_tail(array: Column) -> Column:
    return F.slice(array, 2, F.array_size(array))


def _map_adjacent_pairs(ring: Column, func) -> Column:
    next_points = _array_tail(ring)
    return F.zip_with(F.slice(ring, 1, F.array_size(next_points)), next_points, func)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _ring_area(ring: Column) -> Column:
    base_y = F.get(ring, 0).y
    return (
        F.abs(
            _total(
                _map_adjacent_pairs(
                    ring, lambda a, b: (b.x - a.x) * ((a.y - base_y) + (b.y - base_y))
                )
            )
        )
        / 2
    )


def planar_area(geometry: ColumnLike) -> Column:
    """Return the area of the exterior rings minus their holes, in squared coordinate units."""

    def signed_areas(polygon: Column) -> Column:
        return F.transform(
            polygon,
            lambda ring, index: F.when(index == 0, 1).otherwise(-1) * _ring_area(ring),
        )

    return _total(F.flatten(F.transform(geometry, signed_areas)))


def map_rings(geometry: ColumnLike, func) -> Column:
    """Apply ``func`` to every ring, preserving the nested structure."""
    return F.transform(
        geometry, lambda polygon: F.transform(polygon, lambda ring: func(ring))
    )


def to_edges(geometry: ColumnLike) -> Column:
    """Convert each ring from points to edges, directed upwards from ``(x0, y0)`` to ``(x1, y1)``.

    The consistent orientation ensures that adjacent polygons get identical floating-point results for a shared edge.
    """

    def make_edge(lower: Column, upper: Column) -> Column:
        return F.struct(
            lower.x.alias("x0"),
            lower.y.alias("y0"),
            upper.x.alias("x1"),
            upper.y.alias("y1"),
        )

    def make_upward_edge(a: Column, b: Column) -> Column:
        return F.when(a.y <= b.y, make_edge(a, b)).otherwise(make_edge(b, a))

    return map_rings(geometry, lambda ring: _map_adjacent_pairs(ring, make_upward_edge))


def strictly_contains(edges: ColumnLike, location: ColumnLike) -> Column:
    """Test whether a point is inside an exterior ring and outside its holes, using ray casting. Boundaries are excluded.

    ``edges`` comes from :func:`to_edges` and may omit edges that a ray cast east from the point cannot intersect.
    """
    # Pass both columns in as a lambda argument. Spark can miss a column that is only referenced inside nested lambdas,
    # and then pushes a join condition down to the side that lacks it.
    inputs = F.array(
        F.struct(as_column(edges).alias("edges"), as_column(location).alias("at"))
    )
    return F.coalesce(
        F.exists(inputs, lambda pair: _contains(pair.edges, pair.at.x, pair.at.y)),
        F.lit(False),
    )


def _contains(edges: Column, x: Column, y: Column) -> Column:
    def ray_crossing(edge: Column) -> Column:
        cross_product = (edge.x1 - edge.x0) * (y - edge.y0) - (edge.y1 - edge.y0) * (
            x - edge.x0
        )
        on_edge = (cross_product == 0) & x.between(
            F.least(edge.x0, edge.x1), F.greatest(edge.x0, edge.x1)
        )
        crosses = ((y < edge.y1) & (cross_product > 0)).cast("int")
        return F.when((y < edge.y0) | (y > edge.y1), 0).when(~on_edge, crosses)

    def passes_ring_test(ring: Column, index: Column) -> Column:
        # A point on an edge makes the count null, so it is treated as neither inside nor outside the ring.
        crossings = F.aggregate(
            ring, F.lit(0), lambda acc, edge: acc + ray_crossing(edge)
        )
        return (crossings % 2 == 1).eqNullSafe(index == 0)

    return F.exists(
        edges, lambda polygon: F.array_min(F.transform(polygon, passes_ring_test))
    )
