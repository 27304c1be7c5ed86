"""Test point-in-polygon joins on shapes with holes, enclaves, islands, overlaps and shared borders."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from statloom.functions.geometry import GEOMETRY_TYPE, great_circle_metres, point
from statloom.operators import spatial
from tests.support import evaluate_expression, get_executed_plan, rows


def box(x0: float, y0: float, x1: float, y1: float) -> list:
    return [
        (float(x), float(y))
        for x, y in ((x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0))
    ]


SHAPES = {
    "lakeside": [[box(0, 0, 6, 6), box(1, 1, 5, 5)[::-1]], [box(-3, -3, -2, -2)]],
    "enclave": [[box(2, 2, 3, 3)]],
    "neighbour": [[box(6, 0, 8, 6)]],
    "diamond": [[[(6.0, 3.0), (8.0, 5.0), (10.0, 3.0), (8.0, 1.0), (6.0, 3.0)]]],
    "nowhere": [],
}
CONTAINMENT_PREDICATES = {
    "lakeside": lambda x, y: (
        0 < x < 6 and 0 < y < 6 and not (1 <= x <= 5 and 1 <= y <= 5)
    )
    or (-3 < x < -2 and -3 < y < -2),
    "enclave": lambda x, y: 2 < x < 3 and 2 < y < 3,
    "neighbour": lambda x, y: 6 < x < 8 and 0 < y < 6,
    "diamond": lambda x, y: abs(x - 8) + abs(y - 3) < 2,
}


@pytest.fixture(scope="module")
def areas(spark):
    records = [(name, "flat", shape) for name, shape in SHAPES.items()]
    return spark.createDataFrame(
        records, f"name string, crs string, geometry {GEOMETRY_TYPE}"
    )


@pytest.mark.parametrize(
    "broadcast_edges, strategy", [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_join_within_matches_grid_points_to_containing_areas(
    spark, areas, monkeypatch, broadcast_edges, strategy
):
    monkeypatch.setattr(spatial, "BROADCAST_EDGES", broadcast_edges)
    grid = [
        *itertools.product([step / 4 for step in range(-14, 43)], repeat=2),
        (2.5, 2.5),
        (1e300, -math.inf),
    ]
    df = spark.createDataFrame(
        [*grid, (None, 1.0), (1.0, math.nan)], "x double, y double"
    )
    joined = spatial.join_within(
        spatial.with_point_geometry(df, "x", "y", "flat"), areas
    ).drop("point")
    expected = [
        (x, y, name)
        for x, y in grid
        for name in [
            n for n, contains in CONTAINMENT_PREDICATES.items() if contains(x, y)
        ]
        or [None]
    ]
    assert sorted(rows(joined), key=repr) == sorted(expected, key=repr)
    assert strategy in get_executed_plan(joined)


def test_join_within_requires_matching_crs(spark, areas):
    points = spatial.with_point_geometry(spark.range(2), "id", "id", "WGS84")
    with pytest.raises(ValueError, match="differ"):
        spatial.join_within(points, areas)
    with pytest.raises(ValueError, match="mixes"):
        spatial.join_within(points, areas.withColumn("crs", F.col("name")))
    assert rows(spatial.join_within(points, areas.limit(0)).select("id", "name")) == [
        (0, None),
        (1, None),
    ]


def test_measure_shapes(areas):
    result = spatial.measure_shapes(areas.filter("name = 'lakeside'"))
    assert rows(result) == [("lakeside", "flat", 2, 1, 15, -3.0, -3.0, 6.0, 6.0, 21.0)]


def test_great_circle_distance_is_accurate_from_one_metre_to_antipode(spark):
    degrees = [0.0, 1e-5, 90.0, 180.0]
    distances = evaluate_expression(
        spark,
        great_circle_metres(point(F.lit(0), F.lit(0)), point("x", F.lit(0))),
        degrees,
        "double",
    )
    assert distances == pytest.approx(
        [6_371_008.8 * math.radians(angle) for angle in degrees], rel=1e-12, abs=0
    )
