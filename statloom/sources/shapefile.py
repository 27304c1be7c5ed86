"""Polygon shapefile reader. Geometries and attributes are decoded by separate tasks and joined on record number."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.functions.geometry import GEOMETRY_TYPE
from statloom.operators.columns import normalise_names
from statloom.operators.reshape import collect_sorted_levels
from statloom.plans.placement import as_schema
from statloom.sources.fields import apply_types
from statloom.sources.files import read_binary_files

RECORDS_PER_BATCH = 500
# Shape type codes from the shapefile specification: Null Shape, then Polygon, PolygonZ and PolygonM.
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)


def read_shapefiles(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read one ``.shp`` file, or all those under a directory, along with their ``.dbf`` and ``.prj`` sidecar files.

    Return a polygon layer for :mod:`statloom.operators.spatial`: the attribute columns with normalised names, cast to
    ``schema`` or to inferred types, followed by ``layer`` (the file stem), ``crs`` and ``geometry``.
    """
    pattern = path.removesuffix("shp") + "*" if path.endswith(".shp") else path

    def read_files(extension: str) -> DataFrame:
        stem = F.regexp_replace("path", r"\.[a-z]+\z", "")
        return read_binary_files(spark, pattern, extension).select(
            stem.alias("stem"), "content"
        )

    shapes_df = _decode_records(
        read_files("shp"), _parse_geometries, f"geometry {GEOMETRY_TYPE}"
    )
    attributes_df = _decode_records(
        read_files("dbf"),
        lambda content: _parse_dbf_records(content, encoding),
        "fields map<string, string>",
    )
    attributes_df = attributes_df.dropna(subset="fields")
    crs_name = F.regexp_extract(F.col("content").cast("string"), '"([^"]*)"', 1)
    crs_df = read_files("prj").select("stem", crs_name.alias("crs"))

    if schema is None:
        names = collect_sorted_levels(
            attributes_df.select(F.explode(F.map_keys("fields")).alias("name")), "name"
        )
    else:
        names = as_schema(schema).names
    raw_df = (
        shapes_df.join(attributes_df, ["stem", "record"])
        .join(crs_df, "stem", "left")
        .select(
            *(F.try_element_at("fields", F.lit(name)).alias(name) for name in names),
            F.substring_index("stem", "/", -1).alias("layer"),
            "crs",
            "geometry",
        )
    )
    return apply_types(raw_df, schema, keep=["layer", "crs", "geometry"])


def _decode_records(
    files_df: DataFrame, decode: Callable[[bytes], Iterator], column_ddl: str
) -> DataFrame:
    schema = as_schema(f"stem string, record long, {column_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stem, content in zip(batch["stem"].to_pylist(), batch["content"]):
                records = enumerate(decode(content.as_py()))
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    yield pa.record_batch(
                        [[stem] * len(chunk), *map(list, zip(*chunk))],
                        schema=arrow_schema,
                    )

    return files_df.mapInArrow(decode_files, schema)


def _parse_dbf_records(
    content: bytes, encoding: str
) -> Iterator[dict[str, str | None] | None]:
    """Yield the records of a dBASE table, with ``None`` for deleted records to preserve record numbers."""
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    descriptors = []
    for offset in range(32, header_size, 32):
        if content[offset : offset + 1] == b"\r":
            break
        descriptors.append(content[offset : offset + 32])
    names = normalise_names(
        descriptor[:11].split(b"\0")[0].decode(encoding) for descriptor in descriptors
    )
    record_struct = struct.Struct(
        "c" + "".join(f"{descriptor[16]}s" for descriptor in descriptors)
    )
    for index in range(n_records):
        deletion_flag, *fields = record_struct.unpack_from(
            content, header_size + index * record_size
        )
        values = (field.strip(b" \0").decode(encoding) or None for field in fields)
        yield None if deletion_flag == b"*" else dict(zip(names, values))


def _parse_geometries(content: bytes) -> Iterator[list | None]:
    offset = 100
    while offset < len(content):
        (n_words,), (shape_type,) = struct.unpack_from(
            ">i", content, offset + 4
        ), struct.unpack_from("<i", content, offset + 8)
        if shape_type == _NULL_SHAPE:
            yield None
        elif shape_type in _POLYGON_SHAPES:
            n_rings, n_points = struct.unpack_from("<ii", content, offset + 44)
            ring_starts = np.frombuffer(content, "<i4", n_rings, offset + 52)
            points = np.frombuffer(
                content, "<f8", 2 * n_points, offset + 52 + 4 * n_rings
            ).reshape(-1, 2)
            polygons = (
                _assemble_polygons(np.split(points, ring_starts[1:]))
                if n_points
                else []
            )
            yield [
                [list(map(tuple, ring.tolist())) for ring in polygon]
                for polygon in polygons
            ]
        else:
            raise ValueError(
                f"Only polygon layers can be read, not shape type {shape_type}."
            )
        offset += 8 + 2 * n_words


def _signed_ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.diff(x) @ (y[:-1] + y[1:])) / 2


def _ring_contains(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Return whether the shell winds around the midpoint of the hole's longest edge; a vertex might touch the shell."""
    longest_edge = np.abs(np.diff(hole, axis=0)).sum(axis=1).argmax()
    x, y = (shell - hole[longest_edge : longest_edge + 2].mean(axis=0)).T
    angles = np.unwrap(np.arctan2(y, x))
    return abs(angles[-1] - angles[0]) > np.pi


def _assemble_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each hole (counter-clockwise ring) to the smallest enclosing shell (clockwise), or make it a shell."""
    areas = [_signed_ring_area(ring) for ring in rings]
    polygons = {index: [ring] for index, ring in enumerate(rings) if areas[index] >= 0}
    shells_by_area = sorted(polygons, key=areas.__getitem__)
    for index, ring in enumerate(rings):
        if areas[index] < 0:
            enclosing_shells = (
                other
                for other in shells_by_area
                if areas[other] > -areas[index] and _ring_contains(rings[other], ring)
            )
            polygons.setdefault(next(enclosing_shells, index), []).append(ring)
    return list(polygons.values())
