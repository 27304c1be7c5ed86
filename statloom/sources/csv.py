"""CSV readers that normalise headers and handle differing or missing ones. Values that fail to parse become null."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.functions.values import quoted
from statloom.operators.cleaning import union_by_name
from statloom.operators.columns import normalise_names
from statloom.plans.placement import as_schema
from statloom.sources.fields import ALL_TYPE_PATTERNS, apply_types, infer_schema
from statloom.sources.files import is_file

DEFAULT_NULL_VALUES = ("", "NA")
MAX_DISTINCT_HEADERS = 200
SOURCE_FILE = "source_file"
# Matches .csv case-insensitively, optionally followed by a compression suffix that Spark supports.
CSV_GLOB = "*.{[cC][sS][vV],[cC][sS][vV].{gz,bz2,deflate,lz4,snappy,zst}}"

# URI schemes and file suffixes that Arrow can open directly.
_DIRECT_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_DIRECT_SUFFIXES = (".csv", ".gz", ".bz2")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
    pattern: str = CSV_GLOB,
    inferred_types: Mapping[str, str] = ALL_TYPE_PATTERNS,
) -> DataFrame:
    """Read a CSV file, or union all files under a directory that match ``pattern``, adding a ``source_file`` column.

    Column names are normalised to snake_case and matched to ``schema``. Without a schema, each column is inferred as
    one of ``inferred_types`` or stays a string. Columns missing from a file are null. Enable ``multiline`` if quoted
    fields contain line breaks; files are then not splittable across tasks.
    """
    raw_df = read_csv_text(spark, path, multiline, pattern=pattern)
    schema = schema or infer_schema(
        raw_df, raw_df.drop(SOURCE_FILE).columns, inferred_types
    )
    return apply_types(raw_df, schema, keep=[SOURCE_FILE])


def read_csv_text(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    null_values: Sequence[str] = DEFAULT_NULL_VALUES,
    pattern: str = CSV_GLOB,
) -> DataFrame:
    """Like :func:`read_csv`, but read every column as a string and replace ``null_values`` with null."""
    files_by_header = _group_files_by_header(spark, path, pattern)
    if not 0 < len(files_by_header) <= MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"Expected CSV files with 1 to {MAX_DISTINCT_HEADERS} different headers in {path}."
        )
    return union_by_name(
        _read_files_with_header(spark, files, header, multiline, null_values)
        for header, files in files_by_header.items()
    )


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = False,
    trim: bool = False,
) -> DataFrame:
    """Read CSV, applying ``schema`` by position. ``header`` skips each file's first line; ``trim`` trims whitespace."""
    schema = as_schema(schema)
    options = {
        "header": header,
        "ignoreLeadingWhiteSpace": trim,
        "ignoreTrailingWhiteSpace": trim,
    }
    return apply_types(_read_fields(spark, [path], schema.names, options), schema)


def _read_first_line(uri: str) -> str | None:
    """Return the first line of a file, or ``None`` if Arrow cannot open it and Spark must be used instead."""
    if urlparse(uri).scheme not in _DIRECT_SCHEMES or not uri.lower().endswith(
        _DIRECT_SUFFIXES
    ):
        return None
    try:
        file_system, path = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
        with io.BufferedReader(file_system.open_input_stream(path)) as file:
            return file.readline().removesuffix(b"\n").decode(errors="replace")
    except (OSError, pa.ArrowException):
        return None


def _read_headers_with_spark(
    spark: SparkSession, uris: list[str]
) -> list[tuple[str, str]]:
    """Return ``(uri, first line)`` pairs using Spark's text reader, which cannot stop after the first line."""
    lines_df = spark.read.text(list(map(_escape_glob, uris)), lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
        F.monotonically_increasing_id().alias("line"),
    )
    return (
        lines_df.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min_by("value", "line"))
        .collect()
    )


def _group_files_by_header(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, list[str]]:
    """Group files by header line so that each group can be read in one scan. Tasks read one line per file."""
    if is_file(spark, path):
        return {
            line.value: [path] for line in spark.read.text(path, lineSep="\n").take(1)
        }

    def read_first_lines(uris: pa.Array) -> pa.Array:
        return pa.array(map(_read_first_line, uris.to_pylist()), pa.string())

    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )
    headers = files_df.select(
        "_metadata.file_path",
        F.arrow_udf(read_first_lines, "string")("_metadata.file_path"),
    ).collect()
    if fallback_uris := [uri for uri, header in headers if header is None]:
        headers += _read_headers_with_spark(spark, fallback_uris)
    files_by_header = defaultdict(list)
    for header, uri in sorted((header, uri) for uri, header in headers if header):
        files_by_header[header].append(_escape_glob(uri))
    return files_by_header


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _read_files_with_header(
    spark: SparkSession,
    paths: list[str],
    header_line: str,
    multiline: bool,
    null_values: Sequence[str],
) -> DataFrame:
    names = normalise_names(
        [SOURCE_FILE, *next(csv.reader([header_line.lstrip("\ufeff").rstrip("\r")]))]
    )[1:]
    options = {"header": True, "multiLine": multiline}
    if multiline and not header_line.endswith("\r"):
        # If it auto-detected the line separator, the parser would rewrite line breaks inside quoted fields.
        options["lineSep"] = "\n"
    return _read_fields(spark, paths, names, options, null_values)


def _read_fields(
    spark: SparkSession,
    paths: list[str],
    names: Sequence[str],
    options: dict,
    null_values: Sequence[str] = DEFAULT_NULL_VALUES,
) -> DataFrame:
    string_schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = spark.read.options(escape='"', **options).csv(paths, string_schema)
    columns = {name: F.col(quoted(name)) for name in names}
    cleaned_columns = [
        F.when(~column.isin(*null_values), column).alias(name)
        for name, column in columns.items()
    ]
    return raw_df.select(
        *cleaned_columns, F.col("_metadata.file_path").alias(SOURCE_FILE)
    )
