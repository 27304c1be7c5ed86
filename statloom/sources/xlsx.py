"""Excel workbook reader. Workbooks are decoded in parallel, with each task processing one at a time."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from statloom.functions.values import quoted, to_number
from statloom.operators.columns import normalise_names
from statloom.plans.placement import as_schema
from statloom.sources.fields import apply_types
from statloom.sources.files import read_binary_files

ROWS_PER_BATCH = 10_000
_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
MAX_COLUMNS = 16_384
# Excel stores dates as the number of days since this epoch.
_SERIAL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"


def read_xlsx(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Read one worksheet (the first by default) from a workbook, or union it across all workbooks under a directory.

    The first row of each sheet is the header; its names are normalised to snake_case and matched to ``schema``. Missing
    cells and columns are null. Without a schema, all columns are read and their types are inferred.
    """
    workbooks_df = read_binary_files(spark, path, "xlsx")
    schema = None if schema is None else as_schema(schema)
    names = _read_column_names(workbooks_df, sheet) if schema is None else schema.names

    def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, rows in _iter_sheets(batches, sheet):
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                arrays = [
                    pa.array([row.get(header.get(name)) for row in chunk], pa.string())
                    for name in names
                ]
                yield pa.record_batch(arrays, names)

    raw_df = workbooks_df.mapInArrow(
        decode_workbooks,
        StructType([StructField(name, StringType()) for name in names]),
    )
    for field in schema or ():
        if isinstance(field.dataType, (DateType, TimestampNTZType)):
            seconds = (
                F.round(to_number(quoted(field.name)) * 86_400)
                .try_cast("bigint")
                .try_cast("interval second")
            )
            timestamp = F.try_add(F.expr(_SERIAL_EPOCH), seconds).cast("string")
            raw_df = raw_df.withColumn(
                field.name, F.coalesce(timestamp, quoted(field.name))
            )
    return apply_types(raw_df, schema)


def _read_column_names(workbooks_df: DataFrame, sheet: str | None) -> list[str]:
    def extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, _ in _iter_sheets(batches, sheet):
            yield pa.record_batch(
                {
                    "name": pa.array(header, pa.string()),
                    "place": pa.array(header.values(), pa.int64()),
                }
            )

    positions_df = (
        workbooks_df.mapInArrow(extract_headers, "name string, place long")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
    )
    name_rows = positions_df.orderBy("place", "name").take(MAX_COLUMNS + 1)
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The workbooks have over {MAX_COLUMNS} different column names; do they lack a header row?"
        )
    return [row["name"] for row in name_rows]


def _iter_sheets(
    batches: Iterator[pa.RecordBatch], sheet: str | None
) -> Iterator[tuple[dict[str, int], Iterator[dict]]]:
    """For each workbook, yield a mapping of normalised name to column number and an iterator over the data rows."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as workbook:
                rows = _rows(workbook, *_find_sheet(workbook, sheet, path.as_py()))
                header_row = next(rows, {})
                yield dict(zip(normalise_names(header_row.values()), header_row)), rows


def _find_sheet(
    workbook: zipfile.ZipFile, sheet: str | None, path: str
) -> tuple[str, str]:
    """Return the worksheet's path within the archive and the workbook's XML namespace in ``{uri}`` form."""
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for entry in ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if sheet in (None, entry.get("name")):
            rel_id = next(
                value for attribute, value in entry.items() if attribute.endswith("}id")
            )
            return posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip(
                "/"
            ), entry.tag.removesuffix("sheet")
    raise ValueError(f"{path} has no worksheet {sheet!r}.")


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a plain or rich-text string item, decoding ``_xHHHH_`` escapes for control characters."""
    text = item.findtext(f"{namespace}t") or "".join(
        run.findtext(f"{namespace}t", "") for run in item.findall(f"{namespace}r")
    )
    return (
        re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def _rows(
    workbook: zipfile.ZipFile, part_path: str, namespace: str
) -> Iterator[dict[int, str]]:
    """Yield each row as a mapping of column number to cell text, skipping error cells and empty rows."""
    shared_strings = []
    column_numbers = {}
    value_tag = f"{namespace}v"
    if _SHARED_STRINGS_PATH in workbook.namelist():
        shared_strings = [
            _parse_string_item(item, namespace)
            for item in _iter_xml_elements(
                workbook, _SHARED_STRINGS_PATH, f"{namespace}si"
            )
        ]
    for row in _iter_xml_elements(workbook, part_path, f"{namespace}row"):
        cells, column = {}, 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            cell_type = cell.get("t")
            if letters not in column_numbers:
                column_numbers[letters] = _column_number(letters)
            column = column_numbers[letters] or column + 1
            if cell_type == "inlineStr" and len(cell):
                cells[column] = _parse_string_item(cell[-1], namespace)
            elif (value := cell.findtext(value_tag)) and cell_type != "e":
                cells[column] = (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
        if cells:
            yield cells
