"""Test the XLSX reader on hand-written worksheet XML."""

import zipfile
from datetime import date

import pytest
from pyspark.errors import PythonException

from statloom.sources.xlsx import read_xlsx
from tests.support import rows

XML_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
SHARED_STRINGS_XML = """
    <si><t>Block ID</t></si>
    <si><r><t>Cô</t></r><r><t>te &lt;&amp;</t></r><rPh><t>sound</t></rPh></si>
    <si><t>007</t></si>
"""


def build_inline_string_cell(text: str, address: str = "") -> str:
    return f'<c {f"r={address!r}" if address else ""} t="inlineStr"><is><t>{text}</t></is></c>'


def write_workbook(path, **sheets: list[str]) -> None:
    sheet_entries = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships = "".join(
        f'<Relationship Id="{name}" Target="worksheets/{name}.xml"/>' for name in sheets
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {XML_NAMESPACE} xmlns:r="urn:links"><sheets>{sheet_entries}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {XML_NAMESPACE}>{SHARED_STRINGS_XML}</sst>"
        )
        for name, sheet_rows in sheets.items():
            sheet_data = "".join(f"<row>{row_xml}</row>" for row_xml in sheet_rows)
            archive.writestr(
                f"xl/worksheets/{name}.xml",
                f"<worksheet {XML_NAMESPACE}><sheetData>{sheet_data}</sheetData></worksheet>",
            )


@pytest.fixture()
def folder(tmp_path) -> str:
    header = (
        '<c r="A1" t="s"><v>0</v></c>'
        + build_inline_string_cell("Name", "B1")
        + build_inline_string_cell("Day", "AA1")
    )
    complete_row = '<c r="A2"><v>9007199254740993</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2"><v>43891</v></c>'
    sparse_row = (
        '<c r="A3" t="e"><v>#N/A</v></c><c r="B3" t="s"><v>2</v></c><c r="AA3"/>'
    )
    write_workbook(
        tmp_path / "a.xlsx",
        main=[header, complete_row, "", sparse_row],
        notes=[build_inline_string_cell("Note"), build_inline_string_cell("hello")],
    )
    reordered_sheet = [
        build_inline_string_cell("name") + build_inline_string_cell("block.id"),
        build_inline_string_cell("a_x000D_b") + "<c><v>9.90000000000406E14</v></c>",
    ]
    write_workbook(tmp_path / "b.xlsx", main=reordered_sheet)
    return str(tmp_path)


def test_preserves_column_alignment_precision_and_special_characters(spark, folder):
    assert rows(read_xlsx(spark, folder, "block_id bigint, name string, day date")) == [
        (990000000000406, "a\rb", None),
        (9007199254740993, "Côte <&", date(2020, 3, 1)),
        (None, "007", None),
    ]


def test_infers_schema_when_not_provided(spark, folder):
    assert read_xlsx(spark, folder).dtypes == [
        ("block_id", "double"),
        ("name", "string"),
        ("day", "bigint"),
    ]


def test_selects_sheet_by_name(spark, folder):
    assert rows(read_xlsx(spark, f"{folder}/a.xlsx", sheet="notes")) == [("hello",)]
    with pytest.raises(PythonException, match="no worksheet"):
        read_xlsx(spark, folder, "note string", sheet="notes").collect()
