"""Test the CSV readers on synthetic, deliberately messy files."""

import gzip
import zlib
from datetime import date, datetime

import pytest

from statloom.sources.csv import read_csv, read_csv_by_position
from tests.support import rows, settings


def test_files_with_different_headers_are_aligned_by_name(spark, tmp_path):
    (tmp_path / "old [1]").mkdir()
    (tmp_path / "a.csv").write_bytes(
        '\ufeffItem ID,Free.Text,Size\n1," a ""b"",\r\nc\n ",1.5\n2,NA,NaN\n3,"",\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(b"SIZE,item_id\r\n2e1,4\r\n8d,5.0\r\n")
    (tmp_path / "old [1]" / "c 100%.csv").write_bytes(
        "Item ID,Free.Text,Size\n6,café \\,7".encode()
    )
    (tmp_path / "notes.txt").write_text("not a table")
    loaded = read_csv(
        spark,
        str(tmp_path),
        "item_id int, free_text string, size double, absent date",
        multiline=True,
    )
    assert [row[:4] for row in rows(loaded)] == [
        (1, ' a "b",\r\nc\n ', 1.5, None),
        (2, None, None, None),
        (3, None, None, None),
        (4, None, 20.0, None),
        (5, None, None, None),
        (6, "café \\", 7.0, None),
    ]
    assert rows(loaded)[3][4].endswith("/b.csv")


def test_header_is_read_from_first_split_of_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "N\n" + "".join(f"{number}\n" for number in range(5_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert rows(
            read_csv(spark, str(tmp_path), multiline=False).select("n")
        ) == list(zip(range(5_000)))


def test_infers_schema_and_deduplicates_column_names(spark, tmp_path):
    lines = [
        "State,state,Mass,Ok,Day,At,Empty",
        "1,x,1,TRUE,2020-03-01,2021-03-14 02:30:00,",
        "NA,2,2.5,false,,,",
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    loaded = read_csv(spark, str(tmp_path / "t.csv")).drop("source_file")
    assert loaded.columns == ["state", "state_2", "mass", "ok", "day", "at", "empty"]
    assert rows(loaded)[0] == (
        1,
        "x",
        1.0,
        True,
        date(2020, 3, 1),
        datetime(2021, 3, 14, 2, 30),
        None,
    )


def test_reads_columns_by_position(spark, tmp_path):
    for number in (1, 3):
        (tmp_path / f"{number}.csv").write_text(
            f"{number}, 1.5, a\n{number + 1}, , b\n"
        )
    schema = "id int, x double, label string"
    assert rows(read_csv_by_position(spark, str(tmp_path), schema, trim=True))[:2] == [
        (1, 1.5, "a"),
        (2, None, "b"),
    ]
    assert rows(read_csv_by_position(spark, str(tmp_path), schema, header=True)) == [
        (2, None, " b"),
        (4, None, " b"),
    ]


def test_rejects_directory_without_csv_files(spark, tmp_path):
    with pytest.raises(ValueError, match="Expected CSV files"):
        read_csv(spark, str(tmp_path))


def test_reads_plain_and_compressed_csv_files_and_skips_backups(spark, tmp_path):
    compressors = {
        "a.csv": bytes,
        "b.CSV": bytes,
        "c.csv.gz": gzip.compress,
        "d.csv.deflate": zlib.compress,
    }
    for name, compress in {**compressors, "a.csv.bak": bytes, "e.txt": bytes}.items():
        (tmp_path / name).write_bytes(compress(f"Name\n{name}\n".encode()))
    (tmp_path / "empty.csv").touch()
    assert rows(read_csv(spark, str(tmp_path)).select("name")) == list(zip(compressors))
    assert rows(read_csv(spark, str(tmp_path), pattern="*.txt").select("name")) == [
        ("e.txt",)
    ]


def test_schema_inference_preserves_overflowing_integers_and_invalid_dates(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text(
        "Fits,Overflows,Day\n9223372036854775807,9223372036854775808,2021-02-30\n 1 ,1,\n"
    )
    loaded = read_csv(spark, str(tmp_path)).drop("source_file")
    assert rows(loaded) == [(1, 1.0, None), (2**63 - 1, 2.0**63, "2021-02-30")]
