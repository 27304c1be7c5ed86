"""Test data directories, SQL queries over named tables, and an in-memory database that opens no network port."""

import uuid

import pytest
from statloom.sources.catalog import (
    SCHEMAS,
    load_table,
    load_tables,
    run_sql,
    table_names,
)
from tests.support import to_sorted_pandas, get_executed_plan, read_table, rows


@pytest.mark.parametrize(
    "name", [name for name in SCHEMAS if name != "community_areas"]
)
def test_csv_export_matches_parquet_table(spark, tiny_dir, tmp_path, name):
    original = read_table(tiny_dir, name)
    headers = [
        f"Question {i}" if name == "salaries" else column.upper()
        for i, column in enumerate(original)
    ]
    original.to_csv(tmp_path / f"{name}.csv", index=False, header=headers)
    expected = load_table(spark, tiny_dir, name).replace(
        [""] if name == "player_seasons" else ["", "NA"], None
    )
    loaded = load_table(spark, str(tmp_path), name)
    assert loaded.dtypes == expected.dtypes
    assert to_sorted_pandas(loaded).equals(to_sorted_pandas(expected))


def test_run_sql_binds_named_parameters(spark, tiny_dir):
    tables = load_tables(spark, tiny_dir, ["planes"])
    result = run_sql(
        spark,
        tables,
        "SELECT count(*) FROM planes WHERE seats > :seats",
        {"seats": 100},
    )
    assert rows(result) == [((read_table(tiny_dir, "planes").seats > 100).sum(),)]
