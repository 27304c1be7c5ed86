"""Check that every job with reference SQL matches it, on the sample tables and on a copy with injected dirty data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from statloom.jobs import get_all_jobs, get_reference_sql
from tests.support import assert_same_table, get_executed_plan, run_check_sql, settings

JOBS_WITH_REFERENCE_SQL = [
    name for name, job in get_all_jobs().items() if get_reference_sql(job)
]

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    "flights": (
        "carrier day dest distance flight month origin sched_arr_time sched_dep_time year",
        True,
    ),
    "planes": ("tailnum", False),
    "airlines": ("carrier", False),
    "airports": ("code", False),
    "players": ("player_id", False),
    "player_seasons": ("player_id stint team_id year_id", False),
    "housing": ("block_id", False),
    "salaries": ("report_id", False),
    "health_survey": ("respondent_id", False),
    "wines": ("wine_id", False),
    "inspections": ("inspection_id", True),
    "community_areas": ("comarea community crs geometry", False),
    "energy_use": ("community_area_name", True),
    "daily_cases": ("district_id reported_at", True),
    "embeddings": ("vec_id", False),
    "lineitem": ("l_orderkey", True),
    "orders": ("o_orderkey", False),
    "part": ("p_partkey", False),
}

# Synthetic boundary values for the jobs' rules. The strings are intentionally malformed.
EDGE_VALUES = {
    "month": [0, 13, 2],
    "day": [0, 30, 31],
    "dep_time": [0, 5, 2400, 2360, 2401, -1],
    "sched_dep_time": [0, 1200, 1201, 2400, 1275],
    "dep_delay": [0.5, -7.0, 15.0, 25.0, 720.0, -720.0, 2000.0],
    "distance": [0.0, -3.0, 500.0, 1500.0],
    "ab": [0],
    "h": [0],
    "households": ["0", "-2", " 7 ", "1e+02", "8d"],
    "total_comp": [
        "1e+05",
        "+.5E6",
        "12.",
        "1,204",
        "NaN",
        "Infinity",
        "9\n",
        "\t9",
        "0x10",
    ],
    "height": ["", "5'9\""],
    "violations": [
        "",
        " \u00a0",
        "7. a |  | \u20031234567890. b | 3.x | 04. good\r\ngoody \U0001f600 | 5. \u00a0",
    ],
    "business_name": ["#1 Deli", "\u2003Cafe\u0301 Groß ", "---"],
    "inspection_date": ["2/29/2020", "2/29/2021", " 3/1/2020", "3/1/20", "3/1/2020\n"],
    "logged_at": [
        "2021-03-14 02:30",
        "Feb 30, 2021 10:00:00",
        "Nov 7, 2021 01:30:00",
        "2021-01-01 25:00:00",
    ],
    "case_date": ["12/31/2019", "13/1/2020", "2020-03-01"],
    "total_kwh": [-0.0, 0.0, -1.0, -10_000.0, 10_000.0],
}


def inject_dirty_data(
    table: pa.Table,
    non_null_columns: list[str],
    allow_duplicates: bool,
    rng: np.random.Generator,
) -> pa.Table:
    def inject_value(
        column: pa.ChunkedArray, value: object, fraction: float
    ) -> pa.ChunkedArray:
        return pc.if_else(
            rng.random(len(column)) < fraction, pa.scalar(value, column.type), column
        )

    columns = {}
    for name, column in zip(table.column_names, table.columns):
        for value in EDGE_VALUES.get(name, ()):
            column = inject_value(column, value, 0.015)
        if pa.types.is_floating(column.type):
            column = inject_value(column, float("nan"), 0.02)
        columns[name] = (
            column if name in non_null_columns else inject_value(column, None, 0.02)
        )
    table = pa.table(columns)
    duplicate_indices = rng.integers(
        len(table), size=len(table) // 5 if allow_duplicates else 0
    )
    return table.take(
        rng.permutation(np.append(np.arange(len(table)), duplicate_indices))
    )


@pytest.fixture(scope="module")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name, (non_null_columns, allow_duplicates) in TABLE_CONSTRAINTS.items():
        table = inject_dirty_data(
            pq.read_table(f"{tiny_dir}/{name}.parquet"),
            non_null_columns.split(),
            allow_duplicates,
            rng,
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = get_all_jobs()[name]
    result_df = job(spark, data_dir)
    assert_same_table(result_df, run_check_sql(get_reference_sql(job), data_dir))
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_dirty_data_without_partition_coalescing(
    spark, rough_dir, name
):
    job = get_all_jobs()[name]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_same_table(
            job(spark, rough_dir), run_check_sql(get_reference_sql(job), rough_dir)
        )
