"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

import statloom
from statloom.cli import main
from statloom.jobs import get_all_jobs
from tests.support import read_table


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_run_applies_overrides_and_fails_if_output_exists(spark, tiny_dir, tmp_path):
    command = [
        "run",
        "team_best_seasons",
        "--data",
        tiny_dir,
        "--set",
        "seasons=2",
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    assert set(pd.read_parquet(tmp_path / "out").place) == {1, 2}
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_spatial_job_runs_as_first_query_in_new_process(tiny_dir, tmp_path):
    """Spark expression IDs start at 0 in each process, and low IDs can collide with those of lambda variables."""
    args = [
        "run",
        "inspection_fail_rate_by_area",
        "--data",
        tiny_dir,
        "--master",
        "local[2]",
        "--output",
        "rates",
    ]
    env = {**os.environ, "PYTHONPATH": str(Path(statloom.__file__).parent.parent)}
    subprocess.run(
        [sys.executable, "-m", "statloom", *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert len(pd.read_parquet(tmp_path / "rates")) > 0


def test_sql_lists_tables_and_runs_query(spark, tiny_dir, capsys):
    main(["sql", "--data", tiny_dir])
    main(
        [
            "sql",
            "SELECT count(*) * 1000 FROM planes",
            "--data",
            tiny_dir,
            "--tables",
            "planes",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "daily_cases" in stdout
        and str(len(read_table(tiny_dir, "planes")) * 1000) in stdout
    )


def test_load_and_follow_commands_write_output(spark, tiny_dir, tmp_path):
    (tmp_path / "plain.csv").write_text("1, a\n")
    options = [
        "--schema",
        "id int, label string",
        "--by-position",
        "no-header",
        "--output",
        str(tmp_path / "loaded"),
    ]
    main(["load", "csv", str(tmp_path / "plain.csv"), *options])
    assert pd.read_parquet(tmp_path / "loaded").values.tolist() == [[1, "a"]]

    flights = read_table(tiny_dir, "flights")
    (tmp_path / "arrivals").mkdir()
    spark.read.parquet(f"{tiny_dir}/flights.parquet").write.mode("append").parquet(
        str(tmp_path / "arrivals")
    )
    dirs_by_flag = {"--source": "arrivals", "--table": "kept", "--output": "current"}
    main(
        [
            "follow",
            "departure_delays",
            *(f"{flag}={tmp_path / name}" for flag, name in dirs_by_flag.items()),
        ]
    )
    assert pd.read_parquet(tmp_path / "current").n_flights.sum() == len(flights)
