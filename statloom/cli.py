"""Command-line interface: list and run jobs, load files and databases, run SQL, and update streaming tables."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from statloom.jobs import get_all_jobs
from statloom.jobs.cases.reports import latest_report_feed
from statloom.jobs.flights.delays import departure_delay_feed
from statloom.jobs.inspections.places import failure_rate_feed
from statloom.plans.placement import create_small_df
from statloom.session import build_session
from statloom.sources.catalog import load_table, load_tables, run_sql, table_names
from statloom.sources.csv import read_csv, read_csv_by_position
from statloom.sources.database import Database
from statloom.sources.shapefile import read_shapefiles
from statloom.sources.xlsx import read_xlsx
from statloom.streaming.maintained import StreamConfig

Result = DataFrame | dict[str, DataFrame]

FILE_READERS = {"csv": read_csv, "xlsx": read_xlsx, "shapefile": read_shapefiles}
FEEDS = {
    "departure_delays": departure_delay_feed,
    "latest_reports": latest_report_feed,
    "failure_rates": failure_rate_feed,
}


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"Expected NAME=VALUE, not {argument!r}.")
    return key, value


def _parse_key_json_value(argument: str) -> tuple[str, Any]:
    key, raw_value = _parse_key_value(argument)
    try:
        return key, json.loads(raw_value)
    except json.JSONDecodeError:
        return key, raw_value


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    return args.jobs[args.job](spark, args.data, **dict(args.set))


def _run_sql_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    if args.statement is None:
        return create_small_df(
            spark, zip(table_names(spark, args.data)), "table_name string"
        )
    return run_sql(spark, load_tables(spark, args.data, args.tables), args.statement)


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    if args.by_position is None:
        reader_options = {"multiline": args.multiline} if args.format == "csv" else {}
        return FILE_READERS[args.format](
            spark, args.path, args.schema, **reader_options
        )
    if args.format != "csv" or args.schema is None:
        raise SystemExit("--by-position needs CSV files and a --schema.")
    return read_csv_by_position(
        spark, args.path, args.schema, args.by_position == "skip-header", trim=True
    )


def _run_database_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    credentials = (
        {"password": os.environ[args.password_from]} if args.password_from else {}
    )
    database = Database(spark, args.url, dict(args.option) | credentials)
    if args.table:
        return database.table(args.table, args.split_on)
    if args.query:
        return database.query(args.query, args.split_on)
    return create_small_df(spark, zip(database.table_names()), "table_name string")


def _run_follow_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    needs_areas = FEEDS[args.feed] is failure_rate_feed
    if needs_areas and args.data is None:
        raise SystemExit(
            "This feed needs --data, the folder that holds community_areas."
        )
    feed = FEEDS[args.feed](
        *([load_table(spark, args.data, "community_areas")] if needs_areas else [])
    )
    stream_config = StreamConfig(
        args.files_per_batch, args.interval, args.state_partitions
    )
    return feed.catch_up(spark, args.source, args.table, stream_config)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--output",
            help="a new folder to write Parquet to; without it the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="a Spark master URL; leave it out under spark-submit"
        )
        return subparser

    run_parser = add_command("run", _run_job_command, "run a job on a data folder")
    run_parser.set_defaults(jobs=jobs)
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from `statloom list`"
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="the folder of tables, as Parquet, CSV, XLSX or shapefiles",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_key_json_value,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job setting",
    )

    sql_parser = add_command(
        "sql",
        _run_sql_command,
        "run SQL text on the tables of a data folder, or list those tables",
    )
    sql_parser.add_argument("statement", nargs="?")
    sql_parser.add_argument("--data", required=True)
    sql_parser.add_argument("--tables", nargs="+", help="open only these tables")

    load_parser = add_command(
        "load",
        _run_load_command,
        "stack CSV files, workbooks or polygon layers into one typed table",
    )
    load_parser.add_argument("format", choices=FILE_READERS)
    load_parser.add_argument("path")
    load_parser.add_argument(
        "--schema",
        help="columns such as 'id bigint, name string'; inferred if left out",
    )
    load_parser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    load_parser.add_argument(
        "--by-position",
        choices=("no-header", "skip-header"),
        help="name CSV columns by position",
    )

    db_parser = add_command(
        "database",
        _run_database_command,
        "read a table or a query from a SQL database, or list its tables",
    )
    db_parser.add_argument("url", help="a JDBC URL")
    db_parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    db_parser.add_argument(
        "--password-from",
        metavar="VARIABLE",
        help="the environment variable with the password",
    )
    db_parser.add_argument(
        "--split-on", help="a number or date column whose ranges are read in parallel"
    )
    source_group = db_parser.add_mutually_exclusive_group()
    source_group.add_argument("--table")
    source_group.add_argument("--query")

    follow_parser = add_command(
        "follow",
        _run_follow_command,
        "keep a table current with the Parquet files that arrive in a folder",
    )
    follow_parser.add_argument("feed", choices=FEEDS)
    follow_parser.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    follow_parser.add_argument(
        "--table",
        required=True,
        help="the folder of the maintained table and the stream's progress",
    )
    follow_parser.add_argument(
        "--data", help="the data folder with community_areas, for failure_rates"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first run; size it for the keys to come",
    )
    follow_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream ends once it has caught up",
    )
    return parser


def _output_result(result: Result, output_dir: str | None) -> None:
    for name, df in (result if isinstance(result, dict) else {"": result}).items():
        if output_dir:
            df.write.parquet(f"{output_dir}/{name}")
        else:
            print(name)
            df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a CLI command, using the built-in jobs unless ``jobs`` is provided."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    else:
        spark = SparkSession.getActiveSession() or build_session(args.master)
        _output_result(args.action(spark, args), args.output)
