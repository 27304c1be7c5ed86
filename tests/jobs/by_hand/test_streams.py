"""Tests for incrementally maintained tables, comparing output after three micro-batches with hand-computed results."""

from datetime import date, datetime

from statloom.jobs.cases.reports import latest_report_feed
from statloom.jobs.flights.delays import departure_delay_feed
from statloom.streaming.maintained import StreamConfig
from tests.support import write_shuffled_table


def make_streaming_job(feed, table_name: str, tmp_dir):
    def job(spark, data_dir: str):
        source_path = f"{write_shuffled_table(data_dir, table_name, tmp_dir / 'arrivals')}/{table_name}.parquet"
        return feed.catch_up(
            spark,
            source_path,
            str(tmp_dir / "kept"),
            StreamConfig(files_per_batch=1, state_partitions=1),
        )

    return job


def test_counts_duplicate_and_cancelled_flights_but_ignores_missing_delays(
    folder, tmp_path
):
    flights = [
        (1, 12.0),
        (1, 12.0),
        (1, 0.0),
        (1, None),
        (1, float("nan")),
        (2, None),
        (30, -5.0),
    ]
    folder.table("flights", "day dep_delay", *flights, origin="AAA", year=2013, month=2)
    job = make_streaming_job(departure_delay_feed(), "flights", tmp_path)
    assert folder.run(
        job, "flight_date n_flights n_late late_share mean_dep_delay"
    ) == [
        (date(2013, 2, 1), 5, 2, 0.4, 8.0),
        (date(2013, 2, 2), 1, 0, 0.0, None),
        (None, 1, 0, 0.0, -5.0),
    ]


def test_latest_report_replaces_entire_row_and_breaks_ties_by_largest_values(
    folder, tmp_path
):
    earlier_ts = datetime(2020, 3, 5)
    later_ts = datetime(2020, 3, 6)
    revised_reports = [
        ("3/1/2020", earlier_ts, 90, 40),
        ("03/01/2020", later_ts, 7, None),
    ]
    tied_reports = [
        ("3/2/2020", later_ts, 5, None),
        ("3/2/2020", later_ts, 5, 1),
        ("3/2/2020", later_ts, None, 9),
    ]
    reports = [*revised_reports, *tied_reports, ("2/30/2020", later_ts, 1, 1)]
    folder.table(
        "daily_cases", "case_date reported_at total female", *reports, district_id=1
    )
    job = make_streaming_job(latest_report_feed(), "daily_cases", tmp_path)
    assert folder.run(job, "case_day reported_at total female") == [
        (date(2020, 3, 1), later_ts, 7, None),
        (date(2020, 3, 2), later_ts, 5, 1),
    ]
