"""Test that each streaming feed matches its batch result regardless of batching, restarts, crashes and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from statloom.jobs.cases.reports import latest_report_feed, latest_reports
from statloom.jobs.flights.delays import daily_departure_delays, departure_delay_feed
from statloom.jobs.inspections.places import failure_rate_feed, monthly_failure_rates
from statloom.streaming.maintained import UpsertTable
from tests.support import rows

FEEDS = {
    "flights": (lambda areas: departure_delay_feed(), daily_departure_delays, False),
    "daily_cases": (lambda areas: latest_report_feed(), latest_reports, True),
    "inspections": (failure_rate_feed, monthly_failure_rates, True),
}


def test_upserts_are_idempotent_and_snapshots_supersede_older_changes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], batches_per_snapshot=2)
    batches = [[(1, "old"), (None, "only")], [(1, None)], [(2, "old")], [(2, "new")]]

    def upsert_all_batches() -> set:
        for batch_id, updates in enumerate(batches):
            table.upsert(spark.createDataFrame(updates, "k int, v string"), batch_id)
        return set(tmp_path.rglob("*"))

    assert upsert_all_batches() == upsert_all_batches()
    assert rows(table.read()) == [(1, None), (2, "new"), (None, "only")]
    assert {tuple(file.split("/")[-3:-1]) for file in table.read().inputFiles()} == {
        ("snapshots", "2"),
        ("changes", "3"),
    }
