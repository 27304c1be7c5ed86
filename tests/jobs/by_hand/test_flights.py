"""Tests for the flight delay, departure time, plane and route jobs."""

from datetime import date, datetime
from math import inf, nan

import pandas as pd
import pytest

from statloom.jobs import flights


@pytest.fixture
def five_flights(folder):
    folder.table(
        "flights",
        "month day carrier origin dest dep_delay arr_delay tailnum",
        (3, 5, "A", "X", "Y", 10.0, 4.0, "N1"),
        (3, 5, "A", "X", "Y", 10.0, 4.0, "N1"),
        (3, 6, "B", "X", "Z", -5.0, nan, "n1"),
        (2, 30, "B", "X", "Z", None, None, None),
        (2, 1, "B", "Y", "X", 20_000.0, 9.0, "N2"),
        year=2023,
        flight=3,
    )
    folder.table(
        "planes",
        "tailnum year seats",
        ("N1", 2010, 200),
        ("N2", 2010, 199),
        ("N3", 1950, 300),
    )
    return folder


def test_delay_aggregates_by_period_airport_and_carrier(five_flights):
    run = five_flights.run
    assert run(flights.flight_delay_by_month) == [
        (2, 2, 20_000, 9, 2, 2),
        (3, 3, 5, 4, 1, 1),
    ]
    expected_by_weekday = [
        (1, "Sun", 2, 2, 10),
        (2, "Mon", 1, 1, -5),
        (4, "Wed", 1, 1, 20_000),
        (None, None, 1, 0, None),
    ]
    assert run(flights.flight_delay_by_weekday) == expected_by_weekday
    worst_airports = run(
        flights.flight_late_share_by_airport, "direction airport", "is_worst"
    )
    assert worst_airports == [("arrival", "X"), ("arrival", "Y"), ("departure", "Y")]
    assert run(
        flights.carrier_month_pivot, "carrier month_2 month_3 busiest_month"
    ) == [
        ("A", None, 2, 3),
        ("B", 2, 1, 2),
    ]
    assert run(flights.origin_carrier_leaders)[0] == ("X", 4, "A", 0.5, "Y", "A", 10)
    assert run(flights.carrier_best_recovery) == [("A", 6), ("B", 19_991)]
    assert run(flights.route_direction_gap) == [("X", "Y", 2, 4, 1, 9, -5)]


def test_every_positive_delay_is_binned(five_flights):
    assert five_flights.run(flights.flight_delay_bands, where="n > 0") == [
        (1, 0, 15, 2),
        (9, 10_080, inf, 1),
    ]
    assert five_flights.run(flights.flight_delay_histogram, "month bin n", "n > 0") == [
        (2, 30, 1),
        (3, 1, 2),
    ]


def test_delay_ranking_and_pagination(five_flights, any_slicing):
    ranking = five_flights.run(
        flights.flight_delay_ranking, "position dest_position day arr_delay"
    )
    assert ranking == [
        (1, 1, 1, 9),
        (2, 1, 5, 4),
        (3, 2, 5, 4),
        (4, 1, 30, None),
        (5, 2, 6, None),
    ]
    for first, last in [(3, 4), (-3, -2)]:
        assert five_flights.run(
            flights.flight_delay_page, "position day", first=first, last=last
        ) == [(3, 5), (4, 30)]


def test_plane_registry_joins(five_flights):
    run = five_flights.run
    assert run(flights.oldest_plane_flights) == [("N1", 2010, 2), ("N2", 2010, 1)]
    assert run(flights.plane_registry_coverage)[2:] == [
        ("N3", "idle", 0, 1950),
        ("n1", "unregistered", 1, None),
    ]
    assert run(flights.plane_registry_summary) == [(3, 3, 1, 1)]
    assert run(flights.large_plane_use, "tailnum n_flights") == [("N1", 2), ("N3", 0)]
    assert run(flights.flight_join_audit, "join_type n_rows") == [
        ("full", 6),
        ("inner", 2),
        ("left", 5),
        ("right", 3),
    ]
    assert (
        run(flights.flights_on_recent_planes, "year_x month_start year_y")
        == [(2023, date(2023, 3, 1), 2010)] * 2
    )


def test_destination_time_zone_lookups(five_flights):
    five_flights.table("airlines", "carrier name", ("A", None))
    five_flights.table(
        "airports",
        "code name tz",
        ("Y", "Why", -8),
        ("Z", "Zed", -8),
        ("X", "Ex", None),
    )
    assert (
        five_flights.run(
            flights.flights_by_destination_zone, "airline_name dest_name tz"
        )
        == [(None, "Why", -8)] * 2
    )
    assert five_flights.run(flights.destination_zone_counts) == [(5, 4, 1)]
    five_flights.table("airlines", "carrier name", ("A", "One"), ("A", "Two"))
    with pytest.raises(ValueError, match="more than once"):
        five_flights.run(flights.flights_by_destination_zone)


def test_user_defined_functions(five_flights):
    run = five_flights.run
    assert run(flights.user_function_values, "mapped_flight mapped_delay") == [
        (27, n) for n in (-125, 100, 100, 4e8, None)
    ]
    assert run(flights.user_function_groups, where="dest = 'Z'") == [
        ("X", "Z", "arr_delay", 0, None, None),
        ("X", "Z", "dep_delay", 1, -5, None),
    ]
    udf_options = {
        "function": lambda group: pd.DataFrame({"n": [group.tailnum.nunique()]}),
        "schema": "n bigint",
    }
    assert run(flights.user_function_groups, by=["carrier"], **udf_options) == [
        ("A", 1),
        ("B", 2),
    ]


def test_punctual_streaks_span_months_and_end_at_zero_delay(folder):
    days = [
        (1, 31, 0.0),
        (2, 1, -1.0),
        (2, 2, -1.0),
        (2, 2, None),
        (2, 3, 0.0),
        (2, 5, 0.0),
    ]
    folder.table(
        "flights",
        "carrier month day dep_delay",
        *(("A", *day) for day in days),
        ("B", 1, 1, nan),
        year=2023,
    )
    assert folder.run(flights.carrier_punctual_streaks) == [("A", 2), ("B", 0)]


def test_departure_timestamps_and_derived_measures(folder):
    departures = [
        (1, 2350, 15, 25.0, 500.0),
        (2, 5, 2358, -7.0, 0.0),
        (3, 2400, 1260, None, 1_500.0),
    ]
    date_parts = {"year": 2022, "month": 12, "day": 31}
    folder.table(
        "flights",
        "flight sched_dep_time dep_time dep_delay distance",
        *departures,
        arr_delay=0.0,
        **date_parts,
    )
    assert folder.run(
        flights.flight_departure_times, "flight scheduled departed minutes_late"
    ) == [
        (1, datetime(2022, 12, 31, 23, 50), datetime(2023, 1, 1, 0, 15), 25),
        (2, datetime(2022, 12, 31, 0, 5), datetime(2022, 12, 30, 23, 58), -7),
        (3, datetime(2023, 1, 1), None, None),
    ]
    assert folder.run(
        flights.flight_derived_measures,
        "flight gain_per_mile minutes_over delay_tens status haul",
    ) == [
        (1, 0.05, 25, 2, "late", "medium"),
        (2, None, 53, -1, "on_time", "short"),
        (3, None, None, None, None, "long"),
    ]


def test_noon_departure_is_bucketed_as_morning(folder):
    folder.table(
        "flights",
        "dep_delay",
        *zip([1.0, 2.0, 3.0, 4.0, 8.0, nan]),
        carrier="A",
        sched_dep_time=1200,
    )
    assert folder.run(flights.top_carrier_delay_boxes) == [
        (carrier, "beforenoon", 5, 2, 3, 4, 1, 4, 1) for carrier in ("A", None)
    ]
