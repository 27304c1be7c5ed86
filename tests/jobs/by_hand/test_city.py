"""Tests for the energy use, case count, housing and inspection jobs."""

from datetime import date, datetime
from math import nan

import pytest

from statloom.jobs import cases, housing, inspections


@pytest.fixture
def meters(folder):
    folder.table(
        "energy_use",
        "community_area_name census_block building_type total_kwh total_therms kwh_1 therm_1 electricity_accounts",
        ("Northern Heights", 1, "Residential", -1.0, 1_000.0, 1.0, None, " 1"),
        ("Northern Heights", 1, "Commercial", 11.0, nan, 2.0, 1.0, "3"),
        ("South", 2, "residential", 10.0, 2_000.0, 6.0, nan, "under 4"),
        ("South", None, None, None, None, nan, 5.0, "3"),
    )
    return folder


def test_case_jobs_with_revised_reports(folder):
    folder.table(
        "daily_cases",
        "case_date reported_at total female male age_80_plus",
        ("3/1/2020", datetime(2020, 3, 2), 5, 3, None, 1),
        ("03/01/2020", datetime(2020, 3, 9), 8, 4, 1, 1),
        ("12/5/2020", datetime(2020, 12, 6), 2, None, None, None),
        ("2/30/2020", datetime(2020, 3, 2), None, None, None, 7),
        district_id=1,
    )
    first_date = date(2020, 3, 1)
    last_date = date(2020, 12, 5)
    assert folder.run(cases.cases_yearly_summary) == [
        (2020, 3, first_date, last_date, 5),
        (None, 1, None, None, None),
    ]
    assert folder.run(cases.cases_sex_gap) == [
        (first_date, 13, 7, 1, 3),
        (last_date, 2, None, None, None),
    ]
    assert folder.run(cases.cases_weekly_change) == [
        (first_date, 8, None, None),
        (date(2020, 11, 29), 2, 8, -0.75),
    ]
    assert folder.run(cases.cases_by_age_long, "cases", "age_group = '80-plus'") == [
        (1,),
        (1,),
        (7,),
        (None,),
    ]
    revision_diffs = folder.run(cases.cases_revision_difference, where="n_pairs > 0")
    assert revision_diffs == [
        ("age_80_plus", 1, 0, 0),
        ("female", 1, 1, 1),
        ("overall", 4, 2, 4),
        ("total", 2, 1, 3),
    ]


def test_housing_jobs_with_malformed_row(folder):
    blocks = [(str(n), f" {2 * n + 1} ", str(min(n, 1))) for n in range(5)]
    constants = dict.fromkeys(
        ["median_age", "total_rooms", "total_bedrooms", "population", "ocean_prox"],
        "1e+00",
    )
    folder.table(
        "housing",
        "median_income median_house_value households",
        *blocks,
        ("8d", "1", "1"),
        **constants,
    )
    assert folder.run(housing.housing_load_counts) == [(6, 5, 1)]
    assert folder.run(
        housing.housing_predictor_screen,
        "r2_rank predictor r2 slope",
        "r2_rank <= 3 OR n < 5",
    ) == [
        (1, "median_income", 1, 2),
        (2, "households", 0.5, 5),
        (3, "median_age", 0, None),
    ]


@pytest.fixture
def visits(folder):
    folder.table(
        "inspections",
        "inspection_id business_name violations inspection_date logged_at latitude",
        (
            1,
            "#1 Deli ",
            " good,  Tt\n12 good½é",
            "9/5/2023",
            "Sep 5, 2023 14:30:00",
            0.0,
        ),
        (2, None, "", "2/29/2023", "2023-09-05 25:00", 1.0),
        (3, "--", None, None, None, nan),
        license_id=7,
        longitude=0.0,
        results="Pass",
    )
    return folder


def test_inspection_text_processing(visits):
    assert visits.run(inspections.inspection_text_stats) == [
        (1, 20, True, False, 2, ["12"], "1"),
        (2, 0, False, False, 0, [], None),
        (3, *[None] * 6),
    ]
    assert visits.run(inspections.inspection_text_summary) == [(2, 0.5, 2, 1)]
    cleaned = visits.run(
        inspections.inspection_text_cleanup,
        "replaced_first name_upper label",
        "inspection_id = 1",
    )
    assert cleaned == [("excellent, Tt 12 good½é", "#1 DELI", "NA-NA-Pass")]
    assert visits.run(inspections.user_function_rows) == [
        (1, "Tt", 1, 2),
        (1, "good", 2, 1),
        (1, "é", 1, 4),
    ]


def test_inspection_timestamps_distances_and_history(visits):
    days = [date(2023, 9, day) for day in (5, 3, 1, 12)]
    assert visits.run(inspections.inspection_log_times)[:2] == [
        (
            1,
            days[0],
            datetime(2023, 9, 5, 14, 30),
            3,
            *days[1:],
            "Tuesday, September 05, 2023",
            14,
            30,
            14.5,
        ),
        (2, *[None] * 10),
    ]
    spans = visits.run(inspections.inspection_log_spans, "span.*", "inspection_id = 1")
    assert spans == [(datetime(2023, 9, 5), datetime(2023, 9, 5, 14, 30))]
    assert visits.run(inspections.inspection_distances) == [
        (1, 7, 1, 0),
        (2, 7, 1, 111_195.0802),
    ]
    assert visits.run(
        inspections.premises_history_pages, "page history.inspection_id", page_rows=2
    ) == [
        (1, [1, 2]),
        (2, [3]),
    ]
