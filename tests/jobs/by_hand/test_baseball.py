"""Tests for the baseball career, cohort and team jobs."""

import pytest

from statloom.jobs import baseball


def test_career_milestones_and_fifty_homer_seasons(folder):
    folder.table("players", "player_id name_first name_last", ("a", None, "Ace"))
    folder.table(
        "player_seasons",
        "player_id hr sb w pitch_so h ab",
        ("a", 290, 300, 300, 3_000, 10, 30),
        ("a", 10, 0, None, None, 0, 10),
        ("b", 300, 300, 300, 3_000, 1, 1),
        ("b", None, 1, 1, None, 1, 1),
        ("c", 50, 300, 300, 3_000, 0, 0),
        ("d", 49, 300, 299, 3_000, 1, 1),
        year_id=2000,
    )
    assert folder.run(baseball.career_milestones) == [
        ("batting", "a", None, "Ace", 300, 300, None, None),
        ("pitching", "a", None, "Ace", None, None, 300, 3_000),
        ("pitching", "c", None, None, None, None, 300, 3_000),
    ]
    assert folder.run(baseball.fifty_homer_seasons) == [
        ("a", 2000, None, "Ace", 300, 10, 40, 0.25, 1),
        ("c", 2000, None, None, 50, 0, 0, None, 2),
    ]


def test_cohort_metrics_and_record_seasons(folder):
    career = [("a", 1899, 8), ("a", 1900, 8), ("a", 1950, 4), ("a", 1960, 2)]
    folder.table(
        "player_seasons",
        "player_id year_id h",
        *career,
        ("b", 1950, None),
        ("b", 1951, 9),
        ("c", 1951, 8),
    )
    assert folder.run(baseball.cohort_peak_year) == [("a", 1, 8, 1899, 8)]
    assert folder.run(baseball.cohort_largest_drop) == [
        ("a", -0.5, 1900, 1950),
        ("b", None, None, None),
    ]
    assert folder.run(baseball.seasons_above_record) == [("b", 1951, 9, 8)]


def test_team_jobs_with_season_in_two_leagues(folder):
    folder.table(
        "player_seasons",
        "team_id year_id lg_id w l r ra hr so",
        ("T", 1999, "AL", 5, 1, 6, 2, 200, 3),
        ("T", 1999, None, 0, 3, 0, 1, None, 1),
        ("T", 2000, "NA", 5, 5, 6, 0, 250, None),
        ("U", 1999, "AL", None, 1, 1, 1, 200, 2),
    )
    assert folder.run(baseball.team_league_moves) == [
        ("T", None, "NA", 3, 0.5),
        ("U", "AL", "AL", 1, 0),
    ]
    assert folder.run(baseball.team_best_seasons, "team_id place year_id") == [
        ("T", 1, 1999),
        ("T", 2, 2000),
        ("U", 1, 1999),
    ]
    assert folder.run(baseball.team_history)[0] == (
        "T",
        1999,
        2000,
        2,
        10,
        9,
        [1999, 2000],
        [1999, 2000],
        2,
        2,
        5,
    )
    assert folder.run(baseball.league_home_run_leaders) == [
        (1999, "AL", 2, 400, "T", 200, 200),
        (1999, None, 1, 0, "T", 0, 0),
        (2000, "NA", 1, 250, "T", 250, 250),
    ]
    assert folder.run(baseball.team_seasons_by_era) == [
        ("1950-1999", 3, False, 1, 0.5, 0, 1, 2, 0),
        ("1950-1999", 3, True, 1, 0.5, 1, 2, 4, 0),
        ("2000 or later", 4, False, 1, 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("page_rows, n_pages", [(2, 3), (100, 2)])
def test_nested_statistics_are_independent_of_page_size(folder, page_rows, n_pages):
    stints = [
        (None, 2001, 1, 1),
        (None, 2000, 2, None),
        (None, 2000, 1, 5),
        ("NA", 2002, 1, 7),
    ]
    folder.table(
        "player_seasons", "lg_id year_id stint sb", *stints, player_id="a", team_id="T"
    )
    assert (
        len(folder.run(baseball.player_stats_nested, "page", page_rows=page_rows))
        == n_pages
    )
    assert folder.run(
        baseball.player_stats_unnested, measure="sb", page_rows=page_rows
    ) == [
        ("a", "NA", 2002, 1, "T", 7, 1, 1, 7, None),
        ("a", None, 2000, 1, "T", 5, 1, 2, 3, 2.8284),
        ("a", None, 2000, 2, "T", None, 2, 2, 3, 2.8284),
        ("a", None, 2001, 1, "T", 1, 3, 2, 3, 2.8284),
    ]
