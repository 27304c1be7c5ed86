"""Jobs that analyse baseball careers, seasons, teams and leagues."""

from statloom.jobs.baseball.players import (
    career_milestones,
    cohort_largest_drop,
    cohort_peak_year,
    fifty_homer_seasons,
    player_stats_nested,
    player_stats_unnested,
    seasons_above_record,
)
from statloom.jobs.baseball.teams import (
    league_home_run_leaders,
    team_best_seasons,
    team_history,
    team_league_moves,
    team_seasons_by_era,
)

__all__ = [
    "career_milestones",
    "cohort_largest_drop",
    "cohort_peak_year",
    "fifty_homer_seasons",
    "league_home_run_leaders",
    "player_stats_nested",
    "player_stats_unnested",
    "seasons_above_record",
    "team_best_seasons",
    "team_history",
    "team_league_moves",
    "team_seasons_by_era",
]
