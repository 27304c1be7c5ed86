"""Daily case counts by district."""

from statloom.jobs.cases.reports import (
    cases_by_age_long,
    cases_revision_difference,
    cases_sex_gap,
    cases_weekly_change,
    cases_yearly_bootstrap,
    cases_yearly_summary,
)

__all__ = [
    "cases_by_age_long",
    "cases_revision_difference",
    "cases_sex_gap",
    "cases_weekly_change",
    "cases_yearly_bootstrap",
    "cases_yearly_summary",
]
