"""Text, date/time and geospatial jobs for food inspections."""

from statloom.jobs.inspections.places import (
    inspection_area_join,
    inspection_distances,
    inspection_fail_rate_by_area,
    inspection_fail_rate_map,
    premises_history_nested,
    premises_history_pages,
)
from statloom.jobs.inspections.text import (
    inspection_findings,
    inspection_log_spans,
    inspection_log_times,
    inspection_text_cleanup,
    inspection_text_stats,
    inspection_text_summary,
    user_function_rows,
)

__all__ = [
    "inspection_area_join",
    "inspection_distances",
    "inspection_fail_rate_by_area",
    "inspection_fail_rate_map",
    "inspection_findings",
    "inspection_log_spans",
    "inspection_log_times",
    "inspection_text_cleanup",
    "inspection_text_stats",
    "inspection_text_summary",
    "premises_history_nested",
    "premises_history_pages",
    "user_function_rows",
]
