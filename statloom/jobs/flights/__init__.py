"""Flight delays, planes and routes."""

from statloom.jobs.flights.delays import (
    carrier_best_recovery,
    carrier_month_pivot,
    carrier_punctual_streaks,
    flight_delay_bands,
    flight_delay_by_month,
    flight_delay_by_weekday,
    flight_delay_histogram,
    flight_delay_quantiles,
    flight_late_share_by_airport,
    origin_carrier_leaders,
    top_carrier_delay_boxes,
    user_function_groups,
)
from statloom.jobs.flights.fleet import (
    flight_join_audit,
    flights_on_recent_planes,
    large_plane_use,
    oldest_plane_flights,
    plane_registry_coverage,
    plane_registry_summary,
)
from statloom.jobs.flights.records import (
    flight_delay_page,
    flight_delay_ranking,
    flight_departure_times,
    flight_derived_measures,
    user_function_values,
)
from statloom.jobs.flights.routes import (
    airport_mds_map,
    destination_zone_counts,
    flights_by_destination_zone,
    route_direction_gap,
)

__all__ = [
    "airport_mds_map",
    "carrier_best_recovery",
    "carrier_month_pivot",
    "carrier_punctual_streaks",
    "destination_zone_counts",
    "flight_delay_bands",
    "flight_delay_by_month",
    "flight_delay_by_weekday",
    "flight_delay_histogram",
    "flight_delay_page",
    "flight_delay_quantiles",
    "flight_delay_ranking",
    "flight_departure_times",
    "flight_derived_measures",
    "flight_join_audit",
    "flight_late_share_by_airport",
    "flights_by_destination_zone",
    "flights_on_recent_planes",
    "large_plane_use",
    "oldest_plane_flights",
    "origin_carrier_leaders",
    "plane_registry_coverage",
    "plane_registry_summary",
    "route_direction_gap",
    "top_carrier_delay_boxes",
    "user_function_groups",
    "user_function_values",
]
