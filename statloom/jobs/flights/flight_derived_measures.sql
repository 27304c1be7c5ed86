WITH present AS (
    SELECT carrier, flight, if(isfinite(dep_delay), dep_delay, NULL) AS d,
           if(isfinite(arr_delay), arr_delay, NULL) AS a,
           if(isfinite(distance), distance, NULL) AS miles
    FROM flights
)
SELECT carrier, flight, d AS dep_delay, d - a AS gain, (d - a) / nullif(miles, 0) AS gain_per_mile,
       abs(d) AS abs_delay, floor(d / 60)::BIGINT AS hours_down, ceil(d / 60)::BIGINT AS hours_up,
       d - 60 * floor(d / 60) AS minutes_over, round_even(d / 10, 0)::BIGINT AS delay_tens,
       CASE WHEN d > 0 THEN log10(d) END AS log_delay, CASE WHEN miles >= 0 THEN sqrt(miles) END AS root_distance,
       CASE WHEN d > 0 THEN 'late' WHEN d <= 0 THEN 'on_time' END AS status,
       CASE WHEN miles < 500 THEN 'short' WHEN miles < 1500 THEN 'medium' WHEN miles >= 1500 THEN 'long' END AS haul
FROM present
