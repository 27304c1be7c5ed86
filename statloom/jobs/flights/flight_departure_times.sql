WITH clocks AS (
    SELECT carrier, flight, origin,
           CASE WHEN sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 < 60
                THEN try(make_date(year, month, day)) + to_minutes(sched_dep_time // 100 * 60 + sched_dep_time % 100)
           END AS scheduled,
           scheduled + to_seconds(60 * coalesce(if(isfinite(dep_delay), dep_delay, NULL), 0)) AS expected,
           CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
                THEN expected::DATE + to_minutes(dep_time // 100 * 60 + dep_time % 100)
           END AS that_day
    FROM flights
)
SELECT carrier, flight, origin, scheduled,
       CASE WHEN that_day >= expected + INTERVAL 12 HOUR THEN that_day - INTERVAL 1 DAY
            WHEN that_day < expected - INTERVAL 12 HOUR THEN that_day + INTERVAL 1 DAY
            ELSE that_day
       END AS departed,
       strftime(departed, '%H:%M:%S') AS dep_clock, date_diff('minute', scheduled, departed) AS minutes_late
FROM clocks
