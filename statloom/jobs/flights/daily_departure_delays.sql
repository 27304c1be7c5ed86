SELECT origin, try(make_date(year, month, day)) AS flight_date, count(*) AS n_flights,
       count(*) FILTER (delay > 0) AS n_late, n_late / n_flights AS late_share, avg(delay) AS mean_dep_delay
FROM (SELECT *, if(isfinite(dep_delay), dep_delay, NULL) AS delay FROM flights)
GROUP BY 1, 2
