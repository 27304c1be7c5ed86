WITH dated AS (
    SELECT try(make_date(year, month, day)) AS flight_date, if(isfinite(dep_delay), dep_delay, NULL) AS delay
    FROM flights
)
SELECT (dayofweek(flight_date) + 1)::INTEGER AS weekday, strftime(flight_date, '%a') AS weekday_name,
       count(*) AS n_flights, count(delay) AS n_departed, avg(delay) AS mean_dep_delay
FROM dated
GROUP BY 1, 2
