WITH measures AS (
    SELECT origin, dest, unnest(['dep_delay', 'arr_delay']) AS measure, unnest([dep_delay, arr_delay]) AS raw
    FROM flights
)
SELECT origin, dest, measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS sd_value
FROM (SELECT *, if(isfinite(raw), raw, NULL) AS x FROM measures)
GROUP BY 1, 2, 3
