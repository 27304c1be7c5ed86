WITH carriers AS (
    SELECT origin, carrier, count(*) AS n, avg(if(isfinite(dep_delay), dep_delay, NULL)) AS delay
    FROM flights
    GROUP BY 1, 2
), destinations AS (
    SELECT origin, dest FROM flights GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, dest) = 1
)
SELECT origin, sum(n)::BIGINT AS n_flights, first(carrier ORDER BY n DESC, carrier) AS busiest_carrier,
       max(n) / sum(n) AS busiest_share, dest AS top_dest,
       first(carrier ORDER BY delay DESC, carrier) FILTER (delay IS NOT NULL) AS slowest_carrier,
       max(delay) AS slowest_mean_delay
FROM carriers JOIN destinations USING (origin)
GROUP BY origin, dest
