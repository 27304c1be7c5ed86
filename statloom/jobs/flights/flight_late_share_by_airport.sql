WITH movements AS (
    SELECT 'departure' AS direction, origin AS airport, dep_delay AS delay FROM flights
    UNION ALL
    SELECT 'arrival', dest, arr_delay FROM flights
), shares AS (
    SELECT direction, airport, count(*) AS n_flights, count(*) FILTER (delay > 0 AND isfinite(delay)) AS n_late,
           n_late / n_flights AS late_share
    FROM movements
    GROUP BY 1, 2
)
SELECT *, late_share = max(late_share) OVER (PARTITION BY direction) AS is_worst FROM shares
