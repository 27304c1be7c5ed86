WITH late AS (
    SELECT month, dep_delay AS x, min(dep_delay) OVER () AS low, max(dep_delay) OVER () AS high
    FROM flights
    WHERE dep_delay > 0 AND isfinite(dep_delay)
), counts AS (
    SELECT month, if(high > low, ceil(29 * (x - low) / (high - low) + 0.5), 1) AS bin, count(*) AS n
    FROM late
    GROUP BY 1, 2
), bins AS (
    SELECT month, low, (high - low) / 29 AS width, unnest(range(1, 31)) AS bin
    FROM (SELECT DISTINCT month, low, high FROM late)
)
SELECT month, bins.bin::INTEGER AS bin, low + (bins.bin - 1.5) * width AS low_edge,
       low + (bins.bin - 0.5) * width AS high_edge, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (month, bin)
