WITH breaks AS (
    SELECT [0, 15, 30, 60, 120, 240, 480, 1440, 10080, 'inf'::DOUBLE] AS edges, unnest(range(1, 10)) AS bin
)
SELECT bin::INTEGER AS bin, edges[bin] AS low_edge, edges[bin + 1] AS high_edge, count(dep_delay) AS n
FROM breaks LEFT JOIN flights ON dep_delay > edges[bin] AND dep_delay <= edges[bin + 1]
GROUP BY 1, 2, 3
