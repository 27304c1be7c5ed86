WITH readings AS (
    SELECT 'kwh' AS fuel, 10000 AS width, total_kwh AS x FROM energy_use
    UNION ALL
    SELECT 'therm', 1000, total_therms FROM energy_use
), ranges AS (
    SELECT fuel, width, floor(x / width) * width AS low_edge, count(*) AS n
    FROM readings
    WHERE isfinite(x)
    GROUP BY 1, 2, 3
)
SELECT fuel, low_edge, low_edge + width AS high_edge, n, n / sum(n) OVER (PARTITION BY fuel) AS share
FROM ranges
QUALIFY row_number() OVER (PARTITION BY fuel ORDER BY n DESC, low_edge) = 1
