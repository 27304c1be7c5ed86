WITH days AS (
    SELECT carrier, TRY_CAST(concat_ws('-', year, month, day) AS DATE) AS date,
           2 * count(*) FILTER (isfinite(dep_delay) AND dep_delay <= 0) > count(*) AS is_good
    FROM flights
    WHERE date IS NOT NULL
    GROUP BY 1, 2
), runs AS (
    SELECT carrier, is_good, date - (row_number() OVER (PARTITION BY carrier, is_good ORDER BY date))::INTEGER AS run
    FROM days
)
SELECT carrier, max(length) AS n_days
FROM (SELECT carrier, count(*) FILTER (is_good) AS length FROM runs GROUP BY carrier, run)
GROUP BY carrier
