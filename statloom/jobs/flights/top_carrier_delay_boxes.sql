WITH delays AS (
    SELECT carrier, if(sched_dep_time > 1200, 'afternoon', 'beforenoon') AS period, dep_delay AS x
    FROM flights
    WHERE isfinite(dep_delay)
      AND carrier IN (SELECT carrier FROM flights GROUP BY carrier ORDER BY count(*) DESC, carrier LIMIT 5)
), boxed AS (
    SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY carrier, period) AS q,
           x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM (SELECT * FROM delays UNION ALL SELECT NULL, period, x FROM delays)
)
SELECT carrier, period, count(*) AS n, q[1] AS q1, q[2] AS median_delay, q[3] AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY carrier, period, q
