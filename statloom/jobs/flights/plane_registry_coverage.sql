SELECT coalesce(flown.tailnum, planes.tailnum) AS tailnum,
       CASE WHEN planes.tailnum IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'idle' ELSE 'both' END AS status,
       coalesce(n, 0) AS n_flights, year AS year_built
FROM (SELECT tailnum, count(*) AS n FROM flights WHERE tailnum IS NOT NULL GROUP BY 1) AS flown
FULL JOIN planes ON flown.tailnum = planes.tailnum
