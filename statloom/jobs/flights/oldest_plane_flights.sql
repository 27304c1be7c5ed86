SELECT tailnum, planes.year AS year_built, count(*) AS n_flights
FROM planes JOIN flights USING (tailnum)
GROUP BY 1, 2
QUALIFY year_built = min(year_built) OVER ()
