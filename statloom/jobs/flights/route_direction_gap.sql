SELECT least(f.origin, f.dest) AS origin, greatest(f.origin, f.dest) AS dest,
       count(*) FILTER (f.origin < f.dest) AS n_out,
       avg(arr_delay) FILTER (f.origin < f.dest AND isfinite(arr_delay)) AS delay_out,
       count(*) FILTER (f.origin > f.dest) AS n_back,
       avg(arr_delay) FILTER (f.origin > f.dest AND isfinite(arr_delay)) AS delay_back,
       delay_out - delay_back AS delay_gap
FROM flights AS f
GROUP BY 1, 2
HAVING n_out > 0 AND n_back > 0
