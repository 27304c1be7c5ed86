SELECT month, count(*) AS n_flights,
       avg(if(isfinite(dep_delay), dep_delay, NULL)) AS mean_dep_delay,
       avg(if(isfinite(arr_delay), arr_delay, NULL)) AS mean_arr_delay,
       row_number() OVER (ORDER BY mean_dep_delay NULLS LAST, month)::INTEGER AS dep_rank,
       row_number() OVER (ORDER BY mean_arr_delay NULLS LAST, month)::INTEGER AS arr_rank
FROM flights
GROUP BY month
