SELECT census_block, count(*) AS n_rows,
       coalesce(sum(if(isfinite(total_kwh), total_kwh, NULL)), 0) AS kwh,
       coalesce(sum(if(isfinite(total_therms), total_therms, NULL)), 0) AS therms,
       kwh = max(kwh) OVER () AS is_top_kwh, therms = max(therms) OVER () AS is_top_therms
FROM energy_use
WHERE census_block IS NOT NULL
GROUP BY census_block
