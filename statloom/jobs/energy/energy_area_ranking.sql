SELECT community_area_name, left(community_area_name, 10) AS short_name, count(*) AS n_rows,
       coalesce(sum(electricity), 0) AS kwh, stddev_samp(electricity) AS sd_kwh,
       coalesce(sum(gas), 0) AS therms, stddev_samp(gas) AS sd_therms,
       if(count(electricity) = count(*), avg(electricity), NULL) AS strict_mean_kwh,
       row_number() OVER (ORDER BY kwh DESC, community_area_name)::INTEGER AS kwh_rank,
       row_number() OVER (ORDER BY therms DESC, community_area_name)::INTEGER AS therms_rank
FROM (
    SELECT *, if(isfinite(total_kwh), total_kwh, NULL) AS electricity,
           if(isfinite(total_therms), total_therms, NULL) AS gas
    FROM energy_use
)
GROUP BY community_area_name
