WITH blocks AS (
    SELECT census_block, coalesce(sum(total_kwh) FILTER (isfinite(total_kwh)), 0) AS kwh,
           coalesce(sum(total_therms) FILTER (isfinite(total_therms)), 0) AS therms,
           row_number() OVER (ORDER BY kwh DESC, census_block) AS kwh_place,
           row_number() OVER (ORDER BY therms DESC, census_block) AS therms_place
    FROM energy_use
    WHERE census_block IS NOT NULL
    GROUP BY census_block
)
SELECT electricity.kwh_place AS place, electricity.census_block AS kwh_block, electricity.kwh,
       gas.census_block AS therms_block, gas.therms
FROM blocks AS electricity JOIN blocks AS gas ON electricity.kwh_place = gas.therms_place
