WITH readings AS (
    SELECT community_area_name, census_block, unnest(range(1, 13)) AS month,
           unnest([kwh_1, kwh_2, kwh_3, kwh_4, kwh_5, kwh_6, kwh_7, kwh_8, kwh_9, kwh_10, kwh_11, kwh_12]) AS kwh,
           unnest([therm_1, therm_2, therm_3, therm_4, therm_5, therm_6,
                   therm_7, therm_8, therm_9, therm_10, therm_11, therm_12]) AS therm
    FROM energy_use
    WHERE census_block IS NOT NULL
), blocks AS (
    SELECT community_area_name, month,
           sum(kwh) FILTER (isfinite(kwh)) * 3600000 - sum(therm) FILTER (isfinite(therm)) * 105500000 AS gap
    FROM readings
    GROUP BY community_area_name, census_block, month
), areas AS (
    SELECT community_area_name, coalesce(month, 0)::INTEGER AS month, count(gap) AS n_pairs,
           coalesce(sum(gap), 0) AS difference
    FROM blocks
    GROUP BY community_area_name, ROLLUP (blocks.month)
)
SELECT *, (row_number() OVER ranking)::INTEGER AS difference_rank
FROM areas
WINDOW ranking AS (PARTITION BY month ORDER BY difference DESC, community_area_name)
