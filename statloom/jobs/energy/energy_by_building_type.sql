WITH totals AS (
    SELECT building_type, count(community_area_name) AS n_rows,
           coalesce(sum(if(isfinite(total_kwh), total_kwh, NULL)), 0) AS kwh,
           coalesce(sum(if(isfinite(total_therms), total_therms, NULL)), 0) AS therms,
           3600000 * kwh + 105500000 * therms AS joules
    FROM (SELECT unnest(['Residential', 'Commercial', 'Industrial']) AS building_type)
    LEFT JOIN energy_use USING (building_type)
    GROUP BY building_type
)
SELECT *,
       joules > (SELECT max(joules) FROM totals AS other WHERE other.building_type <> own.building_type) AS is_largest
FROM totals AS own
