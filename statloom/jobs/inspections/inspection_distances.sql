WITH located AS (
    SELECT DISTINCT inspection_id, license_id, longitude AS x, latitude AS y
    FROM inspections
    WHERE license_id IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)
), paired AS (
    SELECT *, first(inspection_id) OVER premises AS first_inspection_id, first(x) OVER premises AS x0,
           first(y) OVER premises AS y0
    FROM located
    WINDOW premises AS (PARTITION BY license_id ORDER BY inspection_id)
)
SELECT inspection_id, license_id, first_inspection_id, 2 * 6371008.8 * asin(sqrt(
    pow(sin(radians(y - y0) / 2), 2) + cos(radians(y0)) * cos(radians(y)) * pow(sin(radians(x - x0) / 2), 2)
)) AS distance_m
FROM paired
