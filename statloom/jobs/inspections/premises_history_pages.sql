WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY license_id ORDER BY inspection_id) + 19) // 20 AS page
    FROM inspections
    WHERE license_id IS NOT NULL
)
SELECT license_id, page, list(struct_pack(inspection_id, inspection_type, results) ORDER BY inspection_id) AS history
FROM paged
GROUP BY license_id, page
