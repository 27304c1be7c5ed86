WITH tidy AS (
    SELECT *, trim(regexp_replace(violations, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS squished,
           regexp_replace(business_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS name
    FROM inspections
)
SELECT inspection_id, squished, regexp_replace(squished, 'good', 'excellent') AS replaced_first,
       replace(squished, 'good', 'excellent') AS replaced_all, upper(replace(name, 'ß', 'ss')) AS name_upper,
       lower(name) AS name_lower,
       concat_ws('-', coalesce(facility_type, 'NA'), coalesce(inspection_type, 'NA'), coalesce(results, 'NA')) AS label
FROM tidy
