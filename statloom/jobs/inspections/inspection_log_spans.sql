WITH parsed AS (
    SELECT inspection_id,
           CASE WHEN regexp_full_match(inspection_date, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(inspection_date, '%m/%d/%Y')::DATE
           END AS inspected_on,
           try_strptime(logged_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%b %d, %Y %H:%M:%S']) AS logged
    FROM inspections
)
SELECT inspection_id,
       CASE WHEN inspected_on IS NOT NULL AND logged IS NOT NULL
            THEN {'start': inspected_on::TIMESTAMP, 'end': logged}
       END AS span
FROM parsed
