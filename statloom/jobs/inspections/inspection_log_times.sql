WITH parsed AS (
    SELECT inspection_id,
           CASE WHEN regexp_full_match(inspection_date, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(inspection_date, '%m/%d/%Y')::DATE
           END AS inspected_on,
           try_strptime(logged_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%b %d, %Y %H:%M:%S']) AS logged
    FROM inspections
)
SELECT inspection_id, inspected_on, logged, (dayofweek(inspected_on) + 1)::INTEGER AS weekday,
       inspected_on - dayofweek(inspected_on)::INTEGER AS week_start,
       date_trunc('month', inspected_on)::DATE AS month_start, inspected_on + 7 AS due_on,
       strftime(inspected_on, '%A, %B %d, %Y') AS long_date, hour(logged)::INTEGER AS log_hour,
       minute(logged)::INTEGER AS log_minute, date_diff('second', inspected_on::TIMESTAMP, logged) / 3600 AS lag_hours
FROM parsed
