WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
)
SELECT district_id, case_day, reported_at, total, female, male
FROM reports
WHERE case_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY district_id, case_day
    ORDER BY reported_at DESC, total DESC NULLS LAST, female DESC NULLS LAST, male DESC NULLS LAST
) = 1
