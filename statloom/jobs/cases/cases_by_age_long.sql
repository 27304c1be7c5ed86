WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
)
SELECT district_id, case_day, replace(name[5:], '_', '-') AS age_group, cases
FROM reports UNPIVOT INCLUDE NULLS (cases FOR name IN (COLUMNS('^age_')))
