WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
)
SELECT case_day, sum(total)::BIGINT AS total, sum(female)::BIGINT AS female, sum(male)::BIGINT AS male,
       sum(female::BIGINT - male)::BIGINT AS gap
FROM reports
WHERE case_day IS NOT NULL
GROUP BY case_day
