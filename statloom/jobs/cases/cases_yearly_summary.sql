WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
)
SELECT year(case_day)::INTEGER AS year, count(*) AS n_rows, min(case_day) AS first_date, max(case_day) AS last_date,
       avg(total) AS mean_total
FROM reports
GROUP BY 1
