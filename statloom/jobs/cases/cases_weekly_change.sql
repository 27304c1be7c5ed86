WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
), latest AS (
    SELECT case_day, total FROM reports
    WHERE case_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district_id, case_day ORDER BY reported_at DESC, total DESC NULLS LAST) = 1
), weeks AS (
    SELECT case_day - dayofweek(case_day)::INTEGER AS week_start, sum(total)::BIGINT AS total FROM latest GROUP BY 1
)
SELECT *, lag(total) OVER (ORDER BY week_start) AS previous_total,
       (total - previous_total) / nullif(previous_total, 0) AS relative_change
FROM weeks
