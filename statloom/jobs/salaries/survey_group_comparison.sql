WITH reports AS (
    SELECT *, if(title = 'Data Scientist', 'data_science', 'other') AS cohort,
           CASE WHEN regexp_full_match(height, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN height::DOUBLE
           END AS inches,
           count(education) OVER (PARTITION BY cohort, education) AS peers
    FROM salaries
    WHERE title IS NOT NULL
)
SELECT cohort, count(*) AS n, avg(if(isfinite(time_with_company), time_with_company, NULL)) AS mean_tenure,
       first(education ORDER BY peers DESC, education) AS top_education,
       count(*) FILTER (gender = 'Female') AS n_female, count(*) FILTER (gender = 'Male') AS n_male,
       avg(inches) AS mean_height, stddev_samp(inches) AS sd_height, count(height) - count(inches) AS n_bad_height
FROM reports
GROUP BY cohort
