WITH pay AS (
    SELECT role, lower(company) AS employer,
           CASE WHEN regexp_full_match(total_comp, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN total_comp::DOUBLE
           END AS x
    FROM salaries
    JOIN (SELECT unnest(['Software Engineer', 'Data Scientist', 'Product Manager']) AS role)
      ON lower(title) = lower(role)
    WHERE employer IN ('vorqel', 'zunthara', 'tal-miruq', 'brelmix labs')
)
SELECT role AS title, avg(x) FILTER (employer = 'vorqel') AS vorqel, avg(x) FILTER (employer = 'zunthara') AS zunthara,
       avg(x) FILTER (employer = 'tal-miruq') AS tal_miruq, avg(x) FILTER (employer = 'brelmix labs') AS brelmix_labs
FROM pay
GROUP BY role
