WITH employers AS (SELECT unnest(['Vorqel', 'Zunthara', 'Tal-Miruq', 'Brelmix Labs']) AS employer),
     roles AS (SELECT unnest(['Software Engineer', 'Data Scientist', 'Product Manager']) AS role),
     pay AS (
         SELECT employer, role, try_cast(total_comp AS DOUBLE) AS x,
                quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY employer, role) AS q,
                x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
         FROM salaries JOIN employers ON lower(company) = lower(employer) JOIN roles ON lower(title) = lower(role)
         WHERE regexp_full_match(total_comp, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     )
SELECT employer AS company, role AS title, count(*) AS n, avg(x) AS mean_comp, stddev_samp(x) AS sd_comp, q[1] AS q1,
       q[2] AS median_comp, q[3] AS q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers,
       row_number() OVER (ORDER BY mean_comp DESC, employer, role)::INTEGER AS mean_rank
FROM pay
GROUP BY employer, role, q
