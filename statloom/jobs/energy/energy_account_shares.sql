SELECT building_type IS NOT DISTINCT FROM 'Residential' AS is_residential,
       CASE WHEN regexp_full_match(electricity_accounts, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trunc(electricity_accounts::DOUBLE)::BIGINT
       END AS accounts,
       count(*) AS n, n / sum(n) OVER (PARTITION BY is_residential) AS share
FROM energy_use
GROUP BY 1, 2
