WITH seasons AS (
    SELECT CASE WHEN year_id <= 0 THEN NULL WHEN year_id <= 1899 THEN 1 WHEN year_id <= 1949 THEN 2
                WHEN year_id <= 1999 THEN 3 WHEN year_id <= 2023 THEN 4 END AS era_order,
           coalesce(sum(w), 0) > coalesce(sum(l), 0) AS winning_record,
           coalesce(sum(so), 0) AS strikeouts, coalesce(sum(bb), 0) AS walks
    FROM player_seasons
    GROUP BY team_id, year_id
)
SELECT ['Before 1900', '1900-1949', '1950-1999', '2000 or later'][era_order] AS era, era_order, winning_record,
       count(*) AS n, n / sum(n) OVER (PARTITION BY era_order) AS share,
       (sum(n) OVER bar - n)::BIGINT AS stack_low, (sum(n) OVER bar)::BIGINT AS stack_high,
       avg(strikeouts) AS mean_strikeouts, avg(walks) AS mean_walks
FROM seasons
GROUP BY era_order, winning_record
WINDOW bar AS (PARTITION BY era_order ORDER BY winning_record)
