WITH seasons AS (
    SELECT player_id, year_id, coalesce(sum(h), 0) AS hits FROM player_seasons WHERE year_id >= 1900 GROUP BY 1, 2
), cohort AS (
    SELECT player_id FROM seasons WHERE year_id = 1950 ORDER BY hits DESC, player_id LIMIT 100
), changes AS (
    SELECT player_id, (hits - lag(hits) OVER career) / nullif(lag(hits) OVER career, 0) AS worst_change,
           lag(year_id) OVER career AS from_year, year_id AS to_year
    FROM seasons
    WINDOW career AS (PARTITION BY player_id ORDER BY year_id)
)
SELECT player_id, worst_change, from_year, to_year
FROM cohort LEFT JOIN (SELECT * FROM changes WHERE worst_change IS NOT NULL) USING (player_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY worst_change, to_year) = 1
