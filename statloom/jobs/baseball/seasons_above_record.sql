WITH seasons AS (
    SELECT player_id, year_id, coalesce(sum(h), 0)::BIGINT AS hits FROM player_seasons GROUP BY 1, 2
)
SELECT *, max(hits) FILTER (year_id <= 1950) OVER () AS record
FROM seasons
QUALIFY year_id > 1950 AND hits > record
