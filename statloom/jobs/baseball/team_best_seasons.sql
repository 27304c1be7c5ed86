WITH seasons AS (
    SELECT team_id, year_id, coalesce(sum(w), 0)::BIGINT AS wins, coalesce(sum(l), 0)::BIGINT AS losses,
           row_number() OVER (PARTITION BY team_id ORDER BY wins DESC, year_id)::INTEGER AS place
    FROM player_seasons
    GROUP BY 1, 2
)
SELECT team_id, place, year_id, wins, losses, avg(wins) OVER (PARTITION BY team_id) AS mean_top_wins
FROM seasons
WHERE place <= 5
