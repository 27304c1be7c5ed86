WITH seasons AS (
    SELECT team_id, coalesce(sum(w), 0) > coalesce(sum(l), 0) AS winning FROM player_seasons GROUP BY team_id, year_id
)
SELECT team_id, first(lg_id ORDER BY year_id, lg_id NULLS FIRST) AS first_league,
       last(lg_id ORDER BY year_id, lg_id NULLS FIRST) AS last_league,
       count(DISTINCT lg_id) + bool_or(lg_id IS NULL)::BIGINT AS n_leagues,
       (SELECT avg(winning::INTEGER) FROM seasons WHERE seasons.team_id = stints.team_id) AS winning_share
FROM player_seasons AS stints
GROUP BY team_id
