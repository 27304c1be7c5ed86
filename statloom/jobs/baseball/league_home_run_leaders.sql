WITH teams AS (
    SELECT year_id, lg_id, team_id, coalesce(sum(hr), 0)::BIGINT AS hr FROM player_seasons GROUP BY 1, 2, 3
)
SELECT year_id, lg_id, count(*) AS n_teams, sum(hr)::BIGINT AS total_hr,
       first(team_id ORDER BY hr DESC, team_id) AS leader_team, max(hr) AS leader_hr,
       avg(max(hr)) OVER (PARTITION BY lg_id) AS mean_leader_hr
FROM teams
GROUP BY 1, 2
