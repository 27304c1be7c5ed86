SELECT player_id, lg_id, year_id, stint, team_id, hr,
       (row_number() OVER (career ORDER BY year_id, stint))::INTEGER AS position,
       count(hr) OVER career AS n, avg(hr) OVER career AS mean_value, stddev_samp(hr) OVER career AS sd_value
FROM player_seasons
WINDOW career AS (PARTITION BY player_id, lg_id)
