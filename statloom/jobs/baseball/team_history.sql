WITH seasons AS (
    SELECT team_id, year_id, coalesce(sum(w), 0) AS won, coalesce(sum(l), 0) AS lost, coalesce(sum(r), 0) AS runs,
           coalesce(sum(ra), 0) AS allowed, coalesce(sum(hr), 0) AS homers,
           max(runs) OVER (PARTITION BY team_id) AS most, min(runs) OVER (PARTITION BY team_id) AS fewest
    FROM player_seasons
    GROUP BY 1, 2
)
SELECT team_id, min(year_id) AS first_year, max(year_id) AS last_year, count(*) AS n_seasons,
       sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses,
       list(year_id ORDER BY year_id) FILTER (runs = most) AS most_runs_years,
       list(year_id ORDER BY year_id) FILTER (runs = fewest) AS fewest_runs_years,
       max(runs / allowed) FILTER (year_id BETWEEN 1982 AND 2000 AND allowed > 0) AS best_run_ratio,
       count(*) FILTER (homers >= 200) AS n_power_seasons,
       median(won::DOUBLE) FILTER (homers >= 200) AS median_power_wins
FROM seasons
GROUP BY team_id
