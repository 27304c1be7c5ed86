WITH seasons AS (
    SELECT player_id, year_id, if(count(hr) = count(*), sum(hr), NULL)::BIGINT AS home_runs,
           if(count(h) = count(*), sum(h), NULL)::BIGINT AS hits,
           if(count(ab) = count(*), sum(ab), NULL)::BIGINT AS at_bats
    FROM player_seasons
    GROUP BY 1, 2
)
SELECT player_id, year_id, name_first, name_last, home_runs, hits, at_bats,
       hits / nullif(at_bats, 0) AS batting_average,
       row_number() OVER (ORDER BY batting_average NULLS LAST, player_id, year_id) AS average_rank
FROM seasons LEFT JOIN players USING (player_id)
WHERE home_runs >= 50
