WITH reached AS (
    SELECT 'batting' AS milestone, player_id, sum(hr)::BIGINT AS home_runs, sum(sb)::BIGINT AS stolen_bases,
           NULL::BIGINT AS wins, NULL::BIGINT AS strikeouts
    FROM player_seasons
    GROUP BY player_id
    HAVING bool_and(hr IS NOT NULL AND sb IS NOT NULL) AND sum(hr) >= 300 AND sum(sb) >= 300
    UNION ALL
    SELECT 'pitching', player_id, NULL, NULL, sum(w)::BIGINT, sum(pitch_so)::BIGINT
    FROM player_seasons
    WHERE w IS NOT NULL OR pitch_so IS NOT NULL
    GROUP BY player_id
    HAVING bool_and(w IS NOT NULL AND pitch_so IS NOT NULL) AND sum(w) >= 300 AND sum(pitch_so) >= 3000
)
SELECT milestone, player_id, name_first, name_last, home_runs, stolen_bases, wins, strikeouts
FROM reached LEFT JOIN players USING (player_id)
