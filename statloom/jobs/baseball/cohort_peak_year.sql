WITH seasons AS (
    SELECT player_id, year_id, coalesce(sum(h), 0)::BIGINT AS hits FROM player_seasons GROUP BY 1, 2
), cohort AS (
    SELECT player_id, row_number() OVER (ORDER BY hits DESC, player_id)::INTEGER AS cohort_rank, hits AS cohort_hits
    FROM seasons
    WHERE year_id = 1900
    QUALIFY cohort_rank <= 100
)
SELECT player_id, cohort_rank, cohort_hits, year_id AS peak_year, hits AS peak_hits
FROM cohort JOIN seasons USING (player_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY hits DESC, year_id) = 1
