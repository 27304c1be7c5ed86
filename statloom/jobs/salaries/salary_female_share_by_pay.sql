WITH reports AS (
    SELECT try_cast(total_comp AS DOUBLE) AS pay, gender
    FROM salaries
    WHERE gender IN ('Male', 'Female') AND regexp_full_match(
        COLUMNS('^(total_comp|years_experience|time_with_company|deg_.*|race_.*|age|height|zodiac|sat|gpa)$')::VARCHAR,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
    )
), edges AS (
    SELECT k, k * (len(sorted) - 1) // 24 + 1 AS place, k * (len(sorted) - 1) % 24 / 24 AS part,
           sorted[place] + coalesce((sorted[place + 1] - sorted[place]) * part, 0) AS edge
    FROM (SELECT sorted, unnest(range(25)) AS k FROM (SELECT list(pay ORDER BY pay) AS sorted FROM reports))
), bins AS (
    SELECT k::INTEGER AS bin, lag(edge) OVER (ORDER BY k) AS low_edge, edge AS high_edge FROM edges
)
SELECT bin, low_edge, high_edge, count(*) AS n, avg(pay) AS mean_comp, avg((gender = 'Female')::INTEGER) AS female_share
FROM reports JOIN bins ON (pay > low_edge OR bin = 1) AND pay <= high_edge
GROUP BY 1, 2, 3
