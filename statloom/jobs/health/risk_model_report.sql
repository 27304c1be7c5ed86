WITH scored AS (
    SELECT respondent_id, diabetes, (if(isfinite(bmi), bmi, NULL) + 12 * high_bp + 9 * high_chol + 9 * general_health
                                     + 2 * age_bracket - 10 * heavy_drinker - 115) / 16 AS margin
    FROM health_survey
), known AS (
    SELECT diabetes, (margin >= 0)::INTEGER AS predicted,
           (rank() OVER (ORDER BY margin) + count(*) OVER (ORDER BY margin)) / 2 AS mid_rank
    FROM scored
    WHERE diabetes IN (0, 1) AND margin IS NOT NULL
), classes AS (
    SELECT class::VARCHAR AS label, count(*) FILTER (diabetes = class) AS s, count(*) FILTER (predicted = class) AS g,
           count(*) FILTER (diabetes = class AND predicted = class) AS c, coalesce(c / nullif(g, 0), 0) AS p,
           coalesce(c / nullif(s, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT unnest([0, 1]) AS class) LEFT JOIN known ON class IN (diabetes, predicted)
    GROUP BY class
), lines AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro', sum(s), sum(g), sum(c), avg(p), avg(r), avg(f) FROM classes
    UNION ALL
    SELECT 'weighted', sum(s), sum(g), sum(c), sum(s * p) / greatest(sum(s), 1), sum(s * r) / greatest(sum(s), 1),
           sum(s * f) / greatest(sum(s), 1)
    FROM classes
)
SELECT label, s::BIGINT AS support, g::BIGINT AS n_predicted, c::BIGINT AS n_correct, p AS precision, r AS recall,
       f AS f1, (SELECT avg((diabetes = predicted)::INTEGER) FROM known) AS accuracy,
       (SELECT (avg(mid_rank) FILTER (diabetes = 1) - (sum(diabetes) + 1) / 2) / nullif(sum(1 - diabetes), 0)
        FROM known) AS auc
FROM lines
