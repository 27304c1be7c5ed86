WITH scored AS (
    SELECT respondent_id, diabetes, (if(isfinite(bmi), bmi, NULL) + 12 * high_bp + 9 * high_chol + 9 * general_health
                                     + 2 * age_bracket - 10 * heavy_drinker - 115) / 16 AS margin
    FROM health_survey
), curve AS (
    SELECT row_number() OVER falling AS point, 1 / (1 + exp(-margin)) AS threshold,
           (sum(sum(diabetes)) OVER falling)::BIGINT AS tp, (sum(sum(1 - diabetes)) OVER falling)::BIGINT AS fp
    FROM scored
    WHERE diabetes IN (0, 1) AND margin IS NOT NULL
    GROUP BY margin
    WINDOW falling AS (ORDER BY margin DESC)
), marks AS (
    SELECT first(point ORDER BY abs(threshold - target), point) AS point
    FROM (SELECT *, unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS target FROM curve)
    GROUP BY target
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / (tp + fp) AS precision,
       point IN (SELECT point FROM marks) AS is_marked
FROM curve
