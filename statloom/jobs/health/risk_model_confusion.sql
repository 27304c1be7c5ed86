WITH scored AS (
    SELECT respondent_id, diabetes, (if(isfinite(bmi), bmi, NULL) + 12 * high_bp + 9 * high_chol + 9 * general_health
                                     + 2 * age_bracket - 10 * heavy_drinker - 115) / 16 AS margin
    FROM health_survey
)
SELECT actual, predicted, count(respondent_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN scored ON diabetes = actual AND (margin >= 0)::INTEGER = predicted
GROUP BY actual, predicted
