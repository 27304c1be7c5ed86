WITH scored AS (
    SELECT respondent_id, diabetes, (if(isfinite(bmi), bmi, NULL) + 12 * high_bp + 9 * high_chol + 9 * general_health
                                     + 2 * age_bracket - 10 * heavy_drinker - 115) / 16 AS margin
    FROM health_survey
)
SELECT respondent_id, margin, 1 / (1 + exp(-margin)) AS probability, (margin >= 0)::INTEGER AS predicted FROM scored
